"""Batch jobs that move blocks through the pipeline and validate each stage."""
