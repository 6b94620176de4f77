"""Readers for each pipeline stage: block files, shards, graph files and stored tables."""
