"""Distributed training and inference for address and transaction models."""
