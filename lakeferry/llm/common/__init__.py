"""Shared utilities for text operators: word blocks, spans, tokenization, training and execution."""
