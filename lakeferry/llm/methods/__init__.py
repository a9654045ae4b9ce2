"""Numerical kernels that operators run on a single batch of rows or a bounded sample."""
