"""Structured Streaming jobs for incremental loading and migration monitoring."""
