"""Spark utilities shared by all jobs: paths, scratch tables, skew-safe joins and ordering."""
