"""Table-level DataFrame transformations for validation, profiling, comparison and reporting."""
