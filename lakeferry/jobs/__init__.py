"""End-to-end jobs that orchestrate sources, plans and sinks: migrate, verify, refresh, snapshot."""
