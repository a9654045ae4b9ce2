"""Data sinks: warehouse tables, the publish mount, packed stores and the quarantine."""
