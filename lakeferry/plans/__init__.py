"""Plan a migration from the catalog: table selection, target names and types, and load order."""
