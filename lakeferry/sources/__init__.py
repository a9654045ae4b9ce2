"""Catalog and data sources: JDBC databases, exports, typed files and data lake listings."""
