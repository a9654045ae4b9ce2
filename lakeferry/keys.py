"""Key columns shared by DataFrames throughout the library."""

TABLE_KEY = ["table_schema", "table_name"]
"""Identifies a source table or view by its exact name in the source."""

COLUMN_KEY = [*TABLE_KEY, "column_name"]
"""Identifies a source column."""

ROW_KEY = [*TABLE_KEY, "row_key"]
"""Identifies an exported row. Uniqueness isn't enforced, so a key may have multiple versions."""

FOLDER_KEY = ["schema_dir", "table_dir"]
"""Identifies a published table by its original schema name and lower-cased table name."""
