"""Combine source and lake rows in one DataFrame so both use the same comparison logic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeferry.keys import FOLDER_KEY, TABLE_KEY

LOCATION_COLUMNS = ["in_source", "place_schema", "place_table"]
"""A table's location: a source-or-lake flag, plus the schema and table names used there."""


def union_source_and_lake(
    source_df: DataFrame, lake_df: DataFrame, *columns: str
) -> DataFrame:
    """Union source and lake rows, returning :data:`LOCATION_COLUMNS` and ``columns``."""
    source = source_df.selectExpr("true", *TABLE_KEY, *columns)
    lake = lake_df.selectExpr("false", *FOLDER_KEY, *columns)
    return source.union(lake).toDF(*LOCATION_COLUMNS, *columns)


def explode_table_locations(tables: DataFrame) -> DataFrame:
    """Explode each row into a source row and a lake row, adding :data:`LOCATION_COLUMNS`."""
    return tables.selectExpr(
        "*", "explode(array(true, false)) AS in_source"
    ).selectExpr(
        "*",
        "table_schema AS place_schema",
        "if(in_source, table_name, lower(table_name)) AS place_table",
    )
