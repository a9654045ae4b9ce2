"""Expose a source catalog as DataFrames, so a scan takes a few joins, not one query per table."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.keys import TABLE_KEY

VIEW_SCHEMAS = {
    "info_tables": "table_schema string, table_name string, table_type string",
    "info_columns": """
        table_schema string, table_name string, column_name string, ordinal_position int,
        data_type string, is_nullable string, character_maximum_length int,
        numeric_precision int, numeric_scale int""",
    "sys_schemas": "schema_id bigint, schema_name string",
    "sys_tables": """
        object_id bigint, table_name string, schema_id bigint,
        create_date timestamp_ntz, modify_date timestamp_ntz""",
    "sys_partitions": """
        partition_id bigint, object_id bigint, index_id int, partition_number int,
        row_count bigint""",
    "sys_foreign_keys": """
        constraint_id bigint, referring_object_id bigint, referring_column string,
        referenced_object_id bigint, referenced_column string, is_disabled boolean""",
}
"""Schemas of the system views that make up a catalog."""


class Catalog:
    """A source's metadata. ``read_view`` loads any view in :data:`VIEW_SCHEMAS` by name."""

    def __init__(self, read_view: Callable[[str], DataFrame]):
        self._read_view = read_view

    @cached_property
    def tables(self) -> DataFrame:
        """One row per table or view."""
        return self._read_view("info_tables")

    @cached_property
    def columns(self) -> DataFrame:
        """One row per column."""
        return self._read_view("info_columns")

    @cached_property
    def objects(self) -> DataFrame:
        """One row per base table, with the ``object_id`` used by foreign keys and statistics."""
        return self._read_view("sys_tables")

    @cached_property
    def foreign_keys(self) -> DataFrame:
        """One row per foreign key column. Columns of a composite key share a ``constraint_id``."""
        return self._read_view("sys_foreign_keys")

    @cached_property
    def named_objects(self) -> DataFrame:
        """:attr:`objects` with ``table_schema`` added, excluding tables with an unknown schema."""
        schemas_df = self._read_view("sys_schemas").withColumnRenamed(
            "schema_name", "table_schema"
        )
        return self.objects.join(schemas_df, "schema_id")

    @cached_property
    def partitions(self) -> DataFrame:
        """Partition row counts of heaps and clustered indexes. Other indexes would double-count."""
        return self._read_view("sys_partitions").filter("index_id IN (0, 1)")

    @cached_property
    def statistics(self) -> DataFrame:
        """``stated_rows``, ``partition_count`` and ``object_id`` of each table with statistics."""
        return (
            self.named_objects.join(self.partitions, "object_id")
            .groupBy(*TABLE_KEY)
            .agg(
                F.expr("sum(row_count) AS stated_rows"),
                F.expr("count(*) AS partition_count"),
                F.expr("min(object_id) AS object_id"),
            )
        )

    def with_stated_rows(self, tables_df: DataFrame) -> DataFrame:
        """Add ``stated_rows``, which is null, not 0, for views and tables without statistics."""
        return tables_df.join(
            self.statistics.select(*TABLE_KEY, "stated_rows"), TABLE_KEY, "left"
        )
