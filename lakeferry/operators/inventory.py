"""Summarize the target directory, and find orphan folders and outdated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import with_folder_columns
from lakeferry.keys import FOLDER_KEY, TABLE_KEY
from lakeferry.runtime.joins import Lookup
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.listing import SUCCESS_MARKER, Listing


def summarize_table_folders(listing: Listing) -> DataFrame:
    """Return data file statistics, non-data bytes and completion status per listed table folder."""
    entries = listing.within_table_folders().selectExpr(
        "*",
        r"rest RLIKE r'\A[^._/][^/]*\.parquet\z' AS is_data",
        "NOT endswith(entry_path, '/') AS is_file",
    )
    folders = entries.groupBy(*FOLDER_KEY).agg(
        F.expr("count_if(is_data) AS data_files"),
        F.expr("sum(if(is_data, size_bytes, 0)) AS data_bytes"),
        F.expr("count_if(is_data AND size_bytes = 0) AS empty_files"),
        F.expr("sum(if(is_file AND NOT is_data, size_bytes, 0)) AS other_bytes"),
        F.expr("max(if(is_data, modified_at, NULL)) AS last_written"),
        F.expr(f"bool_or(rest = '{SUCCESS_MARKER}') AS is_finished"),
        F.expr("bool_or(rest = '') AS is_listed"),
    )
    return folders.filter("is_listed").drop("is_listed")


def find_orphan_folders(
    listing: Listing, tables: DataFrame, lake_rows: DataFrame
) -> DataFrame:
    """Return table folders with no matching source table, along with their sizes and row counts."""
    folders = (
        listing.within_table_folders()
        .groupBy(*FOLDER_KEY)
        .agg(
            F.expr("sum(size_bytes) AS total_bytes"),
            F.expr("bool_or(rest = '') AS is_listed"),
        )
        .filter("is_listed")
    )
    row_counts = lake_rows.groupBy(*FOLDER_KEY).agg(F.expr("count(*) AS row_count"))
    schemas = tables.selectExpr(
        "table_schema AS schema_dir", "true AS schema_lives"
    ).distinct()
    return (
        folders.join(with_folder_columns(tables), FOLDER_KEY, "left_anti")
        .join(row_counts, FOLDER_KEY, "left")
        .join(schemas, "schema_dir", "left")
        .selectExpr(
            *FOLDER_KEY,
            "if(schema_lives, 'table_gone', 'schema_gone') AS reason",
            "total_bytes",
            "coalesce(row_count, 0) AS row_count",
        )
    )


def find_outdated_tables(
    catalog: Catalog, source_rows: DataFrame, lake_rows: DataFrame
) -> DataFrame:
    """Return published tables whose source rows or definition changed after their load began."""
    load_starts = lake_rows.groupBy(*FOLDER_KEY).agg(
        F.expr("min(loaded_at) AS load_began")
    )
    published = Lookup(
        with_folder_columns(catalog.tables)
        .join(load_starts, FOLDER_KEY)
        .select(*TABLE_KEY, "load_began"),
        TABLE_KEY,
    )
    row_changes = (
        published.join(source_rows.select(*TABLE_KEY, "modified_at"))
        .filter("modified_at > load_began")
        .groupBy(*TABLE_KEY)
        .agg(
            F.expr("count(*) AS changed_rows"),
            F.expr("max(modified_at) AS last_change"),
        )
    )
    last_ddl_times = catalog.named_objects.groupBy(*TABLE_KEY).agg(
        F.expr("max(modify_date) AS altered")
    )
    return (
        published.facts.join(row_changes, TABLE_KEY, "left")
        .join(last_ddl_times, TABLE_KEY, "left")
        .selectExpr(
            *TABLE_KEY,
            "load_began",
            "coalesce(changed_rows, 0) AS changed_rows",
            "coalesce(altered > load_began, false) AS is_altered",
            "last_change",
        )
        .filter("changed_rows > 0 OR is_altered")
    )
