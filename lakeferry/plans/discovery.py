"""Discover the selected schemas, tables and columns in a catalog, and identify empty tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.types import definition
from lakeferry.keys import COLUMN_KEY, TABLE_KEY
from lakeferry.plans.columns import describe_columns
from lakeferry.plans.settings import SELECT_ALL, DEFAULT_RULES, Rules, Selection
from lakeferry.runtime.scratch import materialize
from lakeferry.sources.catalog import Catalog

logger = logging.getLogger(__name__)


def schemas(catalog: Catalog, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return the selected schemas, each with its ``table_count``."""
    selected_tables = selection.of_schemas(catalog.tables)
    return selected_tables.groupBy("table_schema").agg(
        F.expr("count(*) AS table_count")
    )


def select_tables(
    tables: DataFrame, selection: Selection, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the selected tables, including views if ``rules.include_views`` is set."""
    selected_tables = selection.of_tables(tables)
    return (
        selected_tables
        if rules.include_views
        else selected_tables.filter("table_type <> 'VIEW'")
    )


def get_source_columns(
    catalog: Catalog, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return source metadata for the selected columns, numbered in read order."""
    selected_columns = selection.of_columns(catalog.columns).join(
        catalog.tables, TABLE_KEY, "left_semi"
    )
    return selected_columns.selectExpr(
        *COLUMN_KEY,
        """row_number() OVER (PARTITION BY table_schema, table_name
                              ORDER BY ordinal_position, column_name) AS select_position""",
        "data_type",
        "if(is_nullable = 'NO', 'not null', NULL) AS is_null",
        "character_maximum_length",
        "numeric_precision",
        "numeric_scale",
    )


def find_empty_tables(catalog: Catalog, selection: Selection = SELECT_ALL) -> DataFrame:
    """Find tables in the selected schemas whose statistics report zero rows."""
    empty_tables = catalog.statistics.filter("stated_rows = 0")
    selected_tables = empty_tables.join(
        schemas(catalog, selection), "table_schema", "left_semi"
    )
    return selected_tables.select(*TABLE_KEY, "partition_count")


def with_skip_flag(tables: DataFrame, catalog: Catalog, rules: Rules) -> DataFrame:
    """Add ``is_skipped`` for tables skipped as empty. Those without statistics are not skipped."""
    if not rules.skip_empty:
        return tables.selectExpr("*", "false AS is_skipped")
    table_stats = catalog.with_stated_rows(tables)
    return table_stats.selectExpr(
        "* EXCEPT (stated_rows)", "stated_rows <=> 0 AS is_skipped"
    )


def drop_empty_tables(tables: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter out tables whose statistics report zero rows."""
    return (
        with_skip_flag(tables, catalog, DEFAULT_RULES)
        .filter("NOT is_skipped")
        .drop("is_skipped")
    )


def discover_columns(
    catalog: Catalog, selection: Selection = SELECT_ALL, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every column to migrate, with its source name, target name and definition.

    Logs how many schemas, tables and empty tables the scan found.
    """
    tables = materialize(
        with_skip_flag(select_tables(catalog.tables, selection, rules), catalog, rules)
    )
    totals = tables.selectExpr(
        "count(DISTINCT table_schema)", "count(*)", "count_if(is_skipped)"
    )
    logger.info(
        "Scan found %d schemas and %d tables, %d of them empty", *totals.first()
    )
    columns = describe_columns(selection.of_columns(catalog.columns), rules)
    return columns.join(tables.filter("NOT is_skipped"), TABLE_KEY, "left_semi").select(
        *COLUMN_KEY,
        "ordinal_position",
        "data_type",
        "target_name",
        definition().alias("definition"),
    )


def progress(tables: DataFrame) -> DataFrame:
    """Return each schema's table count and sorted table names, along with overall totals."""
    schema_summary = tables.groupBy("table_schema").agg(
        F.expr("count(*) AS table_count"),
        F.expr("array_join(sort_array(collect_list(table_name)), ', ') AS table_names"),
    )
    totals = tables.selectExpr(
        "struct(count(DISTINCT table_schema) AS total_schemas, count(*) AS total_tables)"
    )
    return (
        schema_summary.withColumn("totals", totals.scalar())
        .select("*", "totals.*")
        .drop("totals")
    )
