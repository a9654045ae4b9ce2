"""Compare the exported rows of all tables with their lake rows, by key and by value.

The two sides are unioned and aggregated instead of joined. This takes one shuffle of narrow rows,
and partial aggregation combines any number of duplicate keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.digests import DIGEST_COLUMNS, row_digest
from lakeferry.functions.payloads import decode_payload, extract_field_values
from lakeferry.keys import ROW_KEY, TABLE_KEY
from lakeferry.operators.sides import (
    LOCATION_COLUMNS,
    explode_table_locations,
    union_source_and_lake,
)
from lakeferry.plans.columns import describe_columns, collect_supported_columns
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.runtime.joins import Lookup


def find_mismatched_keys(
    tables: DataFrame, source_rows: DataFrame, lake_rows: DataFrame
) -> DataFrame:
    """Return keys of ``tables`` whose source and lake row counts differ, with the mismatch ``kind``."""
    location_lookup = Lookup(
        explode_table_locations(tables.select(*TABLE_KEY)), LOCATION_COLUMNS
    )
    return (
        location_lookup.join(union_source_and_lake(source_rows, lake_rows, "row_key"))
        .groupBy(*ROW_KEY)
        .agg(*_build_count_aggregates())
        .filter("source_count <> destination_count")
        .selectExpr(
            "*",
            """CASE WHEN destination_count = 0 THEN 'missing'
                    WHEN source_count = 0 THEN 'extra'
                    WHEN destination_count > source_count THEN 'doubled'
                    ELSE 'short' END AS kind""",
        )
    )


def compare_content(
    tables: DataFrame,
    columns: DataFrame,
    source_rows: DataFrame,
    lake_rows: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each table, count the source and lake rows that match one-to-one on key and values.

    Only supported columns are compared, as decoded strings. Malformed payloads never match.
    """
    name_pairs = collect_supported_columns("struct(column_name, target_name)", "names")
    column_names = describe_columns(columns, rules).groupBy(*TABLE_KEY).agg(name_pairs)
    table_columns = tables.select(*TABLE_KEY).join(column_names, TABLE_KEY, "left")
    locations = explode_table_locations(
        table_columns.withColumn("table_no", F.monotonically_increasing_id())
    )
    side_names_expr = (
        "coalesce(if(in_source, names.column_name, names.target_name), array())"
    )
    location_lookup = Lookup(
        locations.withColumn("names", F.expr(side_names_expr)), LOCATION_COLUMNS
    )
    # Hash functions skip null array elements, so encode nulls explicitly.
    encoded_values_expr = (
        f"transform({extract_field_values('names')}, text -> coalesce('=' || text, ''))"
    )
    match_counts = (
        location_lookup.join(
            union_source_and_lake(source_rows, lake_rows, "row_key", "payload")
        )
        .withColumn("texts", decode_payload(encoded_values_expr))
        .select(
            "*",
            F.expr("texts IS NOT NULL AS is_whole"),
            *row_digest(["row_key", "texts"]),
        )
        .groupBy(*DIGEST_COLUMNS, "table_no", "is_whole")
        .agg(*_build_count_aggregates())
        .groupBy("table_no")
        .agg(
            F.expr("sum(source_count) AS source_count"),
            F.expr("sum(destination_count) AS destination_count"),
            F.expr(
                "sum(least(source_count, destination_count) * int(is_whole)) AS matched_count"
            ),
        )
    )
    return (
        location_lookup.facts.filter("in_source")
        .select(*TABLE_KEY, "table_no")
        .join(match_counts, "table_no", "left")
        .drop("table_no")
        .fillna(0)
        .selectExpr(
            "*",
            "source_count - matched_count AS source_only",
            "destination_count - matched_count AS destination_only",
            "source_count = matched_count AND destination_count = matched_count AS is_identical",
        )
    )


def _build_count_aggregates() -> list[Column]:
    return [
        F.expr("count_if(in_source) AS source_count"),
        F.expr("count_if(NOT in_source) AS destination_count"),
    ]
