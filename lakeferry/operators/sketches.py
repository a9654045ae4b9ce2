"""Approximate checks with known error rates that shuffle compact sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import with_folder_columns
from lakeferry.keys import COLUMN_KEY, FOLDER_KEY, ROW_KEY, TABLE_KEY
from lakeferry.operators.sides import (
    LOCATION_COLUMNS,
    explode_table_locations,
    union_source_and_lake,
)
from lakeferry.operators.unpivot import unpivot_payload_values
from lakeferry.plans.columns import plain
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize

HLL_LG_CONFIG_K = 14
"""16,384 buckets give distinct counts with a standard error of 0.8 percent."""

BLOOM_WORDS_PER_BLOCK = 8
BLOOM_KEYS_PER_BLOCK = 32
"""Two bytes per key give a false positive rate of about 0.1 percent."""


def estimate_distinct_counts(
    columns: DataFrame,
    source_df: DataFrame,
    lake_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return non-null and approximate distinct counts for supported columns of published tables."""
    published_columns = with_folder_columns(plain(columns, rules)).join(
        lake_df.select(*FOLDER_KEY).distinct(), FOLDER_KEY, "left_semi"
    )
    payload_keys = explode_table_locations(published_columns).selectExpr(
        *LOCATION_COLUMNS, *COLUMN_KEY, "if(in_source, column_name, target_name) AS key"
    )
    combined_df = union_source_and_lake(source_df, lake_df, "payload")
    indexed_columns, values_df = unpivot_payload_values(
        payload_keys, LOCATION_COLUMNS, combined_df
    )
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(hash, {HLL_LG_CONFIG_K}))"
    metrics = (
        values_df.filter("value IS NOT NULL")
        # Hash the values first because the sketch ignores empty strings.
        .selectExpr("column_no", "xxhash64(value) AS hash")
        .groupBy("column_no")
        .agg(F.expr("count(*) AS filled"), F.expr(f"{estimate_expr} AS different"))
    )
    return (
        indexed_columns.join(metrics, "column_no", "left")
        .fillna(0)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr("sum(if(in_source, filled, 0)) AS source_values"),
            F.expr("sum(if(in_source, 0, filled)) AS lake_values"),
            F.expr(
                "sum(if(in_source, least(different, filled), 0)) AS source_distinct"
            ),
            F.expr("sum(if(in_source, 0, least(different, filled))) AS lake_distinct"),
        )
    )


def find_frequent_values(
    columns: DataFrame,
    source_df: DataFrame,
    least_share: float,
    tolerance: float,
    least_rows: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the heavy hitters of each supported column using frequent-item sketches.

    The count error is at most half the ``tolerance``, as a fraction of the table's rows. Every
    value with a frequency of at least ``least_share`` is reported, and none below
    ``least_share - tolerance``. Tables with fewer than ``least_rows`` parseable rows are skipped.
    """
    large_tables = (
        source_df.groupBy(*TABLE_KEY).count().filter(F.col("count") >= least_rows)
    )
    candidates = plain(columns, rules).join(large_tables, TABLE_KEY, "left_semi")
    payload_keys = candidates.selectExpr(*COLUMN_KEY, "column_name AS key")
    indexed_columns, values_df = unpivot_payload_values(
        payload_keys, TABLE_KEY, source_df
    )
    threshold = least_share - tolerance / 2
    top_k = math.ceil(1 / (least_share - tolerance)) + 1
    max_items_tracked = max(math.ceil(8 / tolerance), top_k)
    return (
        values_df.groupBy("column_no")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked}) AS frequent"),
        )
        .filter(F.col("row_count") >= least_rows)
        .selectExpr("*", "inline(frequent) AS (hot_value, estimated_count)")
        .filter(
            f"hot_value IS NOT NULL AND estimated_count >= {threshold}D * row_count"
        )
        .join(indexed_columns, "column_no")
        .select(*COLUMN_KEY, "hot_value", "row_count", "estimated_count")
    )


def find_missing_keys(source_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Find source keys of published tables that are definitely missing from the lake.

    Lake keys go into a split-block Bloom filter, whose false positives may hide a few missing keys.
    The filter is stored as one row per block, so it is built in parallel and need not fit on one
    machine. Source keys are joined to their blocks as three numbers, without schema or table names.
    Only keys absent from the filter are aggregated.
    """
    folder_counts = materialize(lake_df.groupBy(*FOLDER_KEY).count())
    num_blocks = (
        folder_counts.selectExpr("sum(count)").first()[0] or 0
    ) // BLOOM_KEYS_PER_BLOCK + 1
    word_indices = range(BLOOM_WORDS_PER_BLOCK)
    folder_hash = F.xxhash64(*FOLDER_KEY).alias("folder_hash")
    tables = with_folder_columns(source_df.select(*TABLE_KEY).distinct()).join(
        folder_counts, FOLDER_KEY, "left_semi"
    )
    table_no = F.monotonically_increasing_id().alias("table_no")
    table_lookup = Lookup(
        materialize(tables.select(*TABLE_KEY, folder_hash, table_no)), TABLE_KEY
    )

    def hash_to_blocks(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        hashed_df = df.select(
            *passthrough_cols, F.xxhash64("folder_hash", "row_key").alias("hash")
        )
        return hashed_df.selectExpr("*", f"pmod(hash, {num_blocks}L) AS block")

    def bitmask_expr(word_index: int) -> str:
        return f"shiftleft(1L, int(shiftrightunsigned(xxhash64(hash), {6 * word_index}) & 63))"

    bloom_filter = hash_to_blocks(lake_df.select(folder_hash, "row_key")).groupBy(
        "block"
    )
    bloom_filter = bloom_filter.agg(
        *[F.expr(f"bit_or({bitmask_expr(i)}) AS word{i}") for i in word_indices]
    )
    source_keys = hash_to_blocks(
        table_lookup.join(source_df.select(*ROW_KEY)), "table_no", "row_key"
    )
    missing_keys = (
        Lookup(bloom_filter, ["block"])
        .join(source_keys, "left")
        .filter(
            " OR ".join(
                f"coalesce(word{i}, 0) & {bitmask_expr(i)} = 0" for i in word_indices
            )
        )
        .groupBy("table_no", "row_key")
        .agg(F.expr("count(*) AS source_count"))
    )
    return (
        Lookup(table_lookup.facts, ["table_no"])
        .join(missing_keys)
        .select(*ROW_KEY, "source_count")
    )
