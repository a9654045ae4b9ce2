"""Unpivot the payloads of many tables into long format for per-column aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.payloads import with_payload_values
from lakeferry.runtime.joins import Lookup


def unpivot_payload_values(
    columns: DataFrame, table_keys: Sequence[str], df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``columns`` with a ``column_no`` ID, and the payloads as ``(column_no, value)`` rows.

    ``columns`` holds each column's payload ``key`` and joins to ``df`` on ``table_keys``.
    Unparseable payloads are skipped. A numeric ID is several times faster to hash, sort and shuffle
    than a three-part column name.
    """
    metadata_cols = [name for name in columns.columns if name not in table_keys]
    # Assign IDs after the only shuffle so that a retried task cannot produce duplicates.
    column_struct = F.struct(
        *metadata_cols, F.monotonically_increasing_id().alias("column_no")
    ).alias("one")
    indexed_columns = columns.repartition(*table_keys).select(
        *table_keys, column_struct
    )
    columns_by_table = indexed_columns.groupBy(*table_keys).agg(
        F.expr("collect_list(one) AS held")
    )
    table_metadata = columns_by_table.selectExpr(
        "*", "held.key AS names", "held.column_no AS numbers"
    )
    lookup = Lookup(table_metadata, table_keys, set_aside=["held"])
    values_df = (
        with_payload_values(lookup.join(df))
        .selectExpr("numbers", "posexplode(texts) AS (place, value)")
        .selectExpr("numbers[place] AS column_no", "value")
    )
    return lookup.facts.selectExpr(*table_keys, "inline(held)"), values_df
