"""Deduplicate and audit row versions, since an export may contain the same key more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.keys import ROW_KEY, TABLE_KEY


def get_latest_versions(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version of each key, with any ``aggregates`` over all its versions.

    Versions are ordered by ``modified_at``, then ``payload``, with nulls lowest. Unlike a window,
    an aggregate reduces a key's versions before the shuffle, however many there are.
    """
    # Spark uses a sort-based aggregate here, which is fastest with a high-cardinality first column.
    latest_df = df.groupBy("row_key", *TABLE_KEY).agg(
        F.expr("max(struct(modified_at, payload)) AS newest"), *aggregates
    )
    return latest_df.select(
        *ROW_KEY, "newest.*", *latest_df.drop(*ROW_KEY, "newest").columns
    )


def count_key_conflicts(source_df: DataFrame) -> DataFrame:
    """Count duplicate and conflicting keys per table to show whether deduplication is safe.

    ``repeated_keys`` occur more than once. Of these, ``changed_keys`` have different payloads, and
    ``ambiguous_keys`` differ even at their latest timestamp, so the choice of row is arbitrary.
    """
    versions = source_df.selectExpr("*", "xxhash64(isnull(payload), payload) AS digest")
    # Get the max and min digest at the latest timestamp; bitwise NOT reverses the sort order.
    max_digest = "max(struct(modified_at, digest AS bits)).bits"
    min_digest = "~max(struct(modified_at, ~digest AS bits)).bits"
    key_metrics = versions.groupBy("row_key", *TABLE_KEY).agg(
        F.expr("count(*) AS times"),
        F.expr("min(digest) <> max(digest) AS is_changed"),
        F.expr(f"{min_digest} <> {max_digest} AS is_ambiguous"),
    )
    return key_metrics.groupBy(*TABLE_KEY).agg(
        F.expr("sum(times) AS row_count"),
        F.expr("count(*) AS key_count"),
        F.expr("count_if(times > 1) AS repeated_keys"),
        F.expr("count_if(is_changed) AS changed_keys"),
        F.expr("count_if(is_ambiguous) AS ambiguous_keys"),
        F.expr("max(times) AS most_versions"),
    )
