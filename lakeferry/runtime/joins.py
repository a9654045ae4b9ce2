"""Skew-aware joins between a large DataFrame and one with few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lakeferry.functions.names import quoted_col, unique_column_name
from lakeferry.runtime.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.lakeferry.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 48
WORD_BYTES = 8

HOT_KEY_ROWS = 20_000
HOT_KEY_PROBE_SHARE = 0.002
MAX_HOT_KEYS = 1_000
MAX_PUSHDOWN_KEYS = 1_000


class Lookup:
    """A lookup table, such as per-table column metadata, for joining to large DataFrames.

    Even catalog metadata grows with the database, so the lookup's size is estimated while it is
    checkpointed. If it fits the broadcast limit, it is broadcast to avoid shuffling the large side.
    Otherwise, only the hot keys are broadcast and the remaining rows use a shuffle join. If the
    lookup rows for the hot keys also exceed the limit, those keys are salted.

    Columns in ``set_aside`` are excluded from joins but remain available in :attr:`facts`. Any
    aggregate ``metrics`` are computed in the same pass as the checkpoint.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        set_aside: Sequence[str] = (),
        **metrics: Column,
    ):
        limit = lookup_df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self._limit = int(limit)
        self._size = _estimate_total_bytes(lookup_df.drop(*set_aside).schema)
        self.keys = list(keys)
        self.facts, self.totals = checkpoint_with_metrics(
            lookup_df, bytes=self._size, **metrics
        )
        self.fits_broadcast = self.totals["bytes"] <= self._limit
        self._attached = self.facts.drop(*set_aside)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table with an inner, left, semi or anti join.

        Hot key detection affects only the query plan, never the result.
        """
        if self.fits_broadcast:
            return rows.join(F.broadcast(self._attached), self.keys, how)
        is_hot_key = _build_hot_key_condition(rows, self.keys)
        if is_hot_key is None:
            return rows.join(self._attached, self.keys, how)
        hot_lookup_df, metrics = checkpoint_with_metrics(
            self._attached.filter(is_hot_key), bytes=self._size
        )
        if metrics["bytes"] > self._limit:
            return _salted_join(rows, self._attached, self.keys, is_hot_key, how)
        hot_joined_df = rows.filter(is_hot_key).join(
            F.broadcast(hot_lookup_df), self.keys, how
        )
        return hot_joined_df.union(
            rows.filter(~is_hot_key).join(self._attached, self.keys, how)
        )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``keys_df``, to be filtered exactly downstream.

    A small key set is pushed down as one IN predicate per column, so the scan can skip files and
    row groups.
    """
    key_rows = keys_df.take(MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        return Lookup(keys_df, keys_df.columns).join(rows, "left_semi")
    for name in keys_df.columns:
        rows = rows.filter(quoted_col(name).isin({key[name] for key in key_rows}))
    return rows


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks."""
    is_hot_key = _build_hot_key_condition(skewed_df, keys)
    if is_hot_key is None:
        return skewed_df.join(lookup_df, list(keys), how)
    return _salted_join(skewed_df, lookup_df, keys, is_hot_key, how)


def _salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column,
    how: str,
) -> DataFrame:
    """Join after salting the hot keys with each row's input partition ID.

    This spreads out even exact duplicates and, unlike a random salt, is deterministic across task
    retries. Matching rows in ``lookup_df`` are replicated once per salt value.
    """
    num_partitions = int(
        skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = F.when(is_hot_key, num_partitions).otherwise(1)
    salt_col = unique_column_name("_salt", skewed_df.columns + lookup_df.columns)
    salted_df = skewed_df.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def _estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the rows' hash table size in Spark's internal format."""
    row_bytes = sum(
        (
            _estimate_value_bytes(quoted_col(field.name), field.dataType)
            for field in schema
        ),
        ROW_OVERHEAD_BYTES,
    )
    return F.coalesce(F.sum(F.lit(row_bytes)), F.lit(0))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's size: one word if fixed-width, otherwise its payload plus two words."""
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.zeroifnull(F.octet_length(value))
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        estimate_element = partial(_estimate_value_bytes, kind=kind.elementType)
        array_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + estimate_element(x)
        )
        payload_bytes = F.zeroifnull(array_bytes) + WORD_BYTES
    elif isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        payload_bytes = _estimate_value_bytes(
            F.map_keys(value), keys_type
        ) + _estimate_value_bytes(F.map_values(value), values_type)
    else:
        return WORD_BYTES
    return payload_bytes + 2 * WORD_BYTES


def _build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Sample ``rows`` and return a predicate matching its hot keys, or ``None`` if it has none."""
    key_hash = F.xxhash64(
        *[quoted_col(key).cast(rows.schema[key].dataType) for key in keys]
    )
    hot_keys_df = (
        rows.select(key_hash.alias("value"))
        .sample(HOT_KEY_PROBE_SHARE, seed=0)
        .groupBy("value")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * HOT_KEY_PROBE_SHARE)
    )
    hot_hashes = [
        row.value for row in hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
