"""Compare one typed table with its copy.

The ``key`` is unique and non-null in the source; the copy may contain any number of duplicates.
Values are compared exactly, using null-safe equality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.digests import DIGEST_COLUMNS, digest_sums, row_digest
from lakeferry.functions.names import quoted_col, quote
from lakeferry.runtime.joins import salted_join

_VARIABLE_LENGTH_TYPES = ("string", "binary")


def compare_groups(
    source: DataFrame, copy: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Return ``source_count``, ``copy_count`` and ``is_equal`` for each group on either side.

    A group is equal if both sides have the same multiset of rows. Digests are summed before the
    shuffle, so only one narrow row per group and task is shuffled.
    """
    digest = row_digest(source.columns)
    signed_digests = source.select(
        *group_cols, *digest, F.lit(1).alias("sign")
    ).unionByName(copy.select(*group_cols, *digest, F.lit(-1).alias("sign")))
    group_names = [quote(name) for name in signed_digests.columns[: len(group_cols)]]
    digests_match = " AND ".join(f"{digest_col} = 0" for digest_col in DIGEST_COLUMNS)
    return (
        signed_digests.groupBy(*group_names)
        .agg(
            F.expr("count_if(sign > 0) AS source_count"),
            F.expr("count_if(sign < 0) AS copy_count"),
            *digest_sums("sign"),
        )
        .selectExpr(
            *group_names,
            "source_count",
            "copy_count",
            f"source_count = copy_count AND {digests_match} AS is_equal",
        )
    )


def compare_by_key(source: DataFrame, copy: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's ``copy_count`` and ``verdict``: missing, extra, doubled, changed or equal."""
    key_cols = [quote(name) for name in key]
    return compare_groups(source, copy, key_cols).selectExpr(
        *key_cols,
        "copy_count",
        """CASE WHEN copy_count = 0 THEN 'missing'
                WHEN source_count = 0 THEN 'extra'
                WHEN copy_count > 1 THEN 'doubled'
                WHEN is_equal THEN 'equal'
                ELSE 'changed' END AS verdict""",
    )


def audit_sample(
    source: DataFrame, copy: DataFrame, key: Sequence[str], share: float, seed: int
) -> DataFrame:
    """Run :func:`compare_by_key` on a sample of keys, with ``share`` as the approximate fraction.

    Keys are sampled by hash before any shuffle, so both sides and every rerun use the same keys.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *map(quote, key)), 32)
    is_sampled = key_hash < int(share * 2**32)
    return compare_by_key(source.filter(is_sampled), copy.filter(is_sampled), key)


def find_row_differences(
    source: DataFrame, copy: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each ``'missing'``, ``'extra'`` or ``'changed'`` row with its ``changed_columns``."""
    changed_columns = [
        F.when(~F.col("original")[name].eqNullSafe(F.col("copied")[name]), name)
        for name in source.columns
        if name not in key
    ]
    extra_or_changed = (
        _join_source_and_copy(source, copy, key, "left")
        .filter("NOT original <=> copied")
        .select(
            *key,
            F.expr("if(original IS NULL, 'extra', 'changed') AS kind"),
            F.nvl2("original", F.concat_ws(",", *changed_columns), F.lit(None)).alias(
                "changed_columns"
            ),
        )
    )
    missing = source.select(*key).join(
        copy.select(*key).distinct(), list(key), "left_anti"
    )
    return extra_or_changed.union(missing.selectExpr("*", "'missing'", "NULL"))


def summarize_column_mismatches(
    source: DataFrame, copy: DataFrame, key: str, by: str
) -> DataFrame:
    """Count mismatches per column in rows joined on ``key``, grouped by the source column ``by``."""
    value_cols = [name for name in source.columns if name != key]

    def encode_mismatch(name: str) -> Column:
        original = F.col("original")[name]
        copied = F.col("copied")[name]
        mismatch_code = F.when(original.eqNullSafe(copied), "0").when(
            copied.isNull(), "1"
        )
        return mismatch_code.when(original.isNull(), "2").otherwise("3")

    # Encode each row pair as one digit per column to avoid unpivoting the wide rows.
    patterns = (
        _join_source_and_copy(source, copy, [key], "inner", by)
        .groupBy(by, F.concat(*map(encode_mismatch, value_cols)).alias("pattern"))
        .agg(F.expr("count(*) AS pairs"), F.min(key).alias("first_key"))
    )
    return (
        patterns.select(
            "*", F.posexplode(F.lit(value_cols)).alias("place", "column_name")
        )
        .selectExpr("*", "substring(pattern, place + 1, 1) AS digit")
        .groupBy(by, "column_name")
        .agg(
            F.expr("sum(pairs) AS pair_count"),
            F.expr("sum(if(digit = '1', pairs, 0)) AS became_null"),
            F.expr("sum(if(digit = '2', pairs, 0)) AS became_filled"),
            F.expr("sum(if(digit = '3', pairs, 0)) AS changed_count"),
            F.expr("min(if(digit = '0', NULL, first_key))").alias(f"first_{key}"),
        )
    )


def fingerprint(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute ``row_count``, the named ``aggregates``, ``null_values`` and a ``digest`` per group.

    Two sites can each run this on their own table and compare just the results.
    """
    null_count = sum(quoted_col(name).isNull().cast("int") for name in df.columns)
    return (
        df.select("*", *row_digest(df.columns))
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS row_count"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
            F.sum(null_count).alias("null_values"),
            *digest_sums(),
        )
        .withColumn(
            "digest", F.sha2(F.concat_ws("/", "row_count", *DIGEST_COLUMNS), 256)
        )
        .drop(*DIGEST_COLUMNS)
    )


def find_mismatched_ranges(
    source: DataFrame, copy: DataFrame, key: str, width_bits: Sequence[int]
) -> DataFrame:
    """Return mismatched integer key ranges at each ``level``, of width ``2 ** width_bits[level]``.

    Only the narrowest ranges are compared. The wider ones are rolled up from them, so each table is
    read once rather than once per level.
    """

    def get_range_start(name: str, bits: int) -> Column:
        return F.shiftleft(F.shiftright(quoted_col(name).cast("bigint"), bits), bits)

    leaf_ranges = compare_groups(
        source, copy, [get_range_start(key, min(width_bits)).alias("leaf")]
    )
    range_starts = F.array(*[get_range_start("leaf", bits) for bits in width_bits])
    return (
        leaf_ranges.select(
            "*", F.posexplode(range_starts).alias("level", "range_start")
        )
        .groupBy("level", "range_start")
        .agg(
            F.expr("sum(source_count) AS source_count"),
            F.expr("sum(copy_count) AS copy_count"),
            F.expr("bool_and(is_equal) AS is_equal"),
        )
        .filter("NOT is_equal")
        .drop("is_equal")
    )


def _join_source_and_copy(
    source: DataFrame,
    copy: DataFrame,
    key: Sequence[str],
    how: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Join each row of the copy (struct ``copied``) to its source row (struct ``original``).

    String and binary values can be arbitrarily long, so the join shuffles their hashes instead. The
    source columns in ``passthrough_cols`` are included unchanged.
    """

    def hash_if_variable_length(name: str, dtype: str) -> Column:
        hashed = F.when(
            quoted_col(name).isNotNull(), F.xxhash64(quoted_col(name))
        ).alias(name)
        return hashed if dtype in _VARIABLE_LENGTH_TYPES else quoted_col(name)

    row_struct = F.struct(
        *[hash_if_variable_length(name, dtype) for name, dtype in source.dtypes]
    )
    copy_rows = copy.select(*key, row_struct.alias("copied"))
    return salted_join(
        copy_rows,
        source.select(*key, *passthrough_cols, row_struct.alias("original")),
        key,
        how,
    )
