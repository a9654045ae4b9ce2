"""Deterministic two-stage sampling: sample schemas, then tables within each sampled schema.

Candidates are ranked by a hash of the seed and their name, so a sample is independent of row
order and partitioning, and a larger sample is always a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.keys import TABLE_KEY
from lakeferry.runtime.ordering import with_running_totals


def sample_size(count_col: str, percent_col: str) -> Column:
    """Return the given percentage of a count, rounded up, or the full count if it is below two.

    Integer arithmetic avoids floating-point error, so 28 percent of 25 is exactly 7.
    """
    size_expr = f"({count_col} * least({percent_col}, 100) + 99) div 100"
    return F.expr(f"if({count_col} < 2, {count_col}, {size_expr})")


def sample_schemas(tables: DataFrame, percents: Sequence[int], seed: int) -> DataFrame:
    """Return the schemas sampled at each ``pct``, with ``schema_rank`` and ``table_count``."""
    sampled = _explode_by_percent(_rank_schemas(tables, seed), percents)
    return sampled.select("pct", "table_schema", "schema_rank", "table_count")


def sample_tables(tables: DataFrame, percents: Sequence[int], seed: int) -> DataFrame:
    """Return the tables sampled at each ``pct``, with ``schema_rank`` and ``table_rank``.

    A table's rank is its global row number minus its schema's offset, so ranking is spread across
    tasks even when one schema holds most of the tables.
    """
    schemas = _rank_schemas(tables, seed)
    sampled_schemas = _explode_by_percent(schemas, [max(percents)]).drop("pct")
    ranked = with_running_totals(
        tables.select(*TABLE_KEY, _seeded_hash(seed, *TABLE_KEY)).join(
            sampled_schemas, "table_schema"
        ),
        ["schema_rank", "lot", "table_name"],
        place=F.lit(1),
    ).withColumn("table_rank", F.expr("place - (tables_so_far - table_count)"))
    sampled = _explode_by_percent(ranked, percents).filter(
        F.col("table_rank") <= sample_size("table_count", "pct")
    )
    return sampled.select("pct", *TABLE_KEY, "schema_rank", "table_rank")


def _seeded_hash(seed: int, *columns: str) -> Column:
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *columns)).alias("lot")


def _rank_schemas(tables: DataFrame, seed: int) -> DataFrame:
    schemas = tables.groupBy("table_schema").agg(F.expr("count(*) AS table_count"))
    ranked = with_running_totals(
        schemas.select("*", _seeded_hash(seed, "table_schema")),
        ["lot", "table_schema"],
        schema_rank=F.lit(1),
        tables_so_far=F.col("table_count"),
    )
    return ranked.drop("lot").withColumn(
        "schema_count", schemas.selectExpr("count(*)").scalar()
    )


def _explode_by_percent(ranked: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Emit each row once for every percentage at which its schema is sampled."""
    if min(percents) < 0:
        raise ValueError(f"a sample percentage can't be negative: {min(percents)}")
    exploded = ranked.withColumn("pct", F.explode(F.lit(sorted(set(percents)))))
    return exploded.filter(F.col("schema_rank") <= sample_size("schema_count", "pct"))
