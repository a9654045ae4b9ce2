"""Tests for runtime utilities: correct results and balanced partitions, including under data skew."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.runtime import fanout, files, scratch
from lakeferry.runtime.joins import BROADCAST_LIMIT_SETTING, Lookup
from lakeferry.runtime.ordering import with_running_totals
from lakeferry.runtime.slicing import repartition_by_group
from tests.support import configured

ROW_COUNT = 240_000
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return skewed data: a third of the rows are duplicates with key 0, and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 1000 END AS key"
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(key_expr)


def get_max_rows_per_task(df: DataFrame, condition: str = "true") -> int:
    per_task = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    return max(
        row[1] for row in per_task.agg(F.expr(f"count_if({condition})")).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_over_broadcast_limit_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(0, 1_000, 2).selectExpr("id AS key", "string(id) AS fact")
    with configured(spark, {BROADCAST_LIMIT_SETTING: 100, **FIXED_PARTITIONS_CONF}):
        lookup = Lookup(lookup_df, ["key"])
        actual_df = lookup.join(skewed, how)
        expected_df = skewed.join(lookup_df, "key", how)
        assert not lookup.fits_broadcast
        assert (
            actual_df.exceptAll(expected_df).isEmpty()
            and expected_df.exceptAll(actual_df).isEmpty()
        )


def test_excluded_columns_are_omitted_from_size_estimate_and_join(spark):
    lookup_df = spark.range(3).selectExpr(
        "id", "1 AS small", "repeat('x', 5000) AS large"
    )
    with configured(spark, {BROADCAST_LIMIT_SETTING: 1_000}):
        lookup = Lookup(lookup_df, ["id"], set_aside=["large"])
        assert lookup.fits_broadcast and not Lookup(lookup_df, ["id"]).fits_broadcast
    assert lookup.join(spark.range(3)).columns == ["id", "small"]
    assert lookup.facts.columns == lookup_df.columns


def test_join_distributes_hot_key_across_tasks(spark, skewed):
    with configured(spark, {BROADCAST_LIMIT_SETTING: 0, **FIXED_PARTITIONS_CONF}):
        joined_df = Lookup(spark.range(1_000).toDF("key"), ["key"]).join(skewed)
        assert get_max_rows_per_task(joined_df, "key = 0") <= ROW_COUNT / 3 / 2


def test_repartition_by_group_splits_only_large_groups(skewed):
    sized_df = skewed.selectExpr("key", f"if(key = 0, {ROW_COUNT // 3}, 200) AS size")
    repartitioned_df = repartition_by_group(sized_df, "key", "size", ROW_COUNT)
    partition_counts_df = (
        repartitioned_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert repartitioned_df.count() == ROW_COUNT
    assert get_max_rows_per_task(repartitioned_df, "key = 0") <= ROW_COUNT / 3 / 2
    assert [key for key, count in partition_counts_df.collect() if count > 1] == [0]


@pytest.mark.parametrize("readers", [1, 16])
def test_repartition_by_group_bounds_partition_size_for_large_input(spark, readers):
    total_rows = 1_000_000 * spark.sparkContext.defaultParallelism
    df = spark.range(0, total_rows, 1, readers).selectExpr(
        "*", "0 AS key", f"{total_rows} AS size"
    )
    repartitioned_df = repartition_by_group(df, "key", "size", total_rows)
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert repartitioned_df.columns == ["id", "key"]
    assert sum(partition_sizes) == total_rows and max(partition_sizes) < 700_000


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(500).selectExpr("(id * 37) % 500 AS place", "id % 7 AS amount")
    with configured(spark, FIXED_PARTITIONS_CONF):
        totals_df = with_running_totals(
            df, ["place"], total=F.col("amount"), rank=F.lit(1)
        )
        actual = totals_df.orderBy("place").collect()
        assert get_max_rows_per_task(totals_df) < 300
    assert [row.rank for row in actual] == list(range(1, 501))
    assert [row.total for row in actual] == list(
        accumulate(row.amount for row in actual)
    )


def test_run_concurrently_stops_scheduling_after_failure(spark):
    started_items = []

    def record_and_fail(item: int) -> None:
        started_items.append(item)
        raise RuntimeError("stop")

    with pytest.raises(RuntimeError, match="stop"):
        list(fanout.run_concurrently(spark, record_and_fail, range(1_000)))
    assert len(started_items) <= fanout.DEFAULT_CONCURRENCY


def test_to_dataframe_preserves_rows_beyond_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(fanout, "ROWS_HELD_IN_MEMORY", 4)
    rows = [(number,) for number in range(10)]
    assert sorted(fanout.to_dataframe(spark, rows, "n int").collect()) == rows


def test_materialize_writes_under_scratch_root(spark):
    root = files.qualify_path(spark, scratch.get_scratch_root(spark))
    materialized_files = scratch.materialize(spark.range(3)).inputFiles()
    assert materialized_files and all(
        files.qualify_path(spark, path).startswith(root) for path in materialized_files
    )


def test_scratch_scope_deletes_only_files_created_within_scope(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert existing_df.count() == scratch.materialize(spark.range(3)).count() == 3


def test_create_text_file_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    files.create_text_file(spark, path, "año")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, path, "other")
    assert files.read_text(spark, path) == "año"
