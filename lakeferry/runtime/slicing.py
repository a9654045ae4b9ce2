"""Repartition data when Spark's size-based splits give too little parallelism."""

from __future__ import annotations

from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.runtime import files

MIN_SPLIT_BYTES = 4 * 1024 * 1024
REPARTITION_CHUNK_ROWS = 64

# Each write task sorts its rows in memory, using several hundred bytes per row.
ROWS_PER_TASK = 500_000
SLICES_PER_TASK = 4
MAX_SLICE_ROWS = ROWS_PER_TASK // SLICES_PER_TASK
MIN_SLICE_ROWS = 8_000


def repartition_scan(df: DataFrame, path: str, min_bytes: int = 0) -> DataFrame:
    """Repartition ``df``, a scan of the Parquet table at ``path``, if its parallelism is low.

    Tasks read whole row groups, so a table with only a few can't keep all cores busy. The shuffle
    is skipped for tables with enough files or row groups, which includes any large table, and for
    tables smaller than ``min_bytes``.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if files.count_children(spark, path) > cores:
        return df
    file_count, total_bytes = files.get_content_summary(spark, path)
    if file_count >= cores or total_bytes < min_bytes:
        return df
    if total_bytes >= cores * MIN_SPLIT_BYTES:
        first_file = unquote(spark.read.schema(df.schema).parquet(path).inputFiles()[0])
        # Splits are size-based, so balancing them takes a few row groups per core.
        if file_count * files.count_row_groups(spark, first_file) >= 2 * cores:
            return df
    partition_id = F.expr(
        f"int(_metadata.row_index div {REPARTITION_CHUNK_ROWS} % {cores})"
    )
    return df.repartitionById(cores, partition_id)


def repartition_by_group(
    df: DataFrame, group_col: str, count_col: str, total_rows: int
) -> DataFrame:
    """Repartition ``df`` so that each ``group_col`` value spans few tasks, and drop ``count_col``.

    ``count_col`` holds the row count of each row's table and determines its number of slices. Using
    row counts also splits tables of near-identical rows, which compress too well to split by size.
    Task count grows with the data instead of task size, and slices are assigned round-robin.

    A row's slice is derived from its hash and input partition ID. This spreads out both
    single-partition tables and exact duplicates, and is deterministic across task retries.
    """
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(total_rows / ROWS_PER_TASK),
    )
    rows_per_slice = max(MIN_SLICE_ROWS, total_rows // (num_tasks * SLICES_PER_TASK))
    num_slices = F.expr(f"{count_col} div {rows_per_slice} + 1")
    slice_id = F.pmod(
        F.hash(*df.columns).cast("bigint") + F.spark_partition_id(), num_slices
    )
    partition_id = F.pmod(F.hash(group_col) + slice_id, F.lit(num_tasks)).cast("int")
    return (
        df.withColumn("_task", partition_id)
        .drop(count_col)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )
