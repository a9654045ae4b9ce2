"""Streaming queries that process all available files in an export and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.runtime.scratch import new_scratch_path
from lakeferry.sources.export import DEFAULT_MOUNT, Export, ExportedLake
from lakeferry.streaming.loading import RowRoutingJob
from lakeferry.streaming.monitoring import (
    CopyProgressJob,
    RowCountValidationJob,
    LoadThroughputJob,
)


def stream_validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Route incoming rows to the target or the quarantine and count them by outcome."""
    export = Export(spark, folder)
    job = RowRoutingJob(
        spark, new_scratch_path(spark, "routing"), export.catalog.columns
    )
    return job.catch_up(export.spread_stream("source_rows"))


def stream_copy_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rows loaded into the lake and report copy progress per table."""
    export = Export(spark, folder)
    job = CopyProgressJob(spark, new_scratch_path(spark, "progress"), export.catalog)
    return job.catch_up(export.stream("lake_rows"))


def stream_load_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rows loaded into the lake and aggregate throughput by schema and hour."""
    job = LoadThroughputJob(spark, new_scratch_path(spark, "throughput"))
    return job.catch_up(Export(spark, folder).stream("lake_rows"))


def stream_verify_finished_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lake's file listing and check each table's row count once ``_SUCCESS`` appears."""
    export = Export(spark, folder)
    lake = ExportedLake(export.table("lake_rows"))
    log_path = new_scratch_path(spark, "checks")
    job = RowCountValidationJob(log_path, export, lake, DEFAULT_MOUNT, count_once=True)
    return job.catch_up(export.stream("mount_files"))
