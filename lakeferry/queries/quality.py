"""Data quality checks and profiling queries to run on source rows before a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.jobs.bulk import quarantine_rejects
from lakeferry.operators import (
    counts,
    inference,
    profiling,
    references,
    sketches,
    validation,
    versions,
)
from lakeferry.plans import partitioning, workload
from lakeferry.runtime.scratch import new_scratch_path
from lakeferry.sinks.quarantine import Quarantine
from lakeferry.sources.export import Export


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the largest table, Ventas.Movimientos, to the target schema derived from the catalog."""
    export = Export(spark, folder)
    source_df = export.spread_table("source_rows")
    return validation.cast_to_target_schema(
        export.catalog.columns, source_df, "Ventas", "Movimientos", ["row_key"]
    )


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each column that violate its target type or not-null constraint."""
    export = Export(spark, folder)
    source_df = export.spread_table("source_rows")
    return validation.contract_violations(export.catalog.columns, source_df)


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows that can't be loaded and return them with the reason and invalid value."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine_rejects(Export(spark, folder), quarantine)
    return quarantine.read().drop("modified_at", "payload")


def quarantine_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid rows whose parent rows would be quarantined, per foreign key."""
    export = Export(spark, folder)
    return references.count_rows_orphaned_by_rejects(
        export.catalog, export.spread_table("source_rows")
    )


def key_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, changed and ambiguous keys per table before an upsert."""
    return versions.count_key_conflicts(Export(spark, folder).table("source_rows"))


def unsupported_type_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the data volume of each source type that has no standard mapping."""
    export = Export(spark, folder)
    return profiling.measure_unsupported_type_impact(
        export.catalog.columns, export.spread_table("source_rows")
    )


def narrowing_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid values per tinyint or float column that the standard type map can't preserve."""
    export = Export(spark, folder)
    return validation.count_narrowing_losses(
        export.catalog.columns, export.spread_table("source_rows")
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact column statistics to help choose types, keys and partition columns."""
    export = Export(spark, folder)
    return profiling.profile_columns(
        export.catalog.columns, export.spread_table("source_rows")
    )


def stale_row_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose catalog statistics differ from their actual row counts."""
    export = Export(spark, folder)
    return counts.find_stale_statistics(
        export.catalog.statistics, export.table("source_rows")
    )


def partition_skew_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Report the partition count and skew that each partition spec would produce."""
    export = Export(spark, folder)
    return partitioning.preview_skew(
        export.table("partition_specs"),
        export.catalog.columns,
        export.spread_table("source_rows"),
    )


def suggest_partition_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a partition column per table, aiming for even partitions of about a million rows."""
    export = Export(spark, folder)
    source_df = export.spread_table("source_rows")
    return partitioning.suggest_specs(export.catalog, source_df, least_rows=50)


def read_range_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Split each table of at least 100 rows into 8 equal-width key ranges, with row counts."""
    source_df = Export(spark, folder).table("source_rows")
    return workload.compute_equal_width_ranges(source_df, ranges=8, least_rows=100)


def approx_split_points(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate split points for 16 equal-frequency ledger ranges, by entry and by account."""
    ledger_df = Export(spark, folder).table("ledger_source")
    return workload.estimate_split_points(
        ledger_df, ["entry_id", "account_id"], ranges=16
    )


def approx_hot_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which values make up 10% or more of a column, in tables of at least 100 rows."""
    export = Export(spark, folder)
    return sketches.find_frequent_values(
        export.catalog.columns,
        export.spread_table("source_rows"),
        least_share=0.10,
        tolerance=0.02,
        least_rows=100,
    )


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the type family of every exported column, especially those not in the catalog."""
    export = Export(spark, folder)
    return inference.infer_type_families(
        export.catalog.columns, export.spread_table("source_rows")
    )
