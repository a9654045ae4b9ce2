"""Copy, refresh and reconcile the ledger, a large typed table with a stale published copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.jobs import refresh
from lakeferry.operators import diff
from lakeferry.plans.specs import TableSpec
from lakeferry.runtime.fanout import run_concurrently
from lakeferry.runtime.scratch import new_scratch_path
from lakeferry.sinks.mount import Mount
from lakeferry.sinks.versioned import VersionedTable
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.export import Export

PRIMARY_KEY = "entry_id"
PARTITION_COLUMNS = ("fiscal_year", "branch_code")
PORTABLE_FORMATS = ("parquet", "orc", "json", "csv")
_LEDGER_TABLE_NAME = ("Libro", "Apuntes")


def snapshot_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the stale copy in a warehouse table with the current ledger and read it back."""
    source_df, copy_df = _read_source_and_copy(spark, folder)
    warehouse, table_spec = _create_seeded_warehouse(copy_df)
    warehouse.overwrite(table_spec, source_df)
    return warehouse.read(*_LEDGER_TABLE_NAME)


def snapshot_copy_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the ledger into a table partitioned by fiscal year and branch, and read it back."""
    source_df, _ = map(_nullify_empty_branch, _read_source_and_copy(spark, folder))
    warehouse, table_spec = _create_seeded_warehouse(source_df, PARTITION_COLUMNS)
    return table_spec.in_order(warehouse.read(*_LEDGER_TABLE_NAME))


def snapshot_copy_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ledger, excluding ``voucher``, in four file formats and read each copy back."""
    source_df = Export(spark, folder).table("ledger_source").drop("voucher")
    table_spec = TableSpec.like(source_df, *_LEDGER_TABLE_NAME)

    def write_and_read_back(file_format: str) -> DataFrame:
        mount = Mount(spark, new_scratch_path(spark, file_format), file_format)
        mount.publish(table_spec, source_df)
        return mount.read(*_LEDGER_TABLE_NAME).select(
            F.lit(file_format).alias("file_format"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, write_and_read_back, PORTABLE_FORMATS),
    )


def incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert entries modified at or after the copy's high-water mark and return the result."""
    source_df, copy_df = _read_source_and_copy(spark, folder)
    target = VersionedTable.holding(copy_df, ranged=PRIMARY_KEY)
    return refresh.upsert_changes(target, source_df, [PRIMARY_KEY], "modified_at")


def sync_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Synchronize the stale copy with the source and return the action taken for each entry."""
    source_df, copy_df = _read_source_and_copy(spark, folder)
    return refresh.sync(
        VersionedTable.holding(copy_df, ranged=PRIMARY_KEY), source_df, [PRIMARY_KEY]
    )


def repair_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite only the copy's (fiscal year, branch) partitions that differ from the source."""
    source_df, copy_df = map(
        _nullify_empty_branch, _read_source_and_copy(spark, folder)
    )
    return refresh.repair_partitions(
        *_create_seeded_warehouse(copy_df, PARTITION_COLUMNS), source_df
    )


def row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries that differ between source and copy, with their changed columns."""
    return diff.find_row_differences(
        *_read_source_and_copy(spark, folder), [PRIMARY_KEY]
    )


def column_mismatch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize mismatches between source and copy by column and fiscal year."""
    return diff.summarize_column_mismatches(
        *_read_source_and_copy(spark, folder), PRIMARY_KEY, by="fiscal_year"
    )


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals and a content digest per year, separately for source and copy."""
    control_totals = {
        "amount_sum": F.expr("sum(CAST(amount AS decimal(38,2)))"),
        "first_modified": F.min("modified_at"),
        "last_modified": F.max("modified_at"),
    }

    def compute_fingerprint(side: str, df: DataFrame) -> DataFrame:
        # Count distinct IDs separately to avoid shuffling all the other aggregates for every ID.
        id_counts_df = df.groupBy("fiscal_year").agg(
            F.count_distinct(PRIMARY_KEY).alias("id_count")
        )
        metrics_df = diff.fingerprint(df, ["fiscal_year"], control_totals).join(
            id_counts_df, "fiscal_year"
        )
        columns = [
            "fiscal_year",
            "row_count",
            "id_count",
            *control_totals,
            "null_values",
            "digest",
        ]
        return metrics_df.select(F.lit(side).alias("side"), *columns)

    source_df, copy_df = _read_source_and_copy(spark, folder)
    return compute_fingerprint("source", source_df).unionByName(
        compute_fingerprint("copy", copy_df)
    )


def locate_mismatch_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the key ranges that need reloading, narrowing over five levels to 16 IDs per range."""
    return diff.find_mismatched_ranges(
        *_read_source_and_copy(spark, folder),
        PRIMARY_KEY,
        width_bits=[36, 28, 20, 12, 4],
    )


def sampled_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comparison result for each entry in a deterministic 10% sample."""
    return diff.audit_sample(
        *_read_source_and_copy(spark, folder), [PRIMARY_KEY], share=0.1, seed=0
    )


def _read_source_and_copy(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    export = Export(spark, folder)
    return export.table("ledger_source"), export.table("ledger_copy")


def _nullify_empty_branch(entries: DataFrame) -> DataFrame:
    """Convert empty branch codes to null; the two are equivalent and share a partition."""
    return entries.withColumn("branch_code", F.expr("nullif(branch_code, '')"))


def _create_seeded_warehouse(
    rows: DataFrame, partition_by: tuple[str, ...] = ()
) -> tuple[Warehouse, TableSpec]:
    warehouse = Warehouse.private(rows.sparkSession)
    table_spec = TableSpec.like(rows, *_LEDGER_TABLE_NAME, partition_by)
    warehouse.load(table_spec, rows)
    return warehouse, table_spec
