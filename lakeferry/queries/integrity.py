"""Source-to-lake integrity checks and repairs for the discrepancies they find."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.jobs import upkeep
from lakeferry.jobs.verification import reconcile, verify
from lakeferry.keys import FOLDER_KEY, TABLE_KEY
from lakeferry.operators import counts, drift, forecast, inventory, reports, sketches
from lakeferry.operators.reconcile import compare_content, find_mismatched_keys
from lakeferry.operators.references import count_foreign_key_violations
from lakeferry.plans.settings import Rules
from lakeferry.plans.tables import plan_tables
from lakeferry.runtime.scratch import new_scratch_path
from lakeferry.sinks.versioned import VersionedTable
from lakeferry.sources.export import Export


def verify_migration_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts for a 40% sample of schemas and tables; write the report and JSON."""
    export = Export(spark, folder)
    reconciled_df = verify(export, export.lake(), percent=40, seed=25).tables
    return reconciled_df.selectExpr("* EXCEPT (status)", "status = 'match' AS is_match")


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual row count of each source table as a pre-cutover baseline."""
    export = Export(spark, folder)
    return export.with_source_count(export.catalog.tables.select(*TABLE_KEY))


def destination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lake row count of each source table without reading source rows.

    The count is null if the table has no folder in the lake.
    """
    export = Export(spark, folder)
    return export.lake().with_destination_count(
        export.catalog.tables.select(*TABLE_KEY)
    )


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and lake row counts for every table."""
    export = Export(spark, folder)
    return reconcile(export, export.lake(), export.catalog.tables)


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the full row count reconciliation into per-schema and overall totals."""
    return counts.totals(reconcile_counts(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sign-off report for all published tables and return its lines."""
    lines_df = reports.build_report_lines(
        reconcile_counts(spark, folder).filter("status <> 'absent'")
    )
    reports.write_report(lines_df, new_scratch_path(spark, "report"))
    return lines_df


def integrity_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Return source and lake row counts as one JSON document per schema."""
    return reports.build_schema_documents(reconcile_counts(spark, folder))


def reconcile_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, extra and duplicated keys in the published tables."""
    export = Export(spark, folder)
    source_and_lake = export.table("source_rows"), export.table("lake_rows")
    return find_mismatched_keys(_get_published_tables(export), *source_and_lake)


def reconcile_content(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows with identical source and lake values in each published table."""
    export = Export(spark, folder)
    return compare_content(
        _get_published_tables(export),
        export.catalog.columns,
        *_read_source_and_lake_rows(export),
    )


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each foreign key in the source and in the lake."""
    export = Export(spark, folder)
    return count_foreign_key_violations(
        export.catalog, *_read_source_and_lake_rows(export)
    )


def approx_distinct_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate source and lake distinct counts per column to detect cardinality loss."""
    export = Export(spark, folder)
    return sketches.estimate_distinct_counts(
        export.catalog.columns, *_read_source_and_lake_rows(export)
    )


def approx_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find source keys missing from their published table using a Bloom filter.

    False positives in the filter can hide a few missing keys.
    """
    export = Export(spark, folder)
    return sketches.find_missing_keys(
        export.table("source_rows"), export.table("lake_rows")
    )


def recopy_mismatched_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reload tables whose row counts differ from the source, working on a copy of the lake."""
    export = Export(spark, folder)
    return upkeep.reload_mismatched_tables(_create_lake_table(export), export)


def republish_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Reload each published table whose source rows are all valid; leave the rest unchanged."""
    export = Export(spark, folder)
    plan = plan_tables(export.catalog, rules=Rules(skip_empty=False, drop_opaque=True))
    return upkeep.republish(
        _create_lake_table(export), export, plan, new_scratch_path(spark, "report")
    )


def backfill_added_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill published rows with the columns added to the source since publication."""
    export = Export(spark, folder)
    return upkeep.backfill(_create_lake_table(export), export)


def mount_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize file counts and data and non-data bytes for each table folder in the lake."""
    return inventory.summarize_table_folders(Export(spark, folder).listing())


def orphan_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Find published tables that no longer exist in the source. Nothing is deleted."""
    export = Export(spark, folder)
    lake_df = export.table("lake_rows")
    return inventory.find_orphan_folders(
        export.listing(), export.catalog.tables, lake_df
    )


def outdated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find published tables whose source has changed since they were loaded."""
    export = Export(spark, folder)
    return inventory.find_outdated_tables(
        export.catalog, export.table("source_rows"), export.table("lake_rows")
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect columns added to or dropped from the source since each table was published."""
    export = Export(spark, folder)
    changes_df = drift.detect_column_changes(
        export.catalog.columns, export.spread_table("lake_rows")
    )
    return changes_df.drop("column_name")


def match_renamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each apparently new source column is a rename of a published column."""
    export = Export(spark, folder)
    return drift.match_renames(
        export.catalog.columns, *_read_source_and_lake_rows(export)
    )


def forecast_published_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual or predicted storage size of each table in the lake."""
    export = Export(spark, folder)
    return forecast.forecast_sizes(export.catalog, export.listing())


def _get_published_tables(export: Export) -> DataFrame:
    return export.listing().flag(export.catalog.tables, "is_listed").filter("is_listed")


def _read_source_and_lake_rows(export: Export) -> tuple[DataFrame, DataFrame]:
    return export.spread_table("source_rows"), export.spread_table("lake_rows")


def _create_lake_table(export: Export) -> VersionedTable:
    return VersionedTable.holding(export.table("lake_rows"), together=FOLDER_KEY)
