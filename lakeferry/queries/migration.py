"""Multi-table migration queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.filters import NameFilter
from lakeferry.functions.types import LOSSLESS_TYPES, SPARK_TYPES
from lakeferry.jobs.bulk import BulkMigration, replicate_packed
from lakeferry.jobs.migration import Migration, count_published_nulls, replicate
from lakeferry.jobs.snapshot import SNAPSHOT_SCHEMA, snapshot_as_of
from lakeferry.keys import COLUMN_KEY, TABLE_KEY
from lakeferry.plans.columns import describe_columns
from lakeferry.plans.settings import Rules, Selection
from lakeferry.plans.tables import plan_tables
from lakeferry.runtime.scratch import new_scratch_path
from lakeferry.sinks.packed import PackedStore
from lakeferry.sinks.quarantine import Quarantine
from lakeferry.sinks.versioned import VersionedTable, build_bucket_expr
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.export import Export
from lakeferry.sources.typed import FileTables

HEAD_OFFICE_SCHEMAS = NameFilter(
    "in", ["Ventas", "Contabilidad", "almacen", "RRHH", "dbo"]
)
EXCLUDE_DOCUMENT_TYPES = NameFilter("not in", ["image", "xml"])
PERMISSIVE_RULES = Rules(skip_empty=False, drop_opaque=True)

TYPED_DATABASE = {
    "geo": ["region", "nation"],
    "sales": ["customer", "orders", "lineitem"],
    "inventory": ["part", "supplier"],
    "web": ["events", "pages"],
    "corpus": ["documents", "embeddings", "benchmark", "labels", "conversations"],
}

_INCREMENTAL_RESULT_COLUMNS = [
    *TABLE_KEY,
    "status",
    "published_count",
    "rejected_count",
]


def migrate_database(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the head-office schemas, excluding image and XML columns, and check row counts."""
    return _create_head_office_migration(Export(spark, folder)).run().drop("obstacle")


def migrate_all_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the supported columns of all tables in all schemas, one directory per table."""
    export = Export(spark, folder)
    migration = BulkMigration(
        export,
        new_scratch_path(spark, "mount"),
        rules=Rules(drop_opaque=True),
        partition_specs=export.table("partition_specs"),
    )
    folder_expr = "if(status = 'copied', table_schema || '/' || lower(table_name), NULL) AS folder"
    return migration.run().selectExpr(
        *TABLE_KEY,
        "status",
        "source_count",
        "rejected_count",
        folder_expr,
        "published_count",
        "is_match",
    )


def migrate_lossless_database(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the head-office schemas with lossless types, keeping all columns and empty tables."""
    export = Export(spark, folder)
    return Migration(
        export,
        new_scratch_path(spark, "mount"),
        selection=Selection(HEAD_OFFICE_SCHEMAS),
        rules=Rules(type_map=LOSSLESS_TYPES, skip_empty=False),
        partition_specs=export.table("partition_specs"),
    ).run()


def migrate_new_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the head-office schemas that are missing from the lake's file listing."""
    export = Export(spark, folder)
    return (
        _create_head_office_migration(export)
        .run_new_schemas(export.listing())
        .select(*_INCREMENTAL_RESULT_COLUMNS)
    )


def migrate_new_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the tables that are missing from already published head-office schemas."""
    export = Export(spark, folder)
    return (
        _create_head_office_migration(export)
        .run_new_tables(export.listing())
        .select(*_INCREMENTAL_RESULT_COLUMNS)
    )


def resume_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted head-office migration from the lake state recorded in the export."""
    export = Export(spark, folder)
    result_df = _create_head_office_migration(export).resume(
        export.listing(), export.lake()
    )
    return result_df.drop("source_count")


def replicate_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load all supported head-office columns into a warehouse and return a per-column summary."""
    export = Export(spark, folder)
    specs_df = export.table("partition_specs")
    plan = plan_tables(
        export.catalog, Selection(HEAD_OFFICE_SCHEMAS), PERMISSIVE_RULES, specs_df
    )
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return replicate(export, plan, Warehouse.private(spark), quarantine)


def replicate_all_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Load the supported columns of all tables in all schemas into a single packed store."""
    export = Export(spark, folder)
    plan = plan_tables(export.catalog, rules=PERMISSIVE_RULES)
    return replicate_packed(
        export, plan, PackedStore(spark, new_scratch_path(spark, "store"))
    )


def migrate_typed_database(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a database of typed files, skipping nested columns, and report on each column."""
    get_path = Export(spark, folder).path
    paths = {
        schema: {name: get_path(name) for name in names}
        for schema, names in TYPED_DATABASE.items()
    }
    source = FileTables(spark, paths)
    rules = Rules(type_map=SPARK_TYPES, skip_empty=False, drop_opaque=True)
    migration = Migration(source, new_scratch_path(spark, "mount"), rules=rules)
    result_df = migration.run()
    null_counts_df = count_published_nulls(
        migration.mount, result_df.filter("status = 'copied'")
    )
    return (
        describe_columns(source.catalog.columns, rules)
        .join(result_df, TABLE_KEY)
        .join(null_counts_df, [*TABLE_KEY, "target_name"], "left")
        .selectExpr(
            *COLUMN_KEY,
            "ordinal_position",
            "if(target_type IS NULL, 'unsupported', status) AS status",
            "source_count",
            "published_count",
            "null_count",
        )
    )


def consistent_live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot all tables as of the latest change in the export, in a single commit."""
    export = Export(spark, folder)
    bucket_expr = build_bucket_expr(
        TABLE_KEY, "row_key", export.table("source_rows").count()
    )
    target = VersionedTable(
        spark, new_scratch_path(spark, "snapshot"), SNAPSHOT_SCHEMA, bucket_expr
    )
    return snapshot_as_of(export, target)


def _create_head_office_migration(export: Export) -> Migration:
    return Migration(
        export,
        new_scratch_path(export.spark, "mount"),
        selection=Selection(schemas=HEAD_OFFICE_SCHEMAS, types=EXCLUDE_DOCUMENT_TYPES),
        partition_specs=export.table("partition_specs"),
    )
