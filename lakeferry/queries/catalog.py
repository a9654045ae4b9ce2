"""Metadata-only catalog queries that do not read table data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.filters import NameFilter
from lakeferry.plans import (
    columns,
    dependencies,
    discovery,
    increments,
    partitioning,
    sampling,
    tables,
    workload,
)
from lakeferry.plans.settings import Selection
from lakeferry.sources.export import Export

EXCLUDE_HR_SCHEMA = NameFilter("<>", "RRHH")

SCHEMA_FILTERS = {
    "all": NameFilter("in", []),
    "in_list": NameFilter("in", ["Ventas", "almacen", "contabilidad", "D'Vex"]),
    "in_one": NameFilter("in", ["RRHH"]),
    "not_in": NameFilter("not in", ["dbo", "RRHH"]),
    "equal": NameFilter("=", "Ventas"),
    "not_equal": NameFilter("<>", "dbo"),
    "like": NameFilter("like", "_uc_%a_1%"),
    "not_like": NameFilter("not like", "suc%"),
}

_DOCUMENT_TABLES = ["Pedidos", "Facturas", "Bitacora", "Guías de Envío"]
TABLE_FILTERS = {
    "all": NameFilter("in", []),
    "in_list": NameFilter("in", _DOCUMENT_TABLES),
    "not_in": NameFilter("not in", _DOCUMENT_TABLES),
    "like": NameFilter("like", "tmp_%"),
    "except_pairs": NameFilter(
        "not in", [("Ventas", "Facturas"), ("RRHH", "Clientes")]
    ),
}

SNAKE_CASE_REPLACEMENTS = {
    "ñ": "ni",
    " ": "_",
    "(": "_",
    ")": "",
    "%": "pct",
    "__": "_",
}
SAMPLE_PERCENTS = [0, 1, 28, 50, 150]
SAMPLE_SEED = 7
PRIORITY_TABLES = NameFilter("in", ["Asientos", "Cobros", "Reclamos", "Renglones"])


def discover_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the column plan, excluding the HR schema, temp and empty tables, images and XML."""
    selection = Selection(
        schemas=EXCLUDE_HR_SCHEMA,
        tables=NameFilter("not like", "tmp%"),
        types=NameFilter("not in", ["image", "xml"]),
    )
    return discovery.discover_columns(Export(spark, folder).catalog, selection)


def filter_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """List the schemas matched by each of eight filters, for comparison before a run."""
    schemas = discovery.schemas(Export(spark, folder).catalog)
    predicates = {
        name: name_filter.on("table_schema")
        for name, name_filter in SCHEMA_FILTERS.items()
    }
    return _apply_named_filters(schemas, predicates)


def filter_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List non-dbo tables matched by each of five filters, by name, pattern or (schema, table)."""
    selection = Selection(schemas=NameFilter("<>", "dbo"))
    predicates = {
        name: name_filter.on("table_name", "table_schema")
        for name, name_filter in TABLE_FILTERS.items()
    }
    return _apply_named_filters(
        selection.of_tables(Export(spark, folder).catalog.tables), predicates
    )


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return source column metadata, excluding large object (LOB) types."""
    selection = Selection(types=NameFilter("not in", ["image", "xml", "text", "ntext"]))
    return discovery.get_source_columns(Export(spark, folder).catalog, selection)


def empty_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List tables outside the HR schema that are empty according to the source statistics."""
    return discovery.find_empty_tables(
        Export(spark, folder).catalog, Selection(EXCLUDE_HR_SCHEMA)
    )


def drop_empty_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables and views to copy, excluding empty ones."""
    catalog = Export(spark, folder).catalog
    return discovery.drop_empty_tables(catalog.tables, catalog)


def new_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """List schemas not yet in the lake, with their tables and catalog row counts."""
    export = Export(spark, folder)
    return increments.new_schemas(export.catalog, export.listing())


def new_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List tables that have no folder in the lake yet."""
    export = Export(spark, folder)
    return increments.new_tables(export.catalog, export.listing())


def catalog_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a full catalog scan: tables per schema and overall totals."""
    return discovery.progress(Export(spark, folder).catalog.tables)


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each column name under the default and snake case normalization rules."""
    catalog = Export(spark, folder).catalog
    return columns.compare_name_rules(catalog.columns, SNAKE_CASE_REPLACEMENTS)


def column_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that map to the same target name within a table."""
    return columns.find_name_collisions(Export(spark, folder).catalog.columns)


def map_column_types_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's target type under the lossless type mapping."""
    return columns.map_lossless_types(Export(spark, folder).catalog.columns)


def target_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """Generate each target table's CREATE TABLE statement for review, without executing it."""
    export = Export(spark, folder)
    return tables.build_create_statements(
        export.catalog, export.table("partition_specs")
    )


def migration_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which tables are ready to migrate and what blocks the rest."""
    return tables.assess_readiness(Export(spark, folder).catalog)


def validate_partition_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each user-defined partition spec against the catalog."""
    export = Export(spark, folder)
    return partitioning.validate_specs(export.table("partition_specs"), export.catalog)


def sample_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Sample schemas for an integrity check at each of five percentages."""
    catalog_tables = Export(spark, folder).catalog.tables
    return sampling.sample_schemas(catalog_tables, SAMPLE_PERCENTS, SAMPLE_SEED)


def sample_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Sample tables for a row count integrity check at each of five percentages."""
    catalog_tables = Export(spark, folder).catalog.tables
    sample = sampling.sample_tables(catalog_tables, SAMPLE_PERCENTS, SAMPLE_SEED)
    return sample.withColumn("table_dir", F.lower("table_name"))


def balanced_copy_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign all tables to sixteen batches with roughly equal workloads."""
    return workload.assign_balanced_batches(Export(spark, folder).catalog, batches=16)


def load_order_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Assign load waves so that each table is published after the tables it references."""
    return dependencies.assign_load_waves(Export(spark, folder).catalog)


def dependency_closure(spark: SparkSession, folder: str) -> DataFrame:
    """List the priority tables and their transitive dependencies."""
    catalog = Export(spark, folder).catalog
    priority_tables = catalog.objects.filter(PRIORITY_TABLES.on("table_name"))
    return dependencies.compute_transitive_closure(catalog, priority_tables)


def migration_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of tables that can be cut over independently."""
    return dependencies.find_independent_groups(Export(spark, folder).catalog)


def _apply_named_filters(
    rows: DataFrame, predicates: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching predicate, with the predicate's name in ``filter_name``."""
    matched_names = F.array_compact(
        F.array(*[F.when(predicate, name) for name, predicate in predicates.items()])
    )
    return rows.select(F.explode(matched_names).alias("filter_name"), "*")
