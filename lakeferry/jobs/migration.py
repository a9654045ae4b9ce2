"""Copy a database into warehouse tables, publish them, and reconcile row counts."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import replace
from itertools import chain, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted_col
from lakeferry.keys import TABLE_KEY
from lakeferry.plans.settings import SELECT_ALL, DEFAULT_RULES, Rules, Selection
from lakeferry.plans.specs import TableSpec
from lakeferry.plans.tables import Plan, plan_tables
from lakeferry.runtime.fanout import (
    measure_tables,
    run_with_deferred_errors,
    to_dataframe,
)
from lakeferry.runtime.scratch import materialize, materialize_observed
from lakeferry.sinks.formats import DEFAULT_FORMAT
from lakeferry.sinks.mount import Mount
from lakeferry.sinks.quarantine import Quarantine
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.base import Destination, Source
from lakeferry.sources.listing import Listing

logger = logging.getLogger(__name__)


class Migration:
    """A job that migrates ``source`` to the directory ``mount``.

    Args:
        source: The database to copy.
        mount: Root directory for published tables, as ``<mount>/<schema>/<lower-cased table>``.
            An empty path is rejected on construction, before anything is written.
        selection: The schemas, tables and column types to copy.
        rules: Name and type mappings, and the handling of empty tables and opaque columns.
        file_format: The format of the published tables.
        partition_specs: Optional ``partition_columns`` per table; invalid specs are ignored.
        warehouse: Where the typed tables are created. Defaults to a temporary warehouse per run.
        quarantine_root: Root directory for rejected rows. Defaults to ``_lakeferry/quarantine``
            on the mount. :attr:`quarantine` holds the rejected rows of the latest run.

    The ``run`` methods return one row per table with its ``status``, ``obstacle`` (if blocked),
    ``source_count``, ``published_count``, ``rejected_count`` and ``is_match``. If a table fails to
    write, the remaining tables are still written before ``TablesFailed`` reports the failure.
    """

    def __init__(
        self,
        source: Source,
        mount: str,
        *,
        selection: Selection = SELECT_ALL,
        rules: Rules = DEFAULT_RULES,
        file_format: str = DEFAULT_FORMAT,
        partition_specs: DataFrame | None = None,
        warehouse: Warehouse | None = None,
        quarantine_root: str | None = None,
    ):
        self.spark = source.spark
        self.mount = Mount(self.spark, mount, file_format)
        self.source = source
        self.selection = selection
        self.rules = rules
        self.partition_specs = partition_specs
        self.warehouse = warehouse
        self.quarantine_root = quarantine_root or self.mount.work_folder("quarantine")
        self.quarantine = Quarantine(self.spark, self.quarantine_root)

    def plan(self, rules: Rules | None = None) -> Plan:
        """Build the migration plan from the catalog without copying any data."""
        catalog = self.source.catalog
        return plan_tables(
            catalog, self.selection, rules or self.rules, self.partition_specs
        )

    def run(self) -> DataFrame:
        """Run an idempotent full load of all selected tables."""
        return self._execute(self.plan())

    def run_new_schemas(self, listing: Listing | None = None) -> DataFrame:
        """Migrate only the selected schemas with no folder in ``listing`` (default: the mount)."""
        plan = self.plan()
        flagged_df = (listing or self.mount).flag(plan.tables, "schema_is_stored")
        new_tables_df = materialize(flagged_df.filter("NOT schema_is_stored"))
        logger.info(
            "New schemas: %d", new_tables_df.select("table_schema").distinct().count()
        )
        return self._execute(plan.narrowed(new_tables_df))

    def run_new_tables(self, listing: Listing | None = None) -> DataFrame:
        """Migrate only the selected tables that are missing from an existing schema folder."""
        plan = self.plan()
        flagged_df = (listing or self.mount).flag(
            plan.tables, "schema_is_stored", "is_listed"
        )
        new_tables_df = materialize(
            flagged_df.filter("schema_is_stored AND NOT is_listed")
        )
        for schema, table_count in (
            new_tables_df.groupBy("table_schema").count().toLocalIterator()
        ):
            logger.info("New tables in schema %s: %d", schema, table_count)
        return self._execute(plan.narrowed(new_tables_df))

    def resume(
        self, listing: Listing | None = None, destination: Destination | None = None
    ) -> DataFrame:
        """Resume a run and return each table's ``action``, ``row_count`` and ``source_count``.

        Completed tables are ``'kept'``, partially written ones ``'redone'`` and the rest, including
        empty ones, ``'added'`` unless they are ``'blocked'``. The interrupted run's state is read
        from the mount, or from ``listing`` and ``destination`` if it was recorded elsewhere. Either
        way, a table that is already complete on the mount is not rewritten.
        """
        plan = self.plan(replace(self.rules, skip_empty=False))
        flagged_df = (listing or self.mount).flag(plan.tables, "is_listed", "is_marked")
        actions_df = materialize(
            flagged_df.selectExpr(
                "*",
                """CASE WHEN is_listed AND is_marked THEN 'kept'
                        WHEN status = 'blocked' THEN 'blocked'
                        WHEN is_listed THEN 'redone'
                        ELSE 'added' END AS action""",
            )
        )
        pending_df = actions_df.filter("action IN ('redone', 'added')")
        rechecked_df = self.mount.flag(pending_df.drop("is_marked"), "is_marked")
        incomplete_df = rechecked_df.filter("NOT is_marked")
        self._start(plan.narrowed(incomplete_df))
        completed_df = (destination or self.mount).with_destination_count(
            actions_df.filter("action = 'kept'")
        )
        published_df = completed_df.unionByName(
            self.mount.with_destination_count(pending_df)
        )
        counts_df = published_df.selectExpr(
            *TABLE_KEY, "destination_count AS row_count"
        )
        summary_df = actions_df.select(*TABLE_KEY, "action").join(
            counts_df, TABLE_KEY, "left"
        )
        return self.source.with_source_count(summary_df)

    def _start(self, plan: Plan) -> None:
        self.quarantine = Quarantine(self.spark, self.quarantine_root)
        plan.log()
        self._copy(plan)

    def _copy(self, plan: Plan) -> None:
        with self.source.extract(
            plan, self.quarantine
        ) as read_rows, ExitStack() as stack:
            temp_warehouse = Warehouse.temporary(self.spark, self.mount.format.name)
            warehouse = self.warehouse or stack.enter_context(temp_warehouse)

            def copy_table(table: TableSpec) -> TableSpec:
                warehouse.load(table, read_rows(table))
                # Other loads may read upstream of a shuffle, where a retried task double-counts.
                if warehouse.format.name == "parquet" and not table.partition_by:
                    self.source.note_loaded(table)
                self.mount.publish_from(warehouse, table)
                return table

            for table in run_with_deferred_errors(self.spark, copy_table, plan.specs()):
                logger.info("Published %s", table)

    def _execute(self, plan: Plan) -> DataFrame:
        self._start(plan)
        published_df = self.mount.with_destination_count(
            plan.to_copy().select(*TABLE_KEY)
        )
        rejected_df = (
            self.quarantine.read()
            .groupBy(*TABLE_KEY)
            .agg(F.expr("count(*) AS rejected"))
        )
        summary_df, totals = materialize_observed(
            self.source.with_source_count(plan.tables)
            .join(published_df, TABLE_KEY, "left")
            .join(rejected_df, TABLE_KEY, "left")
            .selectExpr(
                *TABLE_KEY,
                "status",
                "obstacle",
                "source_count",
                "destination_count AS published_count",
                "if(status = 'copied', coalesce(rejected, 0), NULL) AS rejected_count",
                "if(status = 'copied', destination_count <=> source_count, NULL) AS is_match",
            ),
            copied=F.expr("count_if(status = 'copied')"),
            blocked=F.expr("count_if(status = 'blocked')"),
            differing=F.expr("count_if(NOT is_match)"),
            rejected=F.expr("coalesce(sum(rejected_count), 0)"),
        )
        logger.info(
            "Copied %(copied)d tables; %(blocked)d are blocked and %(differing)d differ from the "
            "source; %(rejected)d rejected rows are in %(quarantine)s",
            {**totals, "quarantine": self.quarantine.path},
        )
        if totals["differing"] and logger.isEnabledFor(logging.INFO):
            count_columns = ["published_count", "source_count"]
            mismatched_df = summary_df.filter("NOT is_match").select(
                *TABLE_KEY, *count_columns
            )
            for row in mismatched_df.toLocalIterator():
                logger.info("%s.%s differs: %s of %s rows are published", *row)
        return summary_df


def replicate(
    source: Source, plan: Plan, warehouse: Warehouse, quarantine: Quarantine
) -> DataFrame:
    """Create and overwrite the planned warehouse tables, without publishing them.

    Reads the tables back and returns one row per column, with the table's ``row_count`` and the
    column's ``filled_count``, the number of values that are neither null nor empty.
    """
    schema = """table_schema string, table_name string, target_name string, target_type string,
                row_count bigint, filled_count bigint"""
    with source.extract(plan, quarantine) as read_rows:

        def load_table(table: TableSpec) -> list[tuple]:
            warehouse.load(table, read_rows(table))
            loaded_df = warehouse.read(*table.key)
            return [
                (*table.key, *column_stats)
                for column_stats in _count_non_nulls(loaded_df)
            ]

        table_stats = run_with_deferred_errors(source.spark, load_table, plan.specs())
        return to_dataframe(source.spark, chain.from_iterable(table_stats), schema)


def publish(warehouse: Warehouse, schemas: Iterable[str], mount: Mount) -> None:
    """Publish every table in the given warehouse schemas, preserving its partitioning."""

    def publish_table(table: TableSpec) -> TableSpec:
        mount.publish_from(warehouse, table)
        return table

    table_keys = (
        (schema, table) for schema in schemas for table in warehouse.table_names(schema)
    )
    for table in run_with_deferred_errors(
        mount.spark, publish_table, starmap(warehouse.spec, table_keys)
    ):
        logger.info("Published %s", table)


def count_published_nulls(mount: Mount, tables_df: DataFrame) -> DataFrame:
    """Return the ``target_name`` and ``null_count`` of each published column of the tables."""

    def count_nulls(schema: str, table: str) -> Iterable[tuple]:
        df = mount.read(schema, table)
        null_counts_df = df.select(
            *[F.count_if(quoted_col(name).isNull()) for name in df.columns]
        )
        return zip(df.columns, null_counts_df.first(), strict=True)

    return measure_tables(
        tables_df, count_nulls, "target_name string", "null_count bigint"
    )


def _count_non_nulls(df: DataFrame) -> list[tuple[str, str, int, int]]:
    count_exprs = [
        (
            F.count_if(F.octet_length(quoted_col(name)) > 0)
            if spark_type in ("string", "binary")
            else F.count(quoted_col(name))
        )
        for name, spark_type in df.dtypes
    ]
    row_count, *counts = df.select(F.count("*"), *count_exprs).first()
    return [
        (*field, row_count, count)
        for field, count in zip(df.dtypes, counts, strict=True)
    ]
