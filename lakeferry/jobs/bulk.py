"""Copy an entire export in a single pass over its rows, regardless of the number of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.jobs.migration import Migration
from lakeferry.keys import TABLE_KEY
from lakeferry.operators.validation import validate_rows, validate_rows_with_texts
from lakeferry.plans.columns import describe_columns, build_table_checks
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.plans.tables import Plan
from lakeferry.runtime import workers
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize
from lakeferry.sinks.packed import COLUMN_POSITIONS_EXPR, PackedStore, pack_values
from lakeferry.sinks.quarantine import Quarantine, build_rejected_column
from lakeferry.sinks.small_tables import write_drafts
from lakeferry.sources.export import Export


class BulkMigration(Migration):
    """A :class:`Migration` optimized for exports with many tables. Accepts the same arguments.

    If the mount uses Parquet, tables with at most ``small_rows`` rows bypass the warehouse and are
    written in a single job. Other tables run as one job each. The published tables are identical.
    """

    source: Export

    def __init__(
        self, source: Export, mount: str, small_rows: int = 50_000, **settings
    ):
        super().__init__(source, mount, **settings)
        self.small_rows = small_rows

    def _copy(self, plan: Plan) -> None:
        if self.mount.format.name == "parquet" and workers.has_arrow_filesystem(
            self.mount.work_folder()
        ):
            published_tables = self._copy_small(plan)
            plan = plan.narrowed(
                materialize(
                    plan.to_copy().join(published_tables, TABLE_KEY, "left_anti")
                )
            )
        if not plan.tables.isEmpty():
            super()._copy(plan)

    def _copy_small(self, plan: Plan) -> DataFrame:
        """Copy small tables and return those published. Failures fall back to a per-table copy."""
        counts_df = self.source.with_source_count(plan.to_copy())
        small_tables = counts_df.filter(
            F.col("source_count") <= self.small_rows
        ).selectExpr("*", COLUMN_POSITIONS_EXPR)
        layouts = Lookup(
            small_tables,
            TABLE_KEY,
            set_aside=["columns", "partition_by", "obstacle", "status"],
        )
        source_df = layouts.join(
            plan.selection.of_tables(self.source.spread_table("source_rows"))
        )
        validated_df = validate_rows_with_texts(source_df)
        packed_df = materialize(
            validated_df.select("table_no", *pack_values(), build_rejected_column())
        )
        accepted_df = packed_df.filter("rejected IS NULL").drop("rejected")
        published_tables = self.mount.install_all(
            write_drafts(layouts.facts, accepted_df, self.mount)
        )
        rejected_df = packed_df.filter("rejected IS NOT NULL").select("rejected.*")
        self.quarantine.add(rejected_df.join(published_tables, TABLE_KEY, "left_semi"))
        return published_tables


def replicate_packed(export: Export, plan: Plan, store: PackedStore) -> DataFrame:
    """Overwrite ``store`` with the planned tables.

    Returns each table's ``status``, plus the ``written_count``, ``value_count`` and
    ``rejected_count`` read back from the store. The counts are null for tables that aren't copied.
    """
    counts_df = export.with_source_count(plan.to_copy())
    layouts = Lookup(
        store.lay_out(counts_df), TABLE_KEY, ["columns"], rows=F.sum("source_count")
    )
    source_df = layouts.join(
        plan.selection.of_tables(export.spread_table("source_rows"))
    )
    store.overwrite(
        layouts.facts, validate_rows_with_texts(source_df), layouts.totals["rows"] or 0
    )
    metrics_df = store.figures()
    metric_exprs = [
        f"if(status = 'copied', coalesce({name}, 0), NULL) AS {name}"
        for name in metrics_df.drop(*TABLE_KEY).columns
    ]
    return plan.tables.join(metrics_df, TABLE_KEY, "left").selectExpr(
        *TABLE_KEY, "status", *metric_exprs
    )


def quarantine_rejects(
    export: Export, quarantine: Quarantine, rules: Rules = DEFAULT_RULES
) -> None:
    """Validate all exported rows, including those of unknown tables, and quarantine the rejects."""
    table_checks = Lookup(
        build_table_checks(describe_columns(export.catalog.columns, rules)), TABLE_KEY
    )
    validated_df = validate_rows(
        table_checks.join(export.spread_table("source_rows"), "left")
    )
    quarantine.add(validated_df.filter("reason IS NOT NULL"))
