"""Command-line interface. Exits with status 1 if a run leaves any table incomplete."""

from __future__ import annotations

import argparse
import csv
import logging
import sys
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeferry.jobfile import load_migration
from lakeferry.jobs.migration import Migration, publish
from lakeferry.jobs.verification import verify
from lakeferry.keys import TABLE_KEY
from lakeferry.plans import discovery
from lakeferry.queries import QUERY_MODULES, collect_queries
from lakeferry.runtime import files
from lakeferry.runtime.fanout import TablesFailed
from lakeferry.runtime.scratch import scratch_scope
from lakeferry.session import build_session

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in collect_queries(*QUERY_MODULES).items():
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        try:
            return 0 if options.run(spark, options) else 1
        except TablesFailed as exc:
            logger.error("%s", exc)
            return 1


def _plan(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show what a migration would do to each table, without copying anything."""
    tables = load_migration(spark, options.job).plan().tables
    plan_df = tables.select(*TABLE_KEY, "status", "obstacle", "partition_by")
    _write_or_print(plan_df.orderBy("status", *TABLE_KEY), options.output)
    return True


def _migrate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Copy and publish the selected tables, then reconcile their row counts."""
    migration = load_migration(spark, options.job)
    runners = {
        "new-schemas": migration.run_new_schemas,
        "new-tables": migration.run_new_tables,
    }
    outcome_df = runners.get(options.only, migration.run)()
    return _report_outcome(
        migration, outcome_df, "status = 'blocked' OR NOT is_match", options.output
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Resume an interrupted migration, skipping completed tables."""
    migration = load_migration(spark, options.job)
    return _report_outcome(
        migration, migration.resume(), "NOT row_count <=> source_count", options.output
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Republish the selected schemas from the warehouse."""
    migration = load_migration(spark, options.job)
    publish(migration.warehouse, _iter_selected_schemas(migration), migration.mount)
    return True


def _verify(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compare the row counts of the source and the mount, for all tables or a sample."""
    migration = load_migration(spark, options.job)
    expected_tables = migration.plan().tables.filter("status <> 'empty'")
    result = verify(
        migration.source,
        migration.mount,
        options.percent,
        options.seed,
        expected_tables,
        options.output,
    )
    if not options.output:
        lines = (f"{line}\n" for line in result.report())
        sys.stdout.writelines(result.document() if options.json else lines)
    return result.passed()


def _reset(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Drop the selected schemas from the warehouse. Published tables are not affected."""
    migration = load_migration(spark, options.job)
    migration.warehouse.reset(_iter_selected_schemas(migration), options.confirm)
    return options.confirm


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a built-in query against an export."""
    _write_or_print(
        collect_queries(*QUERY_MODULES)[options.name](spark, options.export),
        options.output,
    )
    return True


def _iter_selected_schemas(migration: Migration) -> Iterator[str]:
    schemas = discovery.schemas(migration.source.catalog, migration.selection)
    return (row.table_schema for row in schemas.toLocalIterator())


def _report_outcome(
    migration: Migration,
    outcome_df: DataFrame,
    incomplete_expr: str,
    output_path: str | None,
) -> bool:
    """Save and print per-table results, incomplete first. Return True if none is incomplete."""
    output_path = output_path or migration.mount.work_folder(
        "outcomes", files.generate_timestamped_name()
    )
    outcome_df.selectExpr(
        "*", f"({incomplete_expr}) <=> true AS is_incomplete"
    ).write.parquet(output_path)
    saved_df = migration.spark.read.parquet(output_path)
    _print_rows(saved_df.orderBy(saved_df.is_incomplete.desc(), *TABLE_KEY))
    logger.info("This outcome is stored in %s", output_path)
    return saved_df.filter("is_incomplete").isEmpty()


def _write_or_print(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lakeferry", description="Move a database into a lake."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the ready-made queries.")
    subparsers = {}
    for handler in (_plan, _migrate, _resume, _publish, _verify, _reset, _query):
        subparsers[handler] = commands.add_parser(
            handler.__name__.removeprefix("_"), help=handler.__doc__
        )
        subparsers[handler].set_defaults(run=handler)
        if handler is not _query:
            subparsers[handler].add_argument("job", help="the TOML job file")
        if handler not in (_publish, _reset):
            subparsers[handler].add_argument(
                "--output", help="a new folder for the whole result"
            )
    subparsers[_migrate].add_argument("--only", choices=["new-schemas", "new-tables"])
    subparsers[_verify].add_argument(
        "--percent", type=int, default=100, help="of schemas, and of tables"
    )
    subparsers[_verify].add_argument(
        "--seed", type=int, default=0, help="another seed, another sample"
    )
    subparsers[_verify].add_argument(
        "--json", action="store_true", help="print the counts as JSON"
    )
    subparsers[_reset].add_argument(
        "--confirm", action="store_true", help="really drop the schemas"
    )
    subparsers[_query].add_argument(
        "name", choices=collect_queries(*QUERY_MODULES), metavar="name"
    )
    subparsers[_query].add_argument("export", help="the folder of the export")
    return parser
