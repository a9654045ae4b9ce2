"""Read a database export: its catalog, text-encoded source rows, and a snapshot of the lake."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.names import with_folder_columns
from lakeferry.keys import FOLDER_KEY, TABLE_KEY
from lakeferry.operators import counts
from lakeferry.operators.validation import validate_rows_with_texts
from lakeferry.plans.specs import TableSpec
from lakeferry.plans.tables import Plan
from lakeferry.runtime import files
from lakeferry.runtime.fanout import to_dataframe
from lakeferry.runtime.joins import Lookup, prefilter_by_keys
from lakeferry.runtime.scratch import temporary_folder
from lakeferry.runtime.slicing import repartition_by_group, repartition_scan
from lakeferry.sinks.quarantine import Quarantine, build_rejected_column
from lakeferry.sources.base import TableReader
from lakeferry.sources.catalog import VIEW_SCHEMAS, Catalog
from lakeferry.sources.listing import LISTING_SCHEMA, Listing

LEDGER_SCHEMA = """
    entry_id bigint, account_id bigint, branch_code string, fiscal_year smallint, booked_on date,
    modified_at timestamp_ntz, amount decimal(18,2), fx_rate double, risk_level smallint,
    is_posted boolean, memo string, voucher binary"""

SCHEMAS = {
    **VIEW_SCHEMAS,
    "partition_specs": "table_schema string, table_name string, partition_columns string",
    "source_rows": """
        row_key bigint, table_schema string, table_name string, modified_at timestamp_ntz,
        payload string""",
    "lake_rows": """
        row_key bigint, schema_dir string, table_dir string, file_name string,
        modified_at timestamp_ntz, loaded_at timestamp_ntz, payload string""",
    "mount_files": LISTING_SCHEMA,
    "ledger_source": LEDGER_SCHEMA,
    "ledger_copy": LEDGER_SCHEMA,
    "source_transactions": "txn_id bigint, began_at timestamp_ntz, committed_at timestamp_ntz",
    "source_changes": """
        change_id bigint, txn_id bigint, table_schema string, table_name string, row_key bigint,
        is_delete boolean, modified_at timestamp_ntz, payload string""",
}
"""Schemas of the export's tables. The schema of any other Parquet table is inferred."""

DEFAULT_MOUNT = "/mnt/lake/"
SCAN_TASK_BYTES = 128 * 1024 * 1024
STAGED_ROW_GROUP_BYTES = 8 * 1024 * 1024
LARGE_TABLE_ROWS = 4_000_000
_REJECTED = -1


@dataclass(frozen=True)
class ExportedLake:
    """A destination backed by a dump of its rows and an optional directory listing."""

    rows: DataFrame
    listing: Listing | None = None

    def with_destination_count(self, tables: DataFrame) -> DataFrame:
        """Add ``destination_count``: the table's lake row count, or null if it isn't listed."""
        counts_df = counts.with_lake_count(tables, self.rows)
        if self.listing is None:
            return counts_df
        count_if_listed = F.expr("if(is_listed, destination_count, NULL)")
        flagged = self.listing.flag(counts_df, "is_listed")
        return flagged.withColumn("destination_count", count_if_listed).select(
            *counts_df.columns
        )

    def only(self, tables: DataFrame) -> ExportedLake:
        """Return a copy of the lake with its rows filtered to ``tables``."""
        folders = with_folder_columns(tables).select(*FOLDER_KEY)
        return ExportedLake(prefilter_by_keys(self.rows, folders), self.listing)


class Export:
    """The tables under ``folder``, each a file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.catalog = Catalog(self.table)
        self._tables: DataFrame | None = None

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def spread_table(self, name: str) -> DataFrame:
        """Read a table, repartitioned for expensive per-row work such as decoding payloads."""
        return repartition_scan(self.table(name), self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, with micro-batches sized to keep all cores busy."""
        batch_bytes = 4 * self.spark.sparkContext.defaultParallelism * SCAN_TASK_BYTES
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        if files.is_folder(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        return reader.parquet(files.join(self.folder, f"{{{name}}}.parquet"))

    def spread_stream(self, name: str) -> DataFrame:
        """Like :meth:`stream`, but repartitioned for expensive per-row work."""
        return repartition_scan(self.stream(name), self.path(name))

    def listing(self, mount: str = DEFAULT_MOUNT) -> Listing:
        """Return the exported listing of the target directory ``mount``."""
        return Listing(self.table("mount_files"), mount)

    def lake(self, mount: str = DEFAULT_MOUNT) -> ExportedLake:
        """Return the data that previous runs published under ``mount``."""
        return ExportedLake(self.table("lake_rows"), self.listing(mount))

    def only(self, tables: DataFrame) -> Export:
        """Return a copy of the export that counts source rows only for ``tables``."""
        filtered_export = copy(self)
        filtered_export._tables = tables.select(*TABLE_KEY)
        return filtered_export

    def with_source_count(self, tables: DataFrame) -> DataFrame:
        """Add ``source_count``: exported rows per table, including duplicate and invalid rows."""
        rows = self.table("source_rows")
        filtered_df = (
            rows if self._tables is None else prefilter_by_keys(rows, self._tables)
        )
        return counts.with_source_count(tables, filtered_df)

    @contextmanager
    def extract(self, plan: Plan, quarantine: Quarantine) -> Iterator[TableReader]:
        """Decode and validate the rows of all planned tables once, and stage them by table.

        The export interleaves all tables, so without staging each table load would need a full
        scan. Large tables are written directly by the tasks that read them. Only small tables are
        shuffled, so that each is written to a few files instead of one per task.
        """
        counts_df = self.with_source_count(
            plan.to_copy().select(*TABLE_KEY, "table_no", "checks")
        )
        is_large = F.col("source_count") >= LARGE_TABLE_ROWS
        small_rows = F.zeroifnull(F.sum(F.when(~is_large, F.col("source_count"))))
        lookup = Lookup(
            counts_df, TABLE_KEY, small_rows=small_rows, large=F.count_if(is_large)
        )
        rows = plan.selection.of_tables(self.spread_table("source_rows"))
        validated_df = validate_rows_with_texts(lookup.join(rows)).select(
            "table_no",
            "source_count",
            F.expr("nvl2(reason, NULL, texts) AS texts"),
            build_rejected_column(),
        )
        small_df = validated_df.filter(~is_large)
        output_df = repartition_by_group(
            small_df, "table_no", "source_count", lookup.totals["small_rows"]
        )
        if lookup.totals["large"]:
            output_df = output_df.union(
                validated_df.filter(is_large).drop("source_count")
            )
        staged = output_df.withColumn(
            "table_no", F.expr(f"nvl2(rejected, {_REJECTED}, table_no)")
        )
        schema = staged.drop("table_no").schema.toDDL()
        with temporary_folder(self.spark, "extract") as folder:
            writer = staged.write.option("parquet.block.size", STAGED_ROW_GROUP_BYTES)
            writer.partitionBy("table_no").parquet(folder)

            def read_partition(table_no: int) -> DataFrame:
                path = files.join(folder, f"table_no={table_no}")
                if files.exists(self.spark, path):
                    return self.spark.read.schema(schema).parquet(path)
                return to_dataframe(self.spark, [], schema)

            def read_typed_rows(table: TableSpec) -> DataFrame:
                return read_partition(table.number).select(*table.typed_columns())

            quarantine.add(read_partition(_REJECTED).select("rejected.*"))
            yield read_typed_rows

    def note_loaded(self, table: TableSpec) -> None:
        """Do nothing, since a single scan counts all tables."""
