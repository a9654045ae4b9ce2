"""The target directory that completed tables are published to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.names import (
    WORK_FOLDER,
    encode_folder_name,
    decode_folder_name,
)
from lakeferry.keys import TABLE_KEY
from lakeferry.plans.specs import TableSpec
from lakeferry.runtime import files, workers
from lakeferry.runtime.fanout import run_to_dataframe, measure_tables
from lakeferry.sinks import exact, folders
from lakeferry.sinks.formats import DEFAULT_FORMAT, resolve_format
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.listing import SUCCESS_MARKER, Listing, list_directory

SCHEMA_FILE = "_schema.json"
FOLDERS_PER_SCAN = 5_000
COPY_BYTES = 8 * 1024 * 1024


class Mount:
    """A directory that holds each published table at ``<schema>/<lowercase table>``.

    A table is staged as a *draft* under ``_lakeferry`` and renamed into place once complete, so a
    failed write leaves the published data intact. The previous version is moved to
    ``_lakeferry/replaced``, where it can be restored or expired by the storage's retention policy.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = DEFAULT_FORMAT
    ):
        if not root or not root.strip():
            raise ValueError("the mount is empty: name a directory to publish to")
        self.spark = spark
        self.root = root
        self.format = resolve_format(spark, file_format)
        self._work = files.qualify_path(spark, files.join(root, WORK_FOLDER))
        self._qualified = self._work.rpartition("/")[0]

    def folder(self, schema: str, table: str) -> str:
        """Return the directory that a table is published to."""
        return files.join(self.root, folders.table_path(schema, table))

    def work_folder(self, *parts: str) -> str:
        """Return a path in the mount's persistent working directory for non-table data."""
        return files.join(self._work, *parts)

    def publish(self, table: TableSpec, df: DataFrame) -> None:
        """Overwrite a published table with ``df``, using the table's partition columns."""
        # An empty partitioned write produces no files, leaving nothing to infer the schema from.
        partition_by = () if table.partition_by and df.isEmpty() else table.partition_by
        stored_df = exact.to_stored(table.in_order(df), partition_by, self.format)
        writer = self.format.writer(
            stored_df, exact.get_stored_partition_columns(table.dtypes, partition_by)
        )
        self._publish(
            table,
            stored_df.schema,
            writer.options(**files.NO_SUCCESS_MARKER_OPTIONS).save,
        )

    def publish_from(self, warehouse: Warehouse, table: TableSpec) -> None:
        """Publish a warehouse table, copying its files on the executors if no rewrite is needed."""
        source = (
            warehouse.portable_folder(table)
            if warehouse.format == self.format
            else None
        )
        if not (
            source
            and workers.has_arrow_filesystem(source)
            and workers.has_arrow_filesystem(self._work)
        ):
            self.publish(table, warehouse.read(*table.key))
            return
        stored_schema = warehouse.read_stored(*table.key).schema
        ordered_schema = StructType(
            [
                stored_schema[name]
                for name in table.dtypes | dict.fromkeys(stored_schema.names)
            ]
        )
        self._publish(table, ordered_schema, partial(_copy_files, self.spark, source))

    def install(self, schema: str, table: str, draft_dir: str) -> None:
        """Move a completed draft to the table's published path."""
        exists = partial(files.exists, self.spark)
        move = partial(files.move, self.spark)
        folders.install(self.root, schema, table, draft_dir, exists, move)

    def install_all(self, drafts_df: DataFrame) -> DataFrame:
        """Install each table's ``draft`` on the executors and return the installed tables.

        PyArrow can't rename directories on object stores, so failures are retried on the driver.
        """

        def try_install(table: Row) -> list[tuple]:
            try:
                self.install(*table)
            except (OSError, Py4JJavaError):
                return []
            return [table[:2]]

        results_df = folders.install_drafts(self._qualified, drafts_df)
        failed_drafts = results_df.filter("draft IS NOT NULL").toLocalIterator()
        retried_df = run_to_dataframe(
            self.spark,
            try_install,
            failed_drafts,
            "table_schema string, table_name string",
        )
        return results_df.filter("draft IS NULL").select(*TABLE_KEY).union(retried_df)

    def flag(self, tables_df: DataFrame, *flags: str) -> DataFrame:
        """Add flags like :meth:`Listing.flag`, using per-table path checks instead of a listing."""

        def check_paths(schema: str, table: str) -> list[tuple]:
            checks = {
                "schema_is_stored": (
                    files.is_folder,
                    files.join(self.root, encode_folder_name(schema)),
                ),
                "is_listed": (files.is_folder, self.folder(schema, table)),
                "is_marked": (files.exists, self._marker(schema, table)),
            }
            return [
                tuple(check(self.spark, path) for check, path in map(checks.get, flags))
            ]

        return tables_df.join(
            measure_tables(
                tables_df, check_paths, *[f"{name} boolean" for name in flags]
            ),
            TABLE_KEY,
        )

    def read(self, schema: str, table: str) -> DataFrame:
        """Read a published table using only the files in its directory."""
        table_dir = self.folder(schema, table)
        stored_schema = None
        schema_path = files.join(table_dir, SCHEMA_FILE)
        if files.exists(self.spark, schema_path):
            stored_schema = StructType.fromJson(
                json.loads(files.read_text(self.spark, schema_path))
            )
        return exact.from_stored(self.format.read(self.spark, table_dir, stored_schema))

    def count(self, schema: str, table: str) -> int | None:
        """Return a table's row count, even if incomplete, or ``None`` if it has no directory."""
        return self._counts([(schema, table)])[0][-1]

    def with_destination_count(self, tables_df: DataFrame) -> DataFrame:
        """Add a ``destination_count`` column with each table's row count on the mount.

        Parquet directories that PyArrow can access are listed and counted on the executors. Others
        go through Spark's reader, in batches of up to ``FOLDERS_PER_SCAN`` directories.
        """
        if self.format.name == "parquet" and workers.has_arrow_filesystem(
            self._qualified
        ):
            return tables_df.join(
                folders.count_parquet_rows(self._qualified, tables_df),
                TABLE_KEY,
                "left",
            )
        table_keys = tables_df.select(*TABLE_KEY).toLocalIterator()
        # Count Delta tables one at a time, since only the transaction log identifies active files.
        batch_size = 1 if self.format.name == "delta" else FOLDERS_PER_SCAN
        batches = iter(lambda: list(islice(table_keys, batch_size)), [])
        result_schema = (
            "table_schema string, table_name string, destination_count bigint"
        )
        return tables_df.join(
            run_to_dataframe(self.spark, self._counts, batches, result_schema),
            TABLE_KEY,
        )

    def only(self, tables_df: DataFrame) -> Mount:
        """Return the mount unchanged, since it already reads only the requested tables."""
        return self

    def listing(self) -> Listing:
        """List all current paths in the mount's schema directories, using the executors."""
        return list_directory(self.spark, self.root)

    def contents(self) -> DataFrame:
        """Return each completed table's ``folder`` with row and column counts read from it."""

        def get_table_stats(table_key: tuple[str, str]) -> list[tuple]:
            if not files.exists(self.spark, self._marker(*table_key)):
                return []
            df = self.read(*table_key)
            return [("/".join(table_key), df.count(), len(df.columns))]

        table_keys = (
            (decode_folder_name(schema), decode_folder_name(table))
            for schema in files.list_child_names(self.spark, self.root)
            for table in files.list_child_names(
                self.spark, files.join(self.root, schema)
            )
            if schema != WORK_FOLDER
        )
        result_schema = "folder string, row_count bigint, column_count int"
        return run_to_dataframe(self.spark, get_table_stats, table_keys, result_schema)

    def _publish(
        self, table: TableSpec, stored_schema: StructType, write: Callable[[str], None]
    ) -> None:
        """Write a draft with a schema file and success marker, then install it.

        The schema file preserves column order and types, which partition paths and text files lose.
        """
        draft_dir = self.work_folder("drafts", uuid.uuid4().hex)
        try:
            write(draft_dir)
            for name, text in (
                (SCHEMA_FILE, stored_schema.json()),
                (SUCCESS_MARKER, ""),
            ):
                files.write_text(self.spark, files.join(draft_dir, name), text)
            self.install(*table.key, draft_dir)
        except BaseException:
            fs, hadoop_path = files.locate(self.spark, draft_dir)
            fs.delete(hadoop_path, True)
            raise

    def _counts(
        self, table_keys: Sequence[tuple[str, str]]
    ) -> list[tuple[str, str, int | None]]:
        existing_keys = [
            key for key in table_keys if files.is_folder(self.spark, self.folder(*key))
        ]
        counts = dict.fromkeys((folders.table_path(*key) for key in existing_keys), 0)
        paths = [files.join(self.root, relative_path) for relative_path in counts]
        if self.format.name == "delta":
            counts = {
                folders.table_path(*key): self.read(*key).count()
                for key in existing_keys
            }
        elif paths:
            # Use a dummy schema: counting needs no columns, and inference fails without data files.
            reader = self.spark.read.schema("any string").options(**self.format.options)
            df = reader.load(paths, self.format.name, recursiveFileLookup=True)
            root_depth = files.locate(self.spark, self._work)[1].depth() - 1
            table_path_pattern = (
                rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/([^/]+/[^/]+)"
            )
            relative_path = F.regexp_extract("file_path", table_path_pattern, 1)
            counts_df = (
                df.groupBy("_metadata.file_path")
                .count()
                .groupBy(relative_path)
                .sum("count")
            )
            counts |= {
                unquote(table_dir): total for table_dir, total in counts_df.collect()
            }
        return [(*key, counts.get(folders.table_path(*key))) for key in table_keys]

    def _marker(self, schema: str, table: str) -> str:
        return files.join(self.folder(schema, table), SUCCESS_MARKER)


def _copy_files(spark: SparkSession, source: str, target: str) -> None:
    """Copy the data files under ``source`` byte for byte, in tasks of roughly equal size."""

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_root), (target_fs, target_root) = (
            workers.resolve_arrow_filesystem(source),
            workers.resolve_arrow_filesystem(target),
        )
        for batch in batches:
            for relative_path in (
                path.removeprefix(source) for path in batch["path"].to_pylist()
            ):
                target_fs.create_dir((target_root + relative_path).rpartition("/")[0])
                with (
                    source_fs.open_input_stream(
                        source_root + relative_path, compression=None
                    ) as input_stream,
                    target_fs.open_output_stream(
                        target_root + relative_path, compression=None
                    ) as output_stream,
                ):
                    while chunk := input_stream.read_buffer(COPY_BYTES):
                        output_stream.write(chunk)
            yield batch

    workers.ship_library(spark)
    paths_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    paths_df.mapInArrow(copy_batches, "path string").write.format("noop").mode(
        "append"
    ).save()
