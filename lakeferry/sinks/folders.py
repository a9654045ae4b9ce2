"""Rename table directories and count their rows on the executors, for any number of tables.

Spark's reader lists each directory in a separate task and collects every file status to the driver.
This module keeps names, paths and counts in DataFrames. PyArrow needs direct access to the storage.
"""

from __future__ import annotations

import errno
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.functions.names import WORK_FOLDER, encode_folder_name
from lakeferry.keys import TABLE_KEY
from lakeferry.runtime import files, workers
from lakeferry.runtime.scratch import materialize


def table_path(schema: str, table: str) -> str:
    """Return a table's directory relative to the mount root."""
    return f"{encode_folder_name(schema)}/{encode_folder_name(table.lower())}"


def install(
    root: str,
    schema: str,
    table: str,
    draft_dir: str,
    exists: Callable[[str], bool],
    move: Callable[[str, str], None],
) -> None:
    """Move ``draft_dir`` to the table's path under ``root``, backing up any previous version."""
    relative_path = table_path(schema, table)
    table_dir = files.join(root, relative_path)
    if not exists(table_dir):
        move(draft_dir, table_dir)
        return
    backup_dir = files.join(
        root, WORK_FOLDER, "replaced", relative_path, files.generate_timestamped_name()
    )
    move(table_dir, backup_dir)
    try:
        move(draft_dir, table_dir)
    except BaseException:
        move(backup_dir, table_dir)
        raise


def install_drafts(root: str, drafts_df: DataFrame) -> DataFrame:
    """Install each table's ``draft``, which must be under the fully qualified mount ``root``.

    Returns the same rows, with ``draft`` set to null for successfully installed tables.
    """

    def try_install(
        system: FileSystem, top: str, schema: str, table: str, draft_dir: str
    ) -> list:
        arrow_path = top + draft_dir.removeprefix(root)
        exists = partial(_exists, system)
        try:
            # A retried task may find drafts that an earlier attempt already installed.
            if exists(arrow_path) or not exists(
                files.join(top, table_path(schema, table))
            ):
                install(top, schema, table, arrow_path, exists, partial(_move, system))
        except (OSError, NotImplementedError):
            return [draft_dir]
        return [None]

    repartitioned_df = _repartition_for_io(
        drafts_df.select(*TABLE_KEY, "draft"), *TABLE_KEY
    )
    return materialize(
        _flat_map_with_filesystem(root, repartitioned_df, try_install, "draft string")
    )


def count_parquet_rows(root: str, tables_df: DataFrame) -> DataFrame:
    """Return ``destination_count`` for each table with a directory under the qualified ``root``.

    File paths are repartitioned after listing so that large tables are counted in parallel.
    """
    table_keys_df = _repartition_for_io(
        tables_df.select(*TABLE_KEY), *TABLE_KEY
    ).distinct()
    paths_df = _flat_map_with_filesystem(
        root, table_keys_df, _list_data_files, "path string"
    )
    counts_df = _flat_map_with_filesystem(
        root,
        _repartition_for_io(paths_df, *paths_df.columns),
        _read_row_count,
        "row_count bigint",
    )
    return materialize(
        counts_df.groupBy(*TABLE_KEY).agg(F.sum("row_count").alias("destination_count"))
    )


def _repartition_for_io(df: DataFrame, *keys: str) -> DataFrame:
    """Parallelize per-row storage calls on data too small for Spark to split on its own."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _flat_map_with_filesystem(
    root: str, df: DataFrame, func: Callable[..., Iterable], column_ddl: str
) -> DataFrame:
    """Emit each row's table key with every value from ``func(filesystem, root_path, *row)``."""
    spark_schema = StructType.fromDDL(
        f"table_schema string, table_name string, {column_ddl}"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = workers.resolve_arrow_filesystem(root)
        for batch in batches:
            records = [
                dict(zip(arrow_schema.names, (*row[:2], value), strict=True))
                for row in zip(*batch.to_pydict().values(), strict=True)
                for value in func(fs, root_path, *row)
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    workers.ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, spark_schema)


def _list_data_files(
    system: FileSystem, top: str, schema: str, table: str
) -> list[str | None]:
    """List the data files that Spark would read for a table.

    Returns ``[None]`` if the directory has no data files, and ``[]`` if it doesn't exist.
    """
    table_dir = files.join(top, table_path(schema, table))
    if _get_file_type(system, table_dir) != FileType.Directory:
        return []
    return [
        entry.path
        for entry in system.get_file_info(FileSelector(table_dir, recursive=True))
        if entry.is_file and entry.size
        if not any(map(_is_hidden, entry.path.removeprefix(table_dir).split("/")))
    ] or [None]


def _is_hidden(name: str) -> bool:
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _read_row_count(
    system: FileSystem, top: str, schema: str, table: str, path: str | None
) -> list:
    if path is None:
        return [0]
    with system.open_input_file(path) as parquet_file:
        return [pq.read_metadata(parquet_file).num_rows]


def _get_file_type(system: FileSystem, path: str) -> FileType:
    try:
        return system.get_file_info(path).type
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return FileType.NotFound


def _exists(system: FileSystem, path: str) -> bool:
    return _get_file_type(system, path) != FileType.NotFound


def _move(system: FileSystem, path: str, target: str) -> None:
    if _exists(system, target):
        raise FileExistsError(target)
    system.create_dir(target.rpartition("/")[0])
    system.move(path, target)
