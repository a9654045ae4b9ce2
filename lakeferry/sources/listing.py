"""List the contents of a target directory as a DataFrame of paths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.names import EMPTY_NAME_FOLDER, WORK_FOLDER
from lakeferry.runtime import files
from lakeferry.runtime.scratch import checkpoint

LISTING_SCHEMA = """
    entry_path string, entry_name string, size_bytes bigint, modified_at timestamp_ntz"""
SUCCESS_MARKER = "_SUCCESS"


class Listing:
    """A recursive listing of ``mount``, one row per path. Folder paths end with a slash."""

    def __init__(self, entries: DataFrame, mount: str):
        self.entries = entries
        self.mount = files.join(mount, "")

    def schema_folder(self) -> Column:
        """Return the folder path for each row's ``table_schema``."""
        return F.concat(F.lit(self.mount), F.expr("table_schema || '/'"))

    def table_folder(self) -> Column:
        """Return each table's folder path: ``<mount>/<schema>/<lower-cased table>/``."""
        return F.concat(self.schema_folder(), F.expr("lower(table_name) || '/'"))

    def marker(self) -> Column:
        """Return the path of the ``_SUCCESS`` file that marks each table as fully written."""
        return F.concat(self.table_folder(), F.lit(SUCCESS_MARKER))

    def flag(self, tables: DataFrame, *flags: str) -> DataFrame:
        """Add any of ``schema_is_stored``, ``is_listed`` (the table's folder) and ``is_marked``."""
        path_builders = {
            "schema_is_stored": self.schema_folder,
            "is_listed": self.table_folder,
            "is_marked": self.marker,
        }
        for name in flags:
            existing_paths = self.entries.selectExpr(
                "entry_path AS _path", "true AS _present"
            )
            tables = (
                tables.withColumn("_path", path_builders[name]())
                .join(existing_paths, "_path", "left")
                .withColumn(name, F.expr("_present IS NOT NULL"))
                .drop("_path", "_present")
            )
        return tables

    def within_table_folders(self) -> DataFrame:
        """Return entries in table folders, with ``schema_dir``, ``table_dir`` and ``rest``.

        ``rest`` is the path relative to the table folder, and is empty for the folder itself.
        """
        split_expr = f"split(substring(entry_path, {len(self.mount) + 1}), '/', 3)"
        return (
            self.entries.filter(F.col("entry_path").startswith(self.mount))
            .selectExpr("*", f"{split_expr} AS pieces")
            .selectExpr(
                "* EXCEPT (pieces)",
                "get(pieces, 0) AS schema_dir",
                "get(pieces, 1) AS table_dir",
                "get(pieces, 2) AS rest",
            )
            .filter("schema_dir <> '' AND table_dir <> '' AND rest IS NOT NULL")
        )


def list_directory(spark: SparkSession, mount: str) -> Listing:
    """List a storage directory on the executors: schemas first, then tables, then their files.

    Each level is repartitioned to avoid skew when one schema holds most of the tables. Names
    escaped during publishing are decoded back to their source form. The executors list with
    PyArrow, which needs its own access to the storage.
    """
    root = files.join(files.qualify_path(spark, mount), "")
    cores = spark.sparkContext.defaultParallelism
    folders = spark.range(0, 1, 1, 1).select(F.lit("").alias("below"))
    entries = None
    for recursive in (False, False, True):
        level = checkpoint(
            _list_folders(folders, root, recursive).filter(f"below <> '{WORK_FOLDER}/'")
        )
        entries = level if entries is None else entries.unionByName(level)
        folders = (
            level.filter("endswith(below, '/')")
            .select("below")
            .repartition(cores, "below")
        )
    encoded_path = f"replace(replace(below, '{EMPTY_NAME_FOLDER}', ''), '+', '%2B')"
    decoded_path = F.expr(f"coalesce(try_url_decode({encoded_path}), below)")
    listing_df = entries.select(
        F.concat(F.lit(root), decoded_path).alias("entry_path"),
        F.regexp_extract(decoded_path, r"[^/]*/?\z", 0).alias("entry_name"),
        "size_bytes",
        "modified_at",
    )
    return Listing(listing_df, root)


def _list_folders(folders: DataFrame, root: str, recursive: bool) -> DataFrame:
    scheme, _, location = root.partition(":")
    host = location.split("/")[2] if location.startswith("//") else ""
    root_path = location.removeprefix(f"//{host}")

    # Nested so that it is pickled by value and executors don't need to import this package.
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_root = pyarrow.fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}://{host}/"
        )
        base = fs_root.rstrip("/") + root_path
        for folder in (
            name for batch in batches for name in batch["below"].to_pylist()
        ):
            selector = pyarrow.fs.FileSelector(base + folder, True, recursive)
            infos = fs.get_file_info(selector)
            rel_paths = [
                info.path[len(base) :] + ("" if info.is_file else "/") for info in infos
            ]
            yield pa.record_batch(
                {
                    "below": pa.array(rel_paths, pa.string()),
                    "size_bytes": pa.array(
                        [info.size or 0 for info in infos], pa.int64()
                    ),
                    "modified_at": pa.array(
                        [info.mtime for info in infos], pa.timestamp("us")
                    ),
                }
            )

    return folders.mapInArrow(
        list_folders, "below string, size_bytes bigint, modified_at timestamp_ntz"
    )
