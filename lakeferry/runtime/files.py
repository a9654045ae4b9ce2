"""Lightweight metadata operations on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import UTC, datetime
from functools import cache

from py4j.java_gateway import JVMView
from pyspark.sql import SparkSession

NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
"""Writer options that disable the ``_SUCCESS`` marker file."""


def join(root: str, *parts: str) -> str:
    """Append ``parts`` to ``root``, ignoring a trailing slash on ``root``."""
    return "/".join([root.removesuffix("/"), *parts])


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it doesn't exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_children(spark: SparkSession, path: str) -> int:
    """Return the number of direct children of a directory, or 1 for a file."""
    fs, hadoop_path = locate(spark, path)
    return len(fs.listStatus(hadoop_path))


def get_content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    fs, hadoop_path = locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def has_file_with_suffix(spark: SparkSession, folder: str, ending: str) -> bool:
    """Return whether ``folder`` or any subdirectory contains a file with the suffix ``ending``."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return False
    return any(
        (
            has_file_with_suffix(spark, status.getPath().toString(), ending)
            if status.isDirectory()
            else status.getPath().getName().endswith(ending)
        )
        for status in fs.listStatus(hadoop_path)
    )


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    _, hadoop_path = locate(spark, path)
    input_file_class = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file_class.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    )
    with closing(reader):
        return len(reader.getRowGroups())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Not atomic, so the directory must not have readers yet."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it already exists."""
    temp_path = join(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = locate(spark, path), locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"can't move {path} to {target}")


def generate_timestamped_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _get_java_class(spark: SparkSession, name: str):
    return _load_java_class(spark._jvm, name)


@cache
def _load_java_class(jvm: JVMView, name: str):
    return getattr(jvm, name)
