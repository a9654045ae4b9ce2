"""Ship this library to executors and give Python workers direct storage access via PyArrow."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import closing
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import quote
from weakref import WeakSet

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from lakeferry.runtime import files
from lakeferry.runtime.scratch import get_scratch_root

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    with _ship_lock:
        if spark.sparkContext not in _contexts_with_library:
            spark.sparkContext.addPyFile(_build_library_archive(spark))
            _contexts_with_library.add(spark.sparkContext)


def resolve_arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def has_arrow_filesystem(path: str) -> bool:
    """Return whether PyArrow supports the filesystem of a fully qualified path."""
    try:
        resolve_arrow_filesystem(path)
    except (OSError, ValueError, ImportError):
        return False
    return True


def _build_library_archive(spark: SparkSession) -> str:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(
            resources.files("lakeferry"), "lakeferry"
        ):
            zip_file.writestr(name, source)
    path = files.join(get_scratch_root(spark), f"lakeferry-{uuid.uuid4().hex}.zip")
    fs, hadoop_path = files.locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(archive.getvalue())
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
