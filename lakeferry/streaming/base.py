"""Base class for streaming jobs: output paths, checkpoint location and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeferry.runtime import files
from lakeferry.runtime.fanout import to_dataframe


class StreamJob(ABC):
    """A job that stores its output and checkpoint in ``folder``. Reusing the folder resumes it.

    Jobs don't set watermarks, because a migration must account for all late-arriving rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that processes ``stream``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its stored output."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or restart the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream).option("checkpointLocation", self.path("progress"))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def path(self, *parts: str) -> str:
        """Return a path under the job's folder."""
        return files.join(self.folder, *parts)

    def stored(self, name: str, schema: str) -> DataFrame:
        """Read the Parquet output ``name``, or an empty DataFrame if it doesn't exist yet."""
        if not files.exists(self.spark, self.path(name)):
            return to_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))
