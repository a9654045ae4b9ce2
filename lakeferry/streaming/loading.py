"""Streaming ingestion jobs that append, validate or upsert rows as their files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeferry.functions.names import quote
from lakeferry.keys import ROW_KEY, TABLE_KEY
from lakeferry.operators.validation import validate_rows, with_outcome
from lakeferry.operators.versions import get_latest_versions
from lakeferry.plans.columns import describe_columns, build_table_checks
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.runtime.joins import Lookup
from lakeferry.sinks.versioned import VersionedTable, build_bucket_expr
from lakeferry.streaming.base import StreamJob

_EXPORTED_ROW_SCHEMA = """
    table_schema string, table_name string, row_key bigint, modified_at timestamp_ntz,
    payload string"""


class AppendCopyJob(StreamJob):
    """Append a typed stream to a partitioned Parquet table.

    The file sink records each batch's committed files in a metadata log that readers use, so
    every row appears exactly once no matter when the job is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self._schema = schema
        self._partition_by = list(partition_by)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that appends each micro-batch."""
        writer = stream.writeStream.format("parquet").option("path", self.path("table"))
        return writer.partitionBy(self._partition_by)

    def result(self) -> DataFrame:
        """Return the table with its columns in the stream's order."""
        return self.stored("table", self._schema.toDDL()).select(
            *map(quote, self._schema.names)
        )


class RowRoutingJob(StreamJob):
    """Validate exported rows against the catalog and route them to the target or the quarantine.

    Each batch writes both outputs to its own folder in one pass. A replay overwrites that folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self._known = Lookup(
            build_table_checks(describe_columns(columns, rules)), TABLE_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that routes each micro-batch."""
        return stream.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Validate and route one micro-batch of exported rows."""
        routed = with_outcome(
            validate_rows(self._known.join(batch, "left"))
        ).selectExpr(
            *batch.columns,
            "outcome",
            "if(reason IS NULL, 'target', 'quarantine') AS route",
        )
        writer = routed.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("route").parquet(self.path("rows", f"batch={batch_id}"))

    def accepted(self) -> DataFrame:
        """Return the rows routed to the target."""
        return self._routed().filter("route = 'target'").drop("route", "outcome")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their ``outcome``."""
        return self._routed().filter("route = 'quarantine'").drop("route")

    def result(self) -> DataFrame:
        """Return row counts per table and ``outcome`` across both outputs."""
        return (
            self._routed()
            .groupBy(*TABLE_KEY, "outcome")
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("max(modified_at) AS last_modified"),
            )
        )

    def _routed(self) -> DataFrame:
        schema = f"{_EXPORTED_ROW_SCHEMA}, outcome string, batch bigint, route string"
        return self.stored("rows", schema).drop("batch")


class UpsertLatestJob(StreamJob):
    """Upsert the latest row per table and key, ordered by ``modified_at`` and then ``payload``.

    Incoming rows are compared with the stored row, so a stale version never overwrites it. The
    table is the only state and records the last applied batch. It is bucketed by table and key
    range based on ``expected_rows``, and a batch rewrites only the buckets that hold its keys.
    """

    def __init__(self, spark: SparkSession, folder: str, expected_rows: int = 0):
        super().__init__(spark, folder)
        schema = f"{_EXPORTED_ROW_SCHEMA}, version_count bigint"
        bucket_expr = build_bucket_expr(TABLE_KEY, "row_key", expected_rows)
        self._table = VersionedTable(
            spark, self.path("table"), schema, bucket_expr, unique_keys=True
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts each micro-batch."""
        return stream.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of exported rows."""
        incoming_df = batch.selectExpr(
            *ROW_KEY, "modified_at", "payload", "1L AS version_count"
        )

        def merge_latest_versions(existing_df: DataFrame) -> DataFrame:
            version_count = F.expr("sum(version_count) AS version_count")
            return get_latest_versions(
                existing_df.unionByName(incoming_df), version_count
            )

        self._table.merge(
            incoming_df.select("row_key", *TABLE_KEY), merge_latest_versions, batch_id
        )

    def result(self) -> DataFrame:
        """Return the table, where ``version_count`` is the number of rows received per key."""
        return self._table.read()
