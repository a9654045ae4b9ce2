"""Monitor a running migration: progress, throughput and row counts of completed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.functions.names import with_folder_columns
from lakeferry.keys import FOLDER_KEY, TABLE_KEY
from lakeferry.runtime.scratch import materialize, materialize_observed
from lakeferry.sinks.versioned import VersionedTable, build_bucket_expr
from lakeferry.sources.base import Destination, Source
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.listing import Listing
from lakeferry.streaming.base import StreamJob


class CopyProgressJob(StreamJob):
    """Track each table's loaded row count against the count reported by the source catalog."""

    _LOADED = "schema_dir string, table_dir string, loaded_count bigint, last_loaded timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog):
        super().__init__(spark, folder)
        self._catalog = catalog
        self._loaded = VersionedTable(
            spark, self.path("loaded"), self._LOADED, build_bucket_expr(FOLDER_KEY)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that keeps running counts in the state store and upserts changed ones."""
        running_counts = stream.groupBy(*FOLDER_KEY).agg(
            F.expr("count(*) AS loaded_count"), F.expr("max(loaded_at) AS last_loaded")
        )
        return running_counts.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return each source table's loaded and expected row counts and its ``state``."""
        expected = with_folder_columns(
            self._catalog.with_stated_rows(self._catalog.tables)
        )
        return (
            expected.join(self._loaded.read(), FOLDER_KEY, "left")
            .fillna(0, "loaded_count")
            .selectExpr(
                *TABLE_KEY,
                "loaded_count",
                "stated_rows AS expected_count",
                "last_loaded",
                """CASE WHEN stated_rows IS NULL THEN 'unknown'
                        WHEN loaded_count = stated_rows THEN 'complete'
                        WHEN loaded_count = 0 THEN 'waiting'
                        WHEN loaded_count < stated_rows THEN 'partial'
                        ELSE 'over' END AS state""",
            )
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the streaming state, so evaluate it exactly once.
        updates = materialize(updates)
        self._loaded.merge(updates.select(*FOLDER_KEY), lambda _: updates, batch_id)


class LoadThroughputJob(StreamJob):
    """Aggregate load throughput per schema and hour.

    Distinct table counts aren't additive across batches, so metrics are also stored per table and
    used to recompute each affected hour. They are kept in tables rather than the state store, so
    they can grow for as long as the migration runs; a batch only updates the days it contains.
    """

    _HOUR = ["schema_dir", "hour_start"]
    _DAY = "unix_date(date(hour_start))"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        base_schema = "schema_dir string, hour_start timestamp_ntz, row_count bigint"
        by_table_schema = f"{base_schema}, table_dir string, payload_bytes bigint"
        by_hour_schema = f"{base_schema}, table_count bigint, payload_bytes bigint"
        self._by_table = VersionedTable(
            spark, self.path("by_table"), by_table_schema, self._DAY
        )
        self._by_hour = VersionedTable(
            spark, self.path("by_hour"), by_hour_schema, self._DAY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that updates the metrics for each micro-batch."""
        return stream.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the metrics with one micro-batch of lake rows."""
        # Avoid date_trunc: it converts through the session time zone, where DST skips some hours.
        hour = "CAST(date(loaded_at) AS timestamp_ntz) + make_dt_interval(0, hour(loaded_at))"
        sums = [
            F.expr(f"sum({name}) AS {name}") for name in ("row_count", "payload_bytes")
        ]
        keys = [*self._HOUR, "table_dir"]
        row_metrics = batch.selectExpr(
            *FOLDER_KEY,
            f"{hour} AS hour_start",
            "1 AS row_count",
            "coalesce(octet_length(payload), 0) AS payload_bytes",
        )
        batch_totals = materialize(row_metrics.groupBy(*keys).agg(*sums))
        self._by_table.merge(
            batch_totals.select(*keys),
            lambda existing_df: existing_df.unionByName(batch_totals)
            .groupBy(*keys)
            .agg(*sums),
            batch_id,
        )
        hours = batch_totals.select(*self._HOUR)
        affected_df = self._by_table.matching(hours)
        hourly_df = affected_df.groupBy(*self._HOUR).agg(
            F.expr("count(*) AS table_count"), *sums
        )
        self._by_hour.merge(hours, lambda _: hourly_df, batch_id)

    def result(self) -> DataFrame:
        """Return the row count, table count and payload bytes per schema and hour."""
        return self._by_hour.read()


class RowCountValidationJob(StreamJob):
    """Reconcile a table's row counts as soon as its success marker appears in a listing stream.

    Each batch logs its results to its own folder, which a replay overwrites. Counting one table
    of an export requires a full scan, so if the source and destination no longer change, set
    ``count_once`` to compute all counts up front.
    """

    _LOG = """
        table_schema string, table_name string, finished_at timestamp_ntz, source_count bigint,
        destination_count bigint, is_match boolean, batch bigint"""

    def __init__(
        self,
        folder: str,
        source: Source,
        destination: Destination,
        mount: str,
        count_once: bool = False,
    ):
        super().__init__(source.spark, folder)
        self._source = source
        self._destination = destination
        self._mount = mount
        self._tables = source.catalog.tables.select(*TABLE_KEY)
        self._counts = materialize(self._counted(self._tables)) if count_once else None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that validates the tables marked as finished in each micro-batch."""
        return stream.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Validate tables with a success marker in this batch, skipping those already validated."""
        previous_results = self.stored("log", self._LOG).filter(
            F.col("batch") < batch_id
        )
        finished_tables, metrics = materialize_observed(
            self._tables.withColumn("entry_path", Listing(batch, self._mount).marker())
            .join(batch, "entry_path")
            .groupBy(*TABLE_KEY)
            .agg(F.expr("max(modified_at) AS finished_at"))
            .join(previous_results, TABLE_KEY, "left_anti"),
            tables=F.count("*"),
        )
        if not metrics["tables"]:
            return
        if self._counts is None:
            counts_df = self._counted(finished_tables)
        else:
            counts_df = finished_tables.join(self._counts, TABLE_KEY)
        results = counts_df.selectExpr(
            "*", "source_count <=> destination_count AS is_match"
        )
        results.write.mode("overwrite").parquet(self.path("log", f"batch={batch_id}"))

    def result(self) -> DataFrame:
        """Return one result row per validated table."""
        return self.stored("log", self._LOG).drop("batch")

    def _counted(self, tables: DataFrame) -> DataFrame:
        return self._destination.with_destination_count(
            self._source.with_source_count(tables)
        )
