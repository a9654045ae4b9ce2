"""Change data capture (CDC): keep a replica in sync by applying committed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.keys import ROW_KEY, TABLE_KEY
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import checkpoint, materialize
from lakeferry.sinks.versioned import SharedKeys, VersionedTable, build_bucket_expr
from lakeferry.sources.export import SCHEMAS
from lakeferry.streaming.base import StreamJob

_COMMIT_SCHEMA = "txn_id bigint, committed_at timestamp_ntz"

# The fields that order a key's changes, by precedence, followed by the values to write.
_VERSION_EXPR = (
    "struct(committed_at, txn_id, change_id, is_delete, modified_at, payload)"
)


def build_change_log(changes: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union changes and transaction commits into the job's input stream."""
    commits = transactions.filter("committed_at IS NOT NULL").select(
        "txn_id", "committed_at"
    )
    return changes.unionByName(commits, allowMissingColumns=True)


class ApplyTransactionsJob(StreamJob):
    """Apply each change once its commit is received, regardless of arrival order or delay.

    The job maintains three tables: all commits, pending changes, and the target. Each target row
    records the change that wrote it, and deleted keys are kept as tombstones, so a late-arriving
    change never overwrites a newer one. Changes outside ``tables`` are ignored.

    A pending change is removed only after it is merged into the target, and each table skips
    batches it has already applied, so the job can safely stop between any two steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: DataFrame,
        expected_rows: int = 0,
    ):
        super().__init__(spark, folder)
        self._tables = Lookup(tables.select(*TABLE_KEY), TABLE_KEY)
        change_schema = SCHEMAS["source_changes"]
        txn_bucket = build_bucket_expr([], "txn_id", expected_rows)
        self._commits = VersionedTable(
            spark, self.path("commits"), _COMMIT_SCHEMA, txn_bucket
        )
        self._waiting = VersionedTable(
            spark, self.path("waiting"), change_schema, txn_bucket
        )
        self._target = VersionedTable(
            spark,
            self.path("target"),
            f"{change_schema}, committed_at timestamp_ntz",
            build_bucket_expr(TABLE_KEY, "row_key", expected_rows),
        )

    def fill(self, source_rows: DataFrame) -> None:
        """Load the initial snapshot into the target, unless it has already been written."""
        if not self._target.latest().number:
            rows = self._tables.join(source_rows, "left_semi").withColumn(
                "is_delete", F.lit(False)
            )
            self._target.overwrite(
                self._target.read().unionByName(rows, allowMissingColumns=True)
            )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that applies each micro-batch of a :func:`build_change_log` stream."""
        return stream.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Record new commits, apply committed changes, and buffer the rest."""
        # Each use of a micro-batch rereads all of its files and columns, including payloads.
        txn_refs = batch.selectExpr(
            "txn_id", "committed_at", "change_id IS NULL AS is_commit"
        )
        transactions = checkpoint(txn_refs.distinct())
        commits = transactions.filter("is_commit").drop("is_commit")
        self._commits.merge(commits.select("txn_id"), lambda _: commits, batch_id)
        incoming_df = self._tables.join(
            batch.filter("change_id IS NOT NULL"), "left_semi"
        )
        txn_keys = SharedKeys(transactions.select("txn_id"))
        changes = materialize(
            self._waiting.matching(txn_keys)
            .unionByName(incoming_df.drop("committed_at"))
            .join(self._commits.matching(txn_keys), "txn_id", "left")
        )
        committed_df = changes.filter("committed_at IS NOT NULL")

        def get_latest_changes(existing_df: DataFrame) -> DataFrame:
            # Any change supersedes a snapshot row, so the scan can skip snapshot-only row groups.
            applied_df = existing_df.filter("change_id IS NOT NULL")
            grouped = applied_df.unionByName(committed_df).groupBy(
                "row_key", *TABLE_KEY
            )
            return grouped.agg(F.expr(f"max({_VERSION_EXPR}) AS version")).select(
                *ROW_KEY, "version.*"
            )

        self._target.merge(
            committed_df.select("row_key", *TABLE_KEY), get_latest_changes, batch_id
        )
        pending_df = changes.filter("committed_at IS NULL").drop("committed_at")
        self._waiting.merge(txn_keys, lambda _: pending_df, batch_id)

    def waiting(self) -> DataFrame:
        """Return the pending changes, whose transaction is open, rolled back or not yet seen."""
        return self._waiting.read()

    def result(self) -> DataFrame:
        """Return non-deleted target rows, each with the ``txn_id`` that last wrote it, if any."""
        rows = self._target.read().filter("NOT is_delete")
        return rows.select(*ROW_KEY, "modified_at", "payload", "txn_id")
