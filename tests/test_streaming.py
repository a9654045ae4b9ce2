"""Test that streaming jobs match batch results across micro-batches, restarts and replays."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeferry.queries import streams_sql
from lakeferry.runtime.fanout import to_dataframe
from lakeferry.runtime.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from lakeferry.sinks.versioned import VersionedTable
from lakeferry.sources.export import DEFAULT_MOUNT, SCHEMAS, ExportedLake
from lakeferry.streaming.base import StreamJob
from lakeferry.streaming.loading import AppendCopyJob, UpsertLatestJob, RowRoutingJob
from lakeferry.streaming.monitoring import (
    CopyProgressJob,
    RowCountValidationJob,
    LoadThroughputJob,
)
from lakeferry.streaming.transactions import ApplyTransactionsJob, build_change_log
from tests.support import (
    assert_matches_sql,
    to_multiset,
    configured,
    data_files,
    with_read_counter,
    unreadable,
)


@pytest.fixture
def run_with_a_crash(spark, odd, tmp_path: Path):
    """Stream a table as three files, simulating a crash before the second batch's checkpoint commit."""

    def run(table_name: str, create_job: Callable[[str], StreamJob]) -> DataFrame:
        table = pq.read_table(odd.path(table_name))
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        reader = spark.readStream.schema(odd.table(table_name).schema).option(
            "maxFilesPerTrigger", 1
        )

        def write_and_process(*parts: int) -> DataFrame:
            for part in parts:
                rows = table.take(list(range(part, len(table), 3)))
                pq.write_table(rows, input_dir / f"{part}.parquet")
            return create_job(str(job_dir)).catch_up(reader.parquet(str(input_dir)))

        write_and_process(0, 1)
        for commit_file in ("1", ".1.crc"):
            (job_dir / "progress" / "commits" / commit_file).unlink()
        return write_and_process(2)

    return run


def test_append_copy(spark, odd, run_with_a_crash):
    ledger_df = odd.table("ledger_source")
    result_df = run_with_a_crash(
        "ledger_source",
        lambda job_dir: AppendCopyJob(
            spark, job_dir, ledger_df.schema, ["fiscal_year"]
        ),
    )
    assert to_multiset(result_df) == to_multiset(ledger_df)


def test_row_routing(spark, odd, run_with_a_crash, tmp_path):
    def create_job(job_dir: str) -> RowRoutingJob:
        return RowRoutingJob(spark, job_dir, odd.catalog.columns)

    result_df = run_with_a_crash("source_rows", create_job)
    assert_matches_sql(result_df, streams_sql.STREAM_VALIDATE_ROWS_SQL, odd.folder)
    job = create_job(str(tmp_path / "job"))
    source_df = odd.table("source_rows")
    routed_df = job.accepted().unionByName(job.quarantined().drop("outcome"))
    assert to_multiset(routed_df.select(*source_df.columns)) == to_multiset(source_df)
    assert job.quarantined().filter("outcome = 'accepted'").isEmpty()


def test_upsert_keeps_latest_version_per_key(spark, odd, run_with_a_crash):
    versions_by_key = {}
    for key, schema, table, *version in odd.table("source_rows").collect():
        versions_by_key.setdefault((schema, table, key), []).append(version)

    def nulls_first(version: list) -> list:
        return [(value is not None, value) for value in version]

    expected = [
        (*key, *max(versions, key=nulls_first), len(versions))
        for key, versions in versions_by_key.items()
    ]
    result_df = run_with_a_crash(
        "source_rows", lambda job_dir: UpsertLatestJob(spark, job_dir)
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_upsert_scans_existing_rows_once(spark, tmp_path, monkeypatch, limit):
    def create_source_df(keys: range, payload: str) -> DataFrame:
        return to_dataframe(
            spark,
            [(key, "s", "t", None, payload) for key in keys],
            SCHEMAS["source_rows"],
        )

    job = UpsertLatestJob(spark, str(tmp_path))
    existing_count = 1_000
    updated_count = 10
    job.apply_batch(create_source_df(range(existing_count), "a"), 0)
    original_read = VersionedTable._read
    rows_read = spark.sparkContext.accumulator(0)
    with configured(
        spark, {BROADCAST_LIMIT_SETTING: limit}
    ), monkeypatch.context() as patch:
        patch.setattr(
            VersionedTable,
            "_read",
            lambda *args: with_read_counter(original_read(*args), rows_read),
        )
        job.apply_batch(create_source_df(range(updated_count), "b"), 1)
    assert rows_read.value == existing_count + updated_count
    result_df = job.result().groupBy("payload", "version_count").count()
    assert to_multiset(result_df) == to_multiset(
        [("a", 1, existing_count - updated_count), ("b", 2, updated_count)]
    )


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_upsert_handles_nulls_duplicates_and_empty_batch(spark, tmp_path, limit):
    job = UpsertLatestJob(spark, str(tmp_path))
    timestamp = datetime(2024, 7, 1)
    first_batch = [
        (1, timestamp, None),
        (1, timestamp, None),
        (2, None, None),
        (None, None, "a"),
    ]
    last_batch = [(1, None, "late"), (2, None, ""), (None, None, "b")]
    with configured(spark, {BROADCAST_LIMIT_SETTING: limit}):
        for batch_id, batch in enumerate(
            [first_batch, [], [(3, None, "new")], last_batch]
        ):
            rows = [(key, "s", "t", *version) for key, *version in batch]
            job.apply_batch(to_dataframe(spark, rows, SCHEMAS["source_rows"]), batch_id)
    null_key_rows = [(None, None, "a", 1), (None, None, "b", 1)]
    assert to_multiset(job.result().drop("table_schema", "table_name")) == to_multiset(
        [(1, timestamp, None, 3), (2, None, "", 2), (3, None, "new", 1), *null_key_rows]
    )


def test_copy_progress(spark, odd, run_with_a_crash):
    result_df = run_with_a_crash(
        "lake_rows", lambda job_dir: CopyProgressJob(spark, job_dir, odd.catalog)
    )
    assert_matches_sql(result_df, streams_sql.STREAM_COPY_PROGRESS_SQL, odd.folder)


def test_load_throughput(spark, odd, run_with_a_crash):
    result_df = run_with_a_crash(
        "lake_rows", lambda job_dir: LoadThroughputJob(spark, job_dir)
    )
    assert_matches_sql(result_df, streams_sql.STREAM_LOAD_THROUGHPUT_SQL, odd.folder)


def test_row_count_validation(odd, run_with_a_crash):
    lake = ExportedLake(odd.table("lake_rows"))
    result_df = run_with_a_crash(
        "mount_files",
        lambda job_dir: RowCountValidationJob(job_dir, odd, lake, DEFAULT_MOUNT),
    )
    assert_matches_sql(
        result_df, streams_sql.STREAM_VERIFY_FINISHED_TABLES_SQL, odd.folder
    )


def test_changes_are_buffered_until_commit_and_survive_failure(
    spark, tmp_path, monkeypatch
):
    def create_batch_df(changes: list[tuple], commits: dict[int, int]) -> DataFrame:
        change_rows = [
            (seq, txn, "s", "t", key, not payload, None, payload)
            for seq, txn, key, payload in changes
        ]
        commit_rows = [
            (txn, None, datetime(2024, 7, day)) for txn, day in commits.items()
        ]
        return build_change_log(
            to_dataframe(spark, change_rows, SCHEMAS["source_changes"]),
            to_dataframe(spark, commit_rows, SCHEMAS["source_transactions"]),
        )

    def fail_before_final_merge(table: VersionedTable, *args) -> None:
        if table.root.endswith("waiting"):
            raise RuntimeError("stopped")
        original_merge(table, *args)

    tables_df = to_dataframe(spark, [("s", "t", "BASE TABLE")], SCHEMAS["info_tables"])
    job = ApplyTransactionsJob(spark, str(tmp_path), tables_df)
    original_merge = VersionedTable.merge
    source_rows = [(key, "s", "t", None, "old") for key in (1, 1, 2, 2, 3)]
    job.fill(to_dataframe(spark, source_rows, SCHEMAS["source_rows"]))
    job.apply_batch(
        create_batch_df(
            [(1, 10, 1, "waited"), (2, 11, 3, None), (3, 12, 2, "open")], {11: 3}
        ),
        0,
    )
    second_batch_df = create_batch_df(
        [(4, 13, 3, "too old"), (5, 11, 4, "late")], {10: 1, 13: 2}
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(VersionedTable, "merge", fail_before_final_merge)
        job.apply_batch(second_batch_df, 1)
    job.apply_batch(second_batch_df, 1)
    assert to_multiset(
        job.result().select("row_key", "payload", "txn_id")
    ) == to_multiset(
        [(1, "waited", 10), (2, "old", None), (2, "old", None), (4, "late", 11)]
    )
    assert [row.payload for row in job.waiting().collect()] == ["open"]


def create_populated_job(
    spark: SparkSession, job_dir: Path, keys: list[int | None]
) -> ApplyTransactionsJob:
    tables_df = to_dataframe(spark, [("s", "t", "BASE TABLE")], SCHEMAS["info_tables"])
    job = ApplyTransactionsJob(spark, str(job_dir), tables_df)
    job.fill(
        to_dataframe(
            spark,
            [(key, "s", "t", None, "old") for key in keys],
            SCHEMAS["source_rows"],
        )
    )
    return job


def create_change_log_df(
    spark: SparkSession, changes: list[tuple], commits: list[tuple]
) -> DataFrame:
    change_rows = [
        (seq, txn, "s", "t", key, False, None, payload)
        for seq, txn, key, payload in changes
    ]
    commit_rows = [(txn, None, datetime(2024, 7, day)) for txn, day in commits]
    return build_change_log(
        to_dataframe(spark, change_rows, SCHEMAS["source_changes"]),
        to_dataframe(spark, commit_rows, SCHEMAS["source_transactions"]),
    )


def test_batch_is_scanned_once_for_transactions_and_once_for_changes(spark, tmp_path):
    job = create_populated_job(spark, tmp_path, [1, 2])
    rows_read = spark.sparkContext.accumulator(0)
    job.apply_batch(create_change_log_df(spark, [(1, 10, 1, "waited")], [(11, 1)]), 0)
    batch_df = create_change_log_df(spark, [(2, 11, 2, "late")], [(10, 2)])
    job.apply_batch(with_read_counter(batch_df, rows_read), 1)
    assert rows_read.value == 2 * batch_df.count()
    assert to_multiset(job.result().select("row_key", "payload")) == to_multiset(
        [(1, "waited"), (2, "late")]
    )


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_apply_transactions_handles_nulls_duplicates_and_empty_batch(
    spark, tmp_path, limit
):
    first_changes = [(1, 10, 1, None), (1, 10, 1, None), (2, None, 2, "no transaction")]
    last_changes = [
        (3, 11, 1, "older"),
        (4, 11, None, "no key"),
        (None, 12, 2, "no number"),
    ]
    batches = [
        (first_changes, [(10, 5), (10, 5)]),
        ([], []),
        (last_changes, [(11, 4), (11, 3)]),
    ]
    with configured(spark, {BROADCAST_LIMIT_SETTING: limit}):
        job = create_populated_job(spark, tmp_path, [1, 1, 2, 2, None])
        for batch_id, batch in enumerate(batches):
            job.apply_batch(create_change_log_df(spark, *batch), batch_id)
    unchanged_rows = [(2, "old", None), (2, "old", None), (None, "old", None)]
    assert to_multiset(
        job.result().select("row_key", "payload", "txn_id")
    ) == to_multiset([(1, None, 10), (None, "no key", 11), *unchanged_rows])
    assert [row.payload for row in job.waiting().collect()] == ["no transaction"]


def test_load_throughput_reads_only_affected_day_partitions(spark, tmp_path):
    def create_lake_df(*days: int) -> DataFrame:
        rows = [
            (1, "s", "t", "f", None, datetime(2024, 5, day, 9), "{}") for day in days
        ]
        return to_dataframe(spark, rows, SCHEMAS["lake_rows"])

    job = LoadThroughputJob(spark, str(tmp_path))
    job.apply_batch(create_lake_df(1, 2), 0)
    first_day_files = {
        path for path in data_files(tmp_path) if path.parent.name.endswith("=19844")
    }
    with unreadable(first_day_files):
        job.apply_batch(create_lake_df(2), 1)
    assert (len(first_day_files), len(data_files(tmp_path))) == (2, 6)
    assert {row.hour_start.day: row.row_count for row in job.result().collect()} == {
        1: 1,
        2: 2,
    }
