"""Tests for refreshing published tables and reconciling them with their source."""

from __future__ import annotations

from datetime import datetime

import pytest

from lakeferry import Export, Warehouse
from lakeferry.jobs import refresh, upkeep
from lakeferry.jobs.snapshot import SNAPSHOT_SCHEMA, snapshot_as_of
from lakeferry.keys import FOLDER_KEY
from lakeferry.operators import diff
from lakeferry.plans.specs import TableSpec
from lakeferry.plans.tables import plan_tables
from lakeferry.queries.ledger import table_fingerprint
from lakeferry.queries.ledger_sql import CONTROL_TOTALS
from lakeferry.runtime.fanout import to_dataframe
from lakeferry.sinks.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_as_dict,
    data_files,
    write_export,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day) for day in (1, 2, 3))
TIMESTAMPED_SCHEMA = "id int, changed timestamp_ntz, note string"


def test_sync_matches_source_and_is_idempotent(odd, tmp_path):
    source_df = odd.table("ledger_source")
    target = VersionedTable.holding(odd.table("ledger_copy"), str(tmp_path))
    refresh.sync(target, source_df, ["entry_id"])
    assert to_multiset(target.read()) == to_multiset(source_df)
    assert (
        refresh.sync(target, source_df, ["entry_id"])
        .filter("action <> 'unchanged'")
        .isEmpty()
    )


def test_upsert_applies_rows_at_or_after_watermark_and_is_idempotent(spark, tmp_path):
    old_rows = [
        (1, MONDAY, "old"),
        (2, TUESDAY, "old"),
        (2, MONDAY, "old"),
        (9, None, "old"),
    ]
    new_rows = [
        (1, MONDAY, "new"),
        (2, TUESDAY, "new"),
        (3, WEDNESDAY, "new"),
        (4, None, "new"),
    ]
    target = VersionedTable.holding(
        to_dataframe(spark, old_rows, TIMESTAMPED_SCHEMA), str(tmp_path)
    )
    for _ in range(2):
        refresh.upsert_changes(
            target, to_dataframe(spark, new_rows, TIMESTAMPED_SCHEMA), ["id"], "changed"
        )
        assert to_multiset(target.read()) == to_multiset(
            [old_rows[0], new_rows[1], new_rows[2], old_rows[3]]
        )


def test_upsert_without_watermark_applies_all_rows(spark, tmp_path):
    target = VersionedTable.holding(
        to_dataframe(spark, [(1, None, "old")], TIMESTAMPED_SCHEMA), str(tmp_path)
    )
    source_df = to_dataframe(
        spark, [(1, None, "new"), (2, MONDAY, "new")], TIMESTAMPED_SCHEMA
    )
    result_df = refresh.upsert_changes(target, source_df, ["id"], "changed")
    assert collect_as_dict(result_df, "id", "origin") == {1: "updated", 2: "inserted"}


def test_repair_does_not_rewrite_matching_partitions(spark, tmp_path):
    old_rows = [
        ("same", 1),
        ("edited", 1),
        ("gone/x", 1),
        (None, 1),
        ("doubled", 1),
        ("doubled", 1),
    ]
    new_rows = [("same", 1), ("edited", 2), ("007", 1), ("doubled", 1)]
    old_rows, new_rows = [*old_rows, ("x" * 300, 1)], [
        *new_rows,
        ("__HIVE_DEFAULT_PARTITION__", 1),
    ]
    target_df, source_df = (
        to_dataframe(spark, rows, "part string, n int") for rows in (old_rows, new_rows)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    table = TableSpec.like(target_df, "s", "t", ["part"])
    warehouse.load(table, target_df)
    initial_files = data_files(tmp_path)
    assert collect_as_dict(
        refresh.repair_partitions(warehouse, table, source_df), "part", "action"
    ) == {
        "same": "kept",
        "edited": "rewritten",
        "doubled": "rewritten",
        "007": "added",
        "gone/x": "removed",
        None: "removed",
        "x" * 300: "removed",
        "__HIVE_DEFAULT_PARTITION__": "added",
    }
    assert {path.parent.name for path in initial_files & data_files(tmp_path)} == {
        "part=same"
    }
    assert to_multiset(table.in_order(warehouse.read("s", "t"))) == to_multiset(
        new_rows
    )


def test_reload_renames_payload_keys_and_preserves_other_folders(spark, tmp_path):
    # Synthetic payloads: the second has colliding keys, and the third is intentionally truncated.
    payloads = {
        '{"Año":"1","7":null}': '{"ano":"1","C_7":null}',
        '{"Año":"1","ANO":"2","B":"3"}': '{"Año":"1","ANO":"2","b":"3"}',
        '{"Año":': '{"Año":',
    }
    folder = write_export(
        tmp_path,
        info_tables=[("s", "T", "BASE TABLE")],
        mount_files=[("/mnt/lake/s/t/", "t/", 0, None)],
        source_rows=[(1, "s", "T", None, payload) for payload in payloads],
        lake_rows=[
            (1, "s", table, "f", None, MONDAY, "old") for table in ("t", "other")
        ],
    )
    export = Export(spark, folder)
    target = VersionedTable.holding(export.table("lake_rows"))
    upkeep.reload_mismatched_tables(target, export)
    expected = [("other", "old"), *[("t", payload) for payload in payloads.values()]]
    assert to_multiset(target.read().select("table_dir", "payload")) == to_multiset(
        expected
    )


def create_lake_export(
    spark, folder, source_rows: list[tuple], lake_rows: list[tuple]
) -> Export:
    """Create an export of tables T and U (integer columns A and Año) from (key, table, payload) rows."""
    export_path = write_export(
        folder,
        info_tables=[("s", name, "BASE TABLE") for name in "TU"],
        info_columns=[
            ("s", name, column, position, "int", "YES", None, None, None)
            for name in "TU"
            for position, column in enumerate(["A", "Año"])
        ],
        mount_files=[(f"/mnt/lake/s/{name}/", f"{name}/", 0, None) for name in "tu"],
        source_rows=[
            (key, "s", name, None, payload) for key, name, payload in source_rows
        ],
        lake_rows=[
            (key, "s", name, "f", None, MONDAY, payload)
            for key, name, payload in lake_rows
        ],
    )
    return Export(spark, export_path)


def test_republish_replaces_valid_tables_and_reports_failures(spark, tmp_path):
    source_rows = [
        (1, "T", '{"Año":"2","x":"y"}'),
        (1, "U", '{"A":"1"}'),
        (2, "U", '{"A":"one"}'),
    ]
    export = create_lake_export(
        spark, tmp_path, source_rows, [(9, "t", "old"), (9, "u", "old")]
    )
    target = VersionedTable.holding(export.table("lake_rows"), together=FOLDER_KEY)
    upkeep.republish(target, export, plan_tables(export.catalog), f"{tmp_path}/report")
    stored_df = target.read().select("row_key", "table_dir", "payload")
    assert to_multiset(stored_df) == to_multiset(
        [(1, "t", '{"a":null,"ano":"2"}'), (9, "u", "old")]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert report_df.collect() == [("s", "U", "failed", "malformed in A")]


def test_backfill_preserves_existing_values_and_is_idempotent(spark, tmp_path):
    # The "{" payloads are intentionally truncated.
    source_rows = [(1, "T", '{"A":"0","Año":"7"}'), (1, "T", "{")]
    unchanged_rows = [(3, "t", "{"), (1, "u", '{"a":"1", "ano":null}')]
    published_rows = [(1, "t", '{"a":"1"}'), (2, "t", '{"gone":"x"}'), *unchanged_rows]
    export = create_lake_export(spark, tmp_path, source_rows, published_rows)
    target = VersionedTable.holding(export.table("lake_rows"), together=FOLDER_KEY)
    assert [upkeep.backfill(target, export).count() for _ in range(2)] == [2, 0]
    assert to_multiset(
        target.read().select("row_key", "table_dir", "payload")
    ) == to_multiset(
        [
            (1, "t", '{"a":"1","ano":"7"}'),
            (2, "t", '{"gone":"x","ano":null}'),
            *unchanged_rows,
        ]
    )


@pytest.mark.parametrize(
    ("instant", "payloads", "figures"),
    [
        (
            None,
            "third changed child later",
            [(WEDNESDAY, 2, 2, 0, 0), (WEDNESDAY, 2, 0, 0, 0)],
        ),
        (TUESDAY, "second child", [(TUESDAY, 1, 1, 2, 1), (TUESDAY, 1, 0, 1, 1)]),
    ],
    ids=["by default no key is lost", "earlier, unknown keys are counted"],
)
def test_snapshot_uses_same_cutoff_for_all_tables(
    spark, tmp_path, instant, payloads, figures
):
    folder = write_export(
        tmp_path,
        info_tables=[("s", name, "BASE TABLE") for name in ("parent", "child", "void")],
        source_rows=[
            (1, "s", "parent", None, "first"),
            (1, "s", "parent", TUESDAY, "second"),
            (1, "s", "parent", WEDNESDAY, "third"),
            (2, "s", "parent", WEDNESDAY, "changed"),
            (1, "s", "child", MONDAY, "child"),
            (2, "s", "child", WEDNESDAY, "later"),
        ],
    )
    target = VersionedTable(spark, str(tmp_path / "snapshot"), SNAPSHOT_SCHEMA)
    result_df = snapshot_as_of(Export(spark, folder), target, instant)
    report = {row.table_name: row[2:] for row in result_df.collect()}
    assert to_multiset(target.read().select("payload")) == to_multiset(
        zip(payloads.split())
    )
    assert [report["parent"], report["child"], report["void"][1:]] == [
        *figures,
        (0, 0, 0, 0),
    ]


def test_digest_detects_content_changes_and_ignores_row_order(spark):
    first, second = ("x", None), ("y", "")
    variants = {
        "original": [first, second],
        "reordered": [second, first],
        "doubled twice": [first, first, first, second],
        "moved to another column": [(None, "x"), second],
        "moved to another row": [("x", ""), ("y", None)],
        "null for empty text": [first, ("y", None)],
    }
    digests = {
        name: diff.fingerprint(to_dataframe(spark, rows, "a string, b string"), [], {})
        .first()
        .digest
        for name, rows in variants.items()
    }
    assert digests.pop("reordered") == digests["original"]
    assert len(set(digests.values())) == len(digests)


def test_control_totals(spark, folder):
    assert_matches_sql(
        table_fingerprint(spark, folder).drop("digest"), CONTROL_TOTALS, folder
    )


def test_mismatches_can_be_grouped_by_string_column(spark):
    rows = [(1, "north", "a"), (2, "south", "b")]
    source_df = to_dataframe(spark, rows, "id int, area string, v string")
    target_df = source_df.replace("b", "b ")
    mismatches_df = diff.summarize_column_mismatches(
        source_df, target_df, "id", by="area"
    ).filter("column_name = 'v'")
    assert collect_as_dict(mismatches_df, "area", "changed_count") == {
        "north": 0,
        "south": 1,
    }
