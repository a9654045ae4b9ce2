"""Tests for the Warehouse, Mount and VersionedTable sinks."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from lakeferry import Mount, Warehouse, publish
from lakeferry.operators.inventory import summarize_table_folders
from lakeferry.plans.specs import TableSpec
from lakeferry.runtime.fanout import to_dataframe
from lakeferry.sinks.formats import FORMATS
from lakeferry.sinks.versioned import SharedKeys, VersionedTable
from tests.samples import EDGE_CASE_STRINGS
from tests.support import to_multiset, data_files, unreadable


@pytest.fixture
def rows(spark) -> DataFrame:
    return to_dataframe(
        spark, [(1, 7, 2), (1, 7, 2), (3, None, 4)], "a int, p int, b int"
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_load_matches_columns_by_name_in_partitioned_table(warehouse, rows):
    spec = TableSpec.like(rows, "s", "t", ["p"])
    warehouse.load(spec, rows.select("b", "a", "p"))
    assert to_multiset(spec.in_order(warehouse.read("s", "t"))) == to_multiset(rows)


def test_loading_empty_source_truncates_table(warehouse, rows):
    spec = TableSpec.like(rows, "s", "t", ["p"])
    warehouse.load(spec, rows)
    warehouse.load(spec, rows.filter("false"))
    assert warehouse.read("s", "t").isEmpty()


def test_load_rejects_schema_change_without_overwriting(warehouse, rows):
    warehouse.load(TableSpec.like(rows, "s", "t"), rows)
    for changed_df in (rows.drop("b"), rows.selectExpr("a", "p", "b + 0.5 AS b")):
        with pytest.raises(ValueError, match="reset it first"):
            warehouse.load(TableSpec.like(changed_df, "s", "t"), changed_df)
    assert to_multiset(warehouse.read("s", "t")) == to_multiset(rows)


def test_reset_requires_confirmation_and_drops_only_named_schemas(
    warehouse, rows, tmp_path
):
    for schema in ("Sales", "sales"):
        warehouse.load(TableSpec.like(rows, schema, "t"), rows)
    warehouse.reset(["Sales"])
    assert warehouse.has_table("Sales", "t")
    for _ in range(2):
        warehouse.reset(["Sales", "never"], confirmed=True)
    assert not warehouse.has_table("Sales", "t")
    assert not data_files(tmp_path / "warehouse" / "Sales.db")
    assert to_multiset(warehouse.read("sales", "t")) == to_multiset(rows)


def test_reset_preserves_same_named_schema_in_other_warehouse(
    spark, warehouse, rows, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    other_warehouse.load(TableSpec.like(rows, "shared", "t"), rows)
    warehouse.reset(["shared", "default"], confirmed=True)
    assert to_multiset(other_warehouse.read("shared", "t")) == to_multiset(rows)


def test_tables_remain_usable_without_original_catalog_entries(spark, warehouse, rows):
    spec = TableSpec.like(rows, "kept", "t", ["p"])
    warehouse.load(spec, rows)
    reopened = Warehouse(spark, warehouse.root, prefix="later_session_")
    reopened.load(spec, rows.filter("a = 3"))
    assert to_multiset(spec.in_order(reopened.read("kept", "t"))) == to_multiset(
        [(3, None, 4)]
    )
    reopened.drop_partitions(spec, rows.select("p").filter("p IS NULL"))
    reopened.overwrite_partitions(spec, rows.filter("a = 1"))
    assert to_multiset(spec.in_order(reopened.read("kept", "t"))) == to_multiset(
        [(1, 7, 2)] * 2
    )


def test_republish_preserves_names_partitions_and_rows(
    spark, warehouse, rows, tmp_path
):
    for spec_args in [("A/b", "Guías 1", ["p"]), ("A/b", "Plain"), ("other", "t")]:
        warehouse.load(TableSpec.like(rows, *spec_args), rows)
    for root in (f"{tmp_path}/lake/", f"{tmp_path}/lake"):
        mount = Mount(spark, root)
        publish(warehouse, ["A/b"], mount)
    assert to_multiset(mount.contents()) == to_multiset(
        [("A/b/guías 1", 3, 3), ("A/b/plain", 3, 3)]
    )
    assert to_multiset(
        mount.read("A/b", "Guías 1").select(*rows.columns)
    ) == to_multiset(rows)
    assert (tmp_path / "lake" / "A%2Fb" / "guías 1" / "p=7").is_dir()


def test_filesystem_listing_matches_exported_listing_format(spark, rows, tmp_path):
    mount = Mount(spark, str(tmp_path / "my lake"))
    assert mount.listing().entries.isEmpty()
    mount.publish(TableSpec.like(rows, "S", "T+1"), rows.coalesce(1))
    rows.coalesce(1).write.parquet(f"{mount.folder('S', 'half')}/_temporary")
    [data_file] = data_files(tmp_path / "my lake" / "S" / "t+1")
    summary_df = summarize_table_folders(mount.listing()).select(
        "table_dir", "data_bytes", "is_finished"
    )
    assert to_multiset(summary_df) == to_multiset(
        [("t+1", data_file.stat().st_size, True), ("half", 0, False)]
    )


def test_direct_path_checks_match_listing(spark, rows, tmp_path):
    mount = Mount(spark, str(tmp_path))
    mount.publish(TableSpec.like(rows, "a%b", ""), rows)
    (tmp_path / "a%25b" / "begun").mkdir()
    (tmp_path / "a%25b" / "file").touch()
    expected = [
        ("a%b", "", True, True, True),
        ("a%b", "Begun", True, True, False),
        ("a%b", "File", True, False, False),
        ("other", "t", False, False, False),
    ]
    names = [row[:2] for row in expected]
    tables_df = to_dataframe(spark, names, "table_schema string, table_name string")
    for source in (mount, mount.listing()):
        flagged_df = source.flag(
            tables_df, "schema_is_stored", "is_listed", "is_marked"
        )
        assert to_multiset(flagged_df) == to_multiset(expected)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_single_column_table(spark, tmp_path, file_format):
    text_df = to_dataframe(
        spark, [(text,) for text in [*EDGE_CASE_STRINGS, "text"]], "text string"
    )
    mount = Mount(spark, str(tmp_path), file_format)
    mount.publish(TableSpec.like(text_df, "s", "t"), text_df)
    assert to_multiset(mount.read("s", "t")) == to_multiset(text_df)
    assert mount.count("s", "t") == text_df.count()


def test_lossy_and_unknown_formats_are_rejected(spark, tmp_path):
    binary_df = spark.sql("SELECT X'00' AS blob")
    with pytest.raises(ValueError, match="can't hold"):
        Mount(spark, str(tmp_path), "csv").publish(
            TableSpec.like(binary_df, "s", "t"), binary_df
        )
    with pytest.raises(ValueError, match="unknown file format"):
        Mount(spark, str(tmp_path), "xls")


def test_delta_column_mapping_is_enabled_only_when_required():
    assert FORMATS["delta"].table_properties(["unit price"]) == {
        "delta.columnMapping.mode": "name"
    }
    assert not FORMATS["delta"].table_properties(["unit_price"])
    assert not FORMATS["parquet"].table_properties(["unit price"])


def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    initial_df = spark.range(4_000).selectExpr("id", "0 AS version")
    table = VersionedTable.holding(initial_df, str(tmp_path / "a table"), ranged="id")
    files_before = data_files(tmp_path)
    snapshot_df = table.read()
    unaffected_files = {
        path
        for path in files_before
        if 3 not in pq.ParquetFile(path).read()["id"].to_pylist()
    }
    with unreadable(unaffected_files):
        reopened = VersionedTable(spark, table.root, table.schema)
        reopened.merge(
            spark.range(3, 5),
            lambda existing_df: existing_df.selectExpr("id", "1 AS version"),
        )
    assert len(unaffected_files) > 25 and len(data_files(tmp_path) - files_before) == 1
    assert to_multiset(table.read()) == to_multiset(
        (key, int(key in (3, 4))) for key in range(4_000)
    )
    assert to_multiset(snapshot_df) == to_multiset(initial_df)


def test_shared_keys_match_rows_across_partitioning_schemes(spark):
    keys = SharedKeys(spark.range(0, 400, 50))
    for range_column in (None, "id"):
        table = VersionedTable.holding(spark.range(400), ranged=range_column)
        assert to_multiset(table.matching(keys)) == to_multiset(spark.range(0, 400, 50))


def test_failed_republish_preserves_published_rows(spark, tmp_path):
    mount = Mount(spark, str(tmp_path))
    spec = TableSpec.like(spark.range(1), "s", "t")
    mount.publish(spec, spark.range(100))
    files_before = data_files(tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        failing_expr = "if(id = 8, raise_error('stopped'), id) AS id"
        mount.publish(spec, spark.range(9).selectExpr(failing_expr))
    assert (mount.count("s", "t"), data_files(tmp_path)) == (100, files_before)


def test_publish_copies_files_and_row_counts_are_batched(
    spark, warehouse, rows, tmp_path
):
    mount = Mount(spark, str(tmp_path / "a+b lake"))
    names = [("_lakeferry", f"T+{n} %é") for n in range(6)]
    for name in names:
        warehouse.load(TableSpec.like(rows, *name, ["p"]), rows)
    publish(warehouse, ["_lakeferry"], mount)
    warehouse_files, published_files = (
        {path.name: path.read_bytes() for path in sorted(data_files(tmp_path / folder))}
        for folder in ("warehouse", "a+b lake")
    )
    assert warehouse_files == published_files
    tables_df = to_dataframe(
        spark, [*names, ("s", "absent")], "table_schema string, table_name string"
    )
    spark.sparkContext.setJobGroup(mount.root, "count")
    counts_df = mount.with_destination_count(tables_df.coalesce(1))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(mount.root)) < len(
        names
    )
    assert to_multiset(counts_df) == to_multiset(
        [*[(*name, 3) for name in names], ("s", "absent", None)]
    )


def write_numbers(path: Path, row_count: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"n": pa.array(range(row_count), pa.int64())}), path)


def test_row_count_does_not_launch_one_task_per_folder(spark, tmp_path):
    sc = spark.sparkContext
    expected = [("s", f"t{n}", n % 5) for n in range(40 + 10 * sc.defaultParallelism)]
    for schema, table, row_count in expected:
        write_numbers(tmp_path / schema / table / "part-0.parquet", row_count)
    tables_df = to_dataframe(
        spark, expected, "table_schema string, table_name string, stated int"
    )
    sc.setJobGroup(str(tmp_path), "count")
    counts_df = Mount(spark, str(tmp_path), "parquet").with_destination_count(
        tables_df.drop("stated")
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert to_multiset(counts_df) == to_multiset(expected)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    assert 0 < sum(stage.numCompletedTasks for stage in stages) < len(expected) / 2


def test_row_count_follows_spark_file_discovery_rules(spark, tmp_path):
    included_paths = ["part-0", "p=1/part-0", "_p=%2F/q=2/part-0"]
    ignored_paths = [
        "_temporary/0/part-0",
        ".part-0.crc",
        "p=1/_metadata",
        "part-1._COPYING_",
    ]
    for relative_path in included_paths + ignored_paths:
        write_numbers(tmp_path / "_s" / "_t" / relative_path, 2)
    (tmp_path / "_s" / "_t" / "part-2").touch()
    (tmp_path / "_s" / "bare").mkdir()
    (tmp_path / "_s" / "file").touch()
    expected = [
        ("_T", 6),
        ("_T", 6),
        ("_t", 6),
        ("bare", 0),
        ("file", None),
        ("é" * 128, None),
    ]
    names = [("_s", table) for table, _ in expected]
    mount = Mount(spark, str(tmp_path), "parquet")
    tables_df = to_dataframe(spark, names, "table_schema string, table_name string")
    assert to_multiset(
        mount.with_destination_count(tables_df).drop("table_schema")
    ) == to_multiset(expected)
    assert [(table, mount.count(schema, table)) for schema, table in names] == expected


@pytest.mark.parametrize("by_executors", [True, False])
def test_install_all_continues_when_one_draft_fails(
    spark, tmp_path, monkeypatch, by_executors
):
    if not by_executors:
        monkeypatch.setattr(
            "lakeferry.sinks.folders.install_drafts", lambda _, drafts: drafts
        )
    root = tmp_path / "a+b %20 lake"
    mount = Mount(spark, f"{root}/", "parquet")
    names = [("s", "Old"), ("s", "A/é"), ("file", "t")]
    write_numbers(root / "s" / "old" / "part-old", 9)
    (root / "file").touch()
    for n in range(len(names)):
        write_numbers(root / "_lakeferry" / "drafts" / str(n) / "part-0", n + 1)
    draft_rows = [
        (*name, mount.work_folder("drafts", str(n))) for n, name in enumerate(names)
    ]
    drafts_df = to_dataframe(
        spark, draft_rows, "table_schema string, table_name string, draft string"
    )
    # The second iteration simulates a Spark task retry.
    for _ in range(1 + by_executors):
        assert to_multiset(mount.install_all(drafts_df)) == to_multiset(names[:2])
    assert [mount.count(*name) for name in names] == [1, 2, None]
    assert [path.name for path in (root / "_lakeferry/replaced").rglob("part-*")] == [
        "part-old"
    ]


def test_orc_round_trips_dates_in_gregorian_cutover_gap(spark, tmp_path):
    dates_df = to_dataframe(
        spark, zip(["1582-10-10", "1582-10-15", "2024-02-29", None]), "text string"
    )
    source_df = dates_df.selectExpr(
        "text", "date(text) AS day", "timestamp(text) AS time"
    )
    mount = Mount(spark, str(tmp_path), "orc")
    mount.publish(TableSpec.like(source_df, "s", "t"), source_df)
    result_df = mount.read("s", "t").selectExpr(
        "text", "string(day)", "string(date(time))"
    )
    assert to_multiset(result_df) == to_multiset(row * 3 for row in dates_df.collect())


@pytest.mark.parametrize("name", [".hidden", "bytes"])
def test_partitioning_supports_path_unsafe_columns(spark, warehouse, tmp_path, name):
    values = [(1, b"\x00\xff", 1), (2, b"", 2), (None, None, 3), (4, b"x" * 999, 4)]
    source_df = to_dataframe(spark, values, "`.hidden` int, bytes binary, n int")
    mount = Mount(spark, f"{tmp_path}/m")
    warehouse.load(TableSpec.like(source_df, "s", "t", [name]), source_df)
    publish(warehouse, ["s"], mount)
    assert warehouse.spec("s", "t").partition_by == (name,)
    assert len(list((tmp_path / "m" / "s" / "t").glob("*=*"))) == 4
    assert to_multiset(mount.read("s", "t")) == to_multiset(source_df)


def test_failed_merge_preserves_existing_rows(spark, tmp_path):
    table = VersionedTable.holding(spark.range(40), str(tmp_path))
    failing_expr = "if(id = 39, raise_error('stopped'), -id) AS id"
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(
            spark.range(40), lambda existing_df: existing_df.selectExpr(failing_expr)
        )
    assert to_multiset(table.read()) == to_multiset(spark.range(40))


def test_merge_with_unique_keys_is_atomic(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint", "id div 10", unique_keys=True
    )
    table.overwrite(spark.range(-20, 20))
    failing_expr = "if(id = 19, raise_error('stopped'), id) AS id"
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(
            spark.range(5, 20), lambda existing_df: existing_df.selectExpr(failing_expr)
        )
    assert to_multiset(table.read()) == to_multiset(spark.range(-20, 20))
    table.merge(spark.range(5, 20), lambda existing_df: existing_df.filter("id = 5"))
    assert to_multiset(table.read()) == to_multiset(spark.range(-20, 6))
