"""End-to-end migration tests that check the data published to the mount."""

from __future__ import annotations

import json
import logging
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from lakeferry import (
    LOSSLESS_TYPES,
    BulkMigration,
    Export,
    Migration,
    Mount,
    NameFilter,
    Rules,
    Selection,
    TablesFailed,
    Warehouse,
    scratch_scope,
    verify,
)
from lakeferry.jobs.bulk import replicate_packed
from lakeferry.keys import TABLE_KEY
from lakeferry.operators.validation import validate_rows_with_texts
from lakeferry.plans.specs import TableSpec
from lakeferry.plans.tables import plan_tables
from lakeferry.queries.migration import (
    PERMISSIVE_RULES,
    migrate_database,
    migrate_lossless_database,
)
from lakeferry.runtime import files
from lakeferry.runtime.fanout import CONCURRENCY_SETTING
from lakeferry.runtime.files import NO_SUCCESS_MARKER_OPTIONS
from lakeferry.sinks.packed import PackedStore
from lakeferry.sources.export import SCHEMAS
from tests.samples import MALFORMED_PAYLOADS
from tests.support import (
    to_multiset,
    collect_as_dict,
    configured,
    data_files,
    write_export,
    write_table,
)

SHOP_TABLES = [("Shop", "Orders"), ("Shop", "Año 1"), ("Shop", "Void"), ("hr", "Staff")]

PYTHON_CONVERTERS = {
    "string": str,
    "boolean": lambda text: text == "1",
    "binary": bytes.fromhex,
    "decimal": Decimal,
    "float": lambda text: float(np.float32(text)),
    "double": float,
    "date": date.fromisoformat,
    "timestamp": lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
}


@pytest.fixture
def shop(spark, tmp_path) -> Export:
    """Create an export of four tables: one empty, the rest with three valid rows and one overflow."""
    rows = [("007", "1"), ("7", "2"), ("7", "2"), ("A/1", "200")]
    folder = write_export(
        tmp_path / "export",
        info_tables=[
            (*name, "VIEW" if name[0] == "hr" else "BASE TABLE") for name in SHOP_TABLES
        ],
        info_columns=[
            (*name, column, position, data_type, "NO", None, None, None)
            for name in SHOP_TABLES
            for position, (column, data_type) in enumerate(
                [("Código", "char"), ("N", "tinyint")], start=1
            )
        ],
        partition_specs=[
            ("Shop", "Orders", "codigo"),
            ("Shop", "Void", "n"),
            ("hr", "Staff", "x"),
        ],
        source_rows=[
            (1, *name, None, json.dumps({"Código": code, "N": number}))
            for name in SHOP_TABLES
            for code, number in rows
            if name[1] != "Void"
        ],
    )
    return Export(spark, folder)


def create_migration(shop: Export, tmp_path, kind=Migration, **settings) -> Migration:
    specs = shop.table("partition_specs")
    return kind(shop, str(tmp_path / "lake"), partition_specs=specs, **settings)


def assert_round_trip(
    table: TableSpec, stored_df, exported_rows: list, rejected_rows: list
) -> None:
    """Assert that the stored rows equal the exported rows minus the rejected rows."""
    payloads, rejected_payloads = (
        [row.payload for row in rows if (row.table_schema, row.table_name) == table.key]
        for rows in (exported_rows, rejected_rows)
    )
    for payload in rejected_payloads:
        payloads.remove(payload)
    unmatched_rows = stored_df.toArrow().to_pylist()
    assert stored_df.dtypes == [
        (column.target_name, column.target_type) for column in table.columns
    ]
    for payload in payloads:
        assert payload not in MALFORMED_PAYLOADS
        expected = {}
        for column in table.columns:
            text = json.loads(payload).get(column.column_name)
            convert = PYTHON_CONVERTERS.get(column.target_type.partition("(")[0], int)
            expected[column.target_name] = None if text is None else convert(text)
        unmatched_rows.remove(expected)
    assert not unmatched_rows


@pytest.mark.parametrize("kind", [Migration, BulkMigration])
def test_valid_values_round_trip_in_non_utc_time_zone(spark, odd, tmp_path, kind):
    job = kind(
        odd,
        str(tmp_path / "lake"),
        selection=Selection(NameFilter("in", ["Ventas", "Contabilidad", "dbo"])),
        rules=Rules(type_map=LOSSLESS_TYPES, skip_empty=False),
        partition_specs=odd.table("partition_specs"),
        quarantine_root=str(tmp_path / "rejects"),
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        job.run()
    rejected_rows = spark.read.parquet(
        str(tmp_path / "rejects"), recursiveFileLookup=True
    ).collect()
    exported_rows = odd.table("source_rows").collect()
    for table in job.plan().specs():
        assert_round_trip(
            table, job.mount.read(*table.key), exported_rows, rejected_rows
        )


def test_packed_store_round_trips_each_table(spark, odd, tmp_path):
    plan = plan_tables(odd.catalog, rules=PERMISSIVE_RULES)
    store = PackedStore(spark, str(tmp_path))
    for _ in range(2):
        replicate_packed(odd, plan, store)
    exported_rows = odd.table("source_rows").collect()
    rejected_rows = store.rejected().collect()
    for table in plan.narrowed(
        plan.tables.filter("table_schema NOT LIKE 'suc%'")
    ).specs():
        assert_round_trip(table, store.read(*table.key), exported_rows, rejected_rows)
    with pytest.raises(LookupError):
        store.read("almacen", "Pedidos")


def test_large_shared_partition_is_written_in_parallel_without_splitting_tables(
    spark, tmp_path
):
    names = [("s", f"t{n}") for n in range(40)]
    folder = write_export(
        tmp_path / "export",
        info_tables=[(*name, "BASE TABLE") for name in names],
        info_columns=[(*name, "n", 1, "int", "NO", None, None, None) for name in names],
        source_rows=[
            (n, *name, None, f'{{"n":"{n}"}}') for name in names for n in range(3)
        ],
    )
    export = Export(spark, folder)
    store = PackedStore(spark, str(tmp_path / "store"))
    table_counts_df = export.with_source_count(
        plan_tables(export.catalog, rules=PERMISSIVE_RULES).to_copy()
    )
    layouts_df = store.lay_out(table_counts_df).selectExpr(
        "* EXCEPT (shelf)", "0L AS shelf"
    )
    validated_df = validate_rows_with_texts(
        export.table("source_rows").join(layouts_df, TABLE_KEY)
    )
    store.overwrite(layouts_df, validated_df, total_rows=10_000_000)
    written_files = data_files(tmp_path / "store" / "rows")
    tables_per_file = [
        set(pq.ParquetFile(path).read()["table_name"].to_pylist())
        for path in written_files
    ]
    assert len(tables_per_file) > 3 and sum(map(len, tables_per_file)) == len(names)
    assert to_multiset(store.figures()) == to_multiset(
        [(*name, 3, 3, 0) for name in names]
    )
    assert to_multiset(store.read("s", "t7")) == to_multiset([(0,), (1,), (2,)])


@pytest.mark.parametrize("kind", [Migration, BulkMigration])
def test_migration_of_partitioned_tables_is_idempotent(spark, shop, tmp_path, kind):
    job = create_migration(shop, tmp_path, kind)
    first_result = to_multiset(job.run())
    second_result = to_multiset(job.run())
    orders_path = tmp_path / "lake" / "Shop" / "orders"
    assert first_result == second_result
    assert {path.name for path in orders_path.glob("*=*")} == {"codigo=007", "codigo=7"}
    for name in ("Orders", "Año 1"):
        assert to_multiset(job.mount.read("Shop", name)) == to_multiset(
            [("007", 1), ("7", 2), ("7", 2)]
        )
    assert job.mount.read("Shop", "Void").dtypes == [
        ("codigo", "string"),
        ("n", "tinyint"),
    ]
    assert spark.read.parquet(job.mount.folder("Shop", "Void")).columns == [
        "codigo",
        "n",
    ]


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_publishes_non_parquet_formats(shop, tmp_path, file_format):
    job = create_migration(
        shop, tmp_path, file_format=file_format, rules=Rules(include_views=False)
    )
    published_counts = collect_as_dict(job.run(), "table_name", "published_count")
    assert published_counts == {"Orders": 3, "Año 1": 3, "Void": 0}
    assert {path.suffix for path in data_files(tmp_path / "lake")} == {
        f".{file_format}"
    }
    assert to_multiset(job.mount.read("Shop", "Orders")) == to_multiset(
        [("007", 1), ("7", 2), ("7", 2)]
    )


@pytest.mark.parametrize("kind", [Migration, BulkMigration])
def test_edge_case_partition_values_round_trip_and_table_stays_partitioned(
    spark, shop, tmp_path, kind
):
    codes = [
        "007",
        "",
        "ñ" * 43,
        "x" * 300,
        "/" * 99,
        "a\x00b",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [
        (1, "Shop", "Orders", None, json.dumps({"Código": code, "N": "1"}))
        for code in codes
    ]
    job = create_migration(
        shop,
        tmp_path,
        kind,
        selection=Selection(tables=NameFilter("=", "Orders")),
        warehouse=Warehouse(spark, str(tmp_path / "warehouse")),
    )
    job.run()
    write_table(Path(shop.path("source_rows")), rows, SCHEMAS["source_rows"])
    for _ in range(2):
        assert job.run().first().published_count == len(codes)
        assert to_multiset(job.mount.read("Shop", "Orders")) == to_multiset(
            (code, 1) for code in codes
        )
    folders = {
        path.name for path in (tmp_path / "lake" / "Shop" / "orders").glob("codigo=*")
    }
    assert len(folders) == len(codes) and {"codigo=007", f"codigo={'ñ' * 43}"} < folders


def test_identifiers_may_contain_variable_substitution_syntax(spark, tmp_path):
    names = ["a${b}", "${env:c}"]
    folder = write_export(
        tmp_path / "export",
        info_tables=[("${s}", "${t}", "BASE TABLE")],
        info_columns=[
            ("${s}", "${t}", name, 1, "int", "NO", None, None, None) for name in names
        ],
        partition_specs=[("${s}", "${t}", names[0])],
        source_rows=[(1, "${s}", "${t}", None, json.dumps(dict.fromkeys(names, "7")))],
    )
    job = create_migration(Export(spark, folder), tmp_path)
    assert job.run().first().is_match
    assert job.mount.read("${s}", "${t}").first().asDict() == dict.fromkeys(names, 7)


def test_scratch_cleanup_keeps_quarantined_rows_and_drops_temporary_warehouse(
    spark, shop, tmp_path
):
    schemas_before = spark.sql("SHOW SCHEMAS").collect()
    with scratch_scope(spark):
        job = create_migration(
            shop, tmp_path, selection=Selection(NameFilter("=", "hr"))
        )
        job.run()
        Warehouse.private(spark).create_schema("passing")
    assert collect_as_dict(job.quarantine.read(), "table_name", "bad_value") == {
        "Staff": "200"
    }
    assert spark.sql("SHOW SCHEMAS").collect() == schemas_before


def test_failed_tables_are_reported_without_blocking_other_tables(
    spark, shop, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for name in ("Orders", "Void"):
        warehouse.create_table(TableSpec.like(spark.range(1), "Shop", name))
    job = create_migration(shop, tmp_path, warehouse=warehouse)
    with configured(spark, {CONCURRENCY_SETTING: 1}), pytest.raises(
        TablesFailed
    ) as exc_info:
        job.run()
    assert set(exc_info.value.errors) == {"Shop.Orders", "Shop.Void"}
    assert collect_as_dict(job.mount.contents(), "folder", "row_count") == {
        "Shop/año 1": 3,
        "hr/staff": 3,
    }


def test_logs_tables_skipped_as_empty(shop, tmp_path, caplog):
    statistics = {
        "sys_schemas": [(1, "Shop")],
        "sys_tables": [(2, "Orders", 1, None, None), (3, "Void", 1, None, None)],
        "sys_partitions": [(4, 2, 1, 1, 0), (5, 3, 0, 1, 0)],
    }
    for name, rows in statistics.items():
        write_table(Path(shop.path(name)), rows, SCHEMAS[name])
    with caplog.at_level(logging.INFO, "lakeferry"):
        create_migration(shop, tmp_path, BulkMigration).run()
    assert {
        "Found 2 schemas and 4 tables, 2 empty",
        "Shop: 2 skipped as empty: Orders, Void",
        "hr: 1 to copy: Staff",
        "hr.Staff differs: 3 of 4 rows are published",
    } <= set(caplog.messages)


def test_large_table_code_path_matches_default_result(shop, tmp_path, monkeypatch):
    baseline_job = create_migration(shop, tmp_path / "usual")
    expected = to_multiset(baseline_job.run())
    monkeypatch.setattr("lakeferry.sources.export.LARGE_TABLE_ROWS", 4)
    job = create_migration(shop, tmp_path, BulkMigration, small_rows=3)
    assert to_multiset(job.run()) == expected
    assert all(
        to_multiset(job.mount.read(*name))
        == to_multiset(baseline_job.mount.read(*name))
        for name in SHOP_TABLES
    )


def test_bulk_migration_does_not_access_small_table_folders_on_driver(
    shop, tmp_path, monkeypatch
):
    accessed_paths = set()
    original_locate = files.locate

    def locate_spy(spark, path):
        accessed_paths.add(path)
        return original_locate(spark, path)

    monkeypatch.setattr(files, "locate", locate_spy)
    job = create_migration(shop, tmp_path, BulkMigration)
    assert collect_as_dict(job.run(), "table_name", "published_count")["Orders"] == 3
    assert accessed_paths and not accessed_paths & {
        job.mount.folder(*name) for name in SHOP_TABLES
    }


@pytest.mark.parametrize("mount", ["", "  "])
def test_rejects_blank_mount_path(shop, mount):
    with pytest.raises(ValueError, match="mount is empty"):
        Migration(shop, mount)


def test_incremental_runs_add_only_missing_tables_and_schemas(shop, tmp_path, caplog):
    create_migration(
        shop, tmp_path, selection=Selection(tables=NameFilter("=", "Año 1"))
    ).run()
    initial_files = data_files(tmp_path / "lake")
    job = create_migration(shop, tmp_path)
    with caplog.at_level(logging.INFO, "lakeferry"):
        new_tables = collect_as_dict(
            job.run_new_tables(), "table_name", "published_count"
        )
        new_schemas = collect_as_dict(
            job.run_new_schemas(), "table_name", "published_count"
        )
    assert (new_tables, new_schemas) == ({"Orders": 3, "Void": 0}, {"Staff": 3})
    assert {"New tables in schema Shop: 2", "New schemas: 1"} <= set(caplog.messages)
    assert initial_files < data_files(tmp_path / "lake")
    assert job.run_new_tables().isEmpty()
    assert job.run_new_tables(job.mount.listing()).isEmpty()


def test_resumes_interrupted_run(shop, tmp_path, monkeypatch):
    original_publish = Mount.publish_from

    def publish_with_failures(
        mount: Mount, warehouse: Warehouse, table: TableSpec
    ) -> None:
        df = warehouse.read(*table.key)
        if table.name == "Año 1":
            df.union(df).write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
                mount.folder(*table.key)
            )
        if table.name != "Orders":
            raise RuntimeError("stopped")
        original_publish(mount, warehouse, table)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(Mount, "publish_from", publish_with_failures)
        create_migration(shop, tmp_path).run()
    completed_files = data_files(tmp_path / "lake" / "Shop" / "orders")
    assert to_multiset(
        create_migration(shop, tmp_path).resume().drop("table_schema", "source_count")
    ) == to_multiset(
        [
            ("Orders", "kept", 3),
            ("Año 1", "redone", 3),
            ("Void", "added", 0),
            ("Staff", "added", 3),
        ]
    )
    all_files = data_files(tmp_path / "lake")
    assert completed_files < all_files
    create_migration(shop, tmp_path).resume(shop.listing(), shop.lake())
    assert data_files(tmp_path / "lake") == all_files


def test_task_retries_do_not_lose_or_duplicate_rows(shop, tmp_path, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    expected = to_multiset(create_migration(shop, tmp_path).run())
    source_df = shop.table("source_rows")
    monkeypatch.setattr(
        shop,
        "spread_table",
        lambda name: source_df.mapInArrow(fail_first_attempt, source_df.schema),
    )
    assert to_multiset(create_migration(shop, tmp_path).run()) == expected


def test_verification_reports_row_count_mismatches_on_real_mount(shop, tmp_path):
    job = create_migration(shop, tmp_path, selection=Selection(NameFilter("=", "Shop")))
    job.run()
    result = verify(shop, job.mount, output=str(tmp_path / "check"))
    assert not result.passed()
    assert json.loads("".join(result.document())) == {
        "source_data": {
            "Shop": {"año 1": 4, "orders": 4, "void": 0},
            "hr": {"staff": 4},
        },
        "destination_data": {
            "Shop": {"año 1": 3, "orders": 3, "void": 0},
            "hr": {"staff": None},
        },
    }
    assert list(result.report())[2:] == [
        "Shop.Orders: 4 rows in the source, 3 published",
        "WARNING: Shop.Orders has 1 rows too few",
        "Shop.Void: 0 rows in the source, 0 published",
        "hr.Staff: 4 rows in the source, 0 published",
        "WARNING: hr.Staff has no published folder",
        "Total: 12 rows in the source, 6 published",
    ]


def test_count_document_split_across_files_is_valid_json(spark, odd):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = verify(odd, odd.lake())
    expected = {"source_data": {}, "destination_data": {}}
    for schema, table, source_count, destination_count, *_ in result.tables.collect():
        source_counts = expected["source_data"].setdefault(schema, {})
        source_counts[table.lower()] = (
            source_counts.get(table.lower(), 0) + source_count
        )
        expected["destination_data"].setdefault(schema, {})[
            table.lower()
        ] = destination_count
    assert json.loads("".join(result.document())) == expected


def test_lossless_migration_reconciles_counts_and_publishes_more_rows(
    spark, sample_folder
):
    def count_published_rows(query) -> int:
        copied_tables = (
            query(spark, sample_folder).filter("status = 'copied'").collect()
        )
        assert all(
            row.published_count + row.rejected_count == row.source_count
            for row in copied_tables
        )
        return sum(row.published_count for row in copied_tables)

    assert count_published_rows(migrate_lossless_database) > count_published_rows(
        migrate_database
    )
