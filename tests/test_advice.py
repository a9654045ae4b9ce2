"""Tests for recommendations and integrity checks based on data profiling."""

from __future__ import annotations

import json

import pytest

from lakeferry.queries import integrity, quality
from tests.support import write_export


def write_text_export(folder, tables: dict[str, list[dict]], **extra_tables) -> str:
    """Write an export of varchar-only tables in schema ``s``, with sequential IDs from 1."""
    return write_export(
        folder,
        info_tables=[("s", name, "BASE TABLE") for name in tables],
        info_columns=[
            ("s", name, column, ordinal, "varchar", "YES", None, None, None)
            for name, rows in tables.items()
            for ordinal, column in enumerate(rows[0])
        ],
        sys_schemas=[(1, "s")],
        sys_tables=[
            (object_id, name, 1, None, None)
            for object_id, name in enumerate(tables, start=1)
        ],
        source_rows=[
            (1, "s", name, None, json.dumps(row))
            for name in tables
            for row in tables[name]
        ],
        **extra_tables,
    )


def test_suggests_only_usable_low_cardinality_partition_columns(spark, tmp_path):
    tables = {
        "sales": [
            {"customer": str(n % 100), "year": str(2019 + n % 6)} for n in range(6_000)
        ],
        "long": [{"note": "ab"[n % 2] * 300, "n": str(n)} for n in range(200)],
        "alone": [{"year": str(n % 2)} for n in range(200)],
    }
    actual_df = quality.suggest_partition_columns(
        spark, write_text_export(tmp_path, tables)
    )
    assert sorted(actual_df.collect()) == [
        ("s", "long", "note", 200, 2, 100),
        ("s", "sales", "year", 6_000, 6, 1_000),
    ]


def test_single_published_table_calibrates_size_forecast(spark, tmp_path):
    file_sizes = {"": 0, "_SUCCESS": 0, "a.parquet": 70_000}
    folder = write_text_export(
        tmp_path,
        {"known": [{"a": "x"}], "twin": [{"a": "x"}]},
        sys_partitions=[(1, 1, 1, 1, 10), (2, 2, 1, 1, 10)],
        mount_files=[
            (f"/mnt/lake/s/known/{name}", name, size, None)
            for name, size in file_sizes.items()
        ],
    )
    forecast_df = integrity.forecast_published_size(spark, folder)
    predicted = [row.predicted_bytes for row in forecast_df.collect()]
    assert predicted == pytest.approx([70_000] * 2, rel=0.001)


def test_composite_foreign_key_must_match_on_all_columns(spark, tmp_path):
    tables = {
        "parent": [{"a": "1", "b": "x"}, {"a": "2", "b": "y"}],
        "child": [{"q": "1", "p": "x"}, {"q": "1", "p": "y"}, {"q": "3", "p": None}],
    }
    foreign_keys = [(9, 2, "q", 1, "a", False), (9, 2, "p", 1, "b", False)]
    actual_df = integrity.broken_references(
        spark, write_text_export(tmp_path, tables, sys_foreign_keys=foreign_keys)
    )
    assert actual_df.collect() == [(9, 2, 1, 0, 0)]
