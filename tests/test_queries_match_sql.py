"""Tests that each query expressible in SQL matches its reference SQL on typical and edge-case data."""

from __future__ import annotations

import importlib

import pytest

from lakeferry.queries import QUERY_MODULES, collect_queries
from lakeferry.runtime.joins import BROADCAST_LIMIT_SETTING
from tests.support import assert_matches_sql, configured, write_export

QUERIES = collect_queries(*QUERY_MODULES)
TABLE_SPECIFIC_QUERIES = ("conform_table", "migrate_typed_database")

REFERENCE_SQL = {
    constant.removesuffix("_SQL").lower(): sql
    for module in QUERY_MODULES
    for constant, sql in vars(importlib.import_module(f"{module.__name__}_sql")).items()
    if constant.endswith("_SQL")
}

# Disable broadcast joins and partition coalescing, and override defaults queries must not rely on.
ALTERNATE_SPARK_CONF = {
    BROADCAST_LIMIT_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": False,
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def mark_thorough_except(*always_run: str) -> list:
    marks = dict.fromkeys(REFERENCE_SQL, pytest.mark.thorough) | dict.fromkeys(
        always_run, ()
    )
    return [pytest.param(name, marks=mark) for name, mark in marks.items()]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty_export"))


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_with_default_conf(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), REFERENCE_SQL[name], folder)


@pytest.mark.parametrize(
    "name",
    mark_thorough_except(
        "migrate_database", "sync_copy", "reconcile_content", "row_diff"
    ),
)
def test_matches_sql_with_nulls_and_duplicates(spark, patchy_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, patchy_folder), REFERENCE_SQL[name], patchy_folder
    )


@pytest.mark.parametrize(
    "name",
    mark_thorough_except(
        "migrate_database",
        "contract_violations",
        "incremental_upsert",
        "broken_references",
    ),
)
def test_matches_sql_with_alternate_conf(spark, odd_folder, name):
    with configured(spark, ALTERNATE_SPARK_CONF):
        assert_matches_sql(
            QUERIES[name](spark, odd_folder), REFERENCE_SQL[name], odd_folder
        )


@pytest.mark.thorough
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in TABLE_SPECIFIC_QUERIES]
)
def test_empty_export_returns_only_grand_totals(spark, empty_folder, name):
    has_grand_total = name in ("reconcile_totals", "integrity_report")
    assert len(QUERIES[name](spark, empty_folder).collect()) == has_grand_total
