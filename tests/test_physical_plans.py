"""Tests for the scans and shuffles in physical plans, which determine cost on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from lakeferry import Export, reconcile
from lakeferry.queries import integrity, ledger, quality
from lakeferry.runtime.joins import BROADCAST_LIMIT_SETTING, Lookup
from lakeferry.sources.export import SCHEMAS
from tests.support import configured, write_table


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture(scope="module")
def many_files(spark, odd_folder, tmp_path_factory) -> str:
    """Write an export whose row tables have one file per core, to mimic a large export."""
    folder = tmp_path_factory.mktemp("many_files")
    export = Export(spark, odd_folder)
    for name in SCHEMAS:
        num_partitions = (
            spark.sparkContext.defaultParallelism if name.endswith("_rows") else 1
        )
        export.table(name).repartition(num_partitions).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def get_shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.mark.parametrize(
    "query",
    [
        integrity.reconcile_counts,
        integrity.reconcile_keys,
        integrity.approx_missing_keys,
        integrity.outdated_tables,
        quality.stale_row_statistics,
        quality.read_range_plan,
    ],
)
def test_count_queries_prune_payload_column(spark, many_files, plan_of, query):
    plan = plan_of(query(spark, many_files))
    assert "source_rows" in plan and "payload" not in plan


@pytest.mark.parametrize(
    "query",
    [
        integrity.reconcile_content,
        integrity.broken_references,
        integrity.approx_distinct_reconcile,
        quality.column_profile,
        quality.narrowing_loss_audit,
        quality.partition_skew_preview,
        quality.quarantine_orphans,
    ],
)
def test_payloads_are_parsed_once_in_jvm_and_never_shuffled(
    spark, many_files, plan_of, query
):
    plan = plan_of(query(spark, many_files))
    assert plan.count("from_json(") == 1
    assert get_shuffled_columns(plan) and "payload" not in get_shuffled_columns(plan)
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_conform_table_pushes_down_table_filter(spark, many_files, plan_of):
    plan = plan_of(quality.conform_table(spark, many_files))
    assert re.search(
        r"source_rows.*\nPushedFilters: .*EqualTo\(table_name,Movimientos\)", plan
    )
    assert plan.count("from_json(") == 1


def test_reconciling_table_subset_pushes_down_filters_to_both_scans(
    spark, many_files, plan_of
):
    export = Export(spark, many_files)
    subset_df = export.catalog.tables.filter("table_name = 'Facturas'")
    plan = plan_of(
        reconcile(export.only(subset_df), export.lake().only(subset_df), subset_df)
    )
    assert re.search(
        r"source_rows.*\nPushedFilters: .*EqualTo\(table_name,Facturas\)", plan
    )
    assert re.search(
        r"lake_rows.*\nPushedFilters: .*EqualTo\(table_dir,facturas\)", plan
    )


def test_large_tables_are_not_shuffled_when_catalog_exceeds_broadcast_limit(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "if(id % 10 > 0, 0, id % 1000) AS key", "id"
    )
    settings = {
        BROADCAST_LIMIT_SETTING: 1_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, settings):
        lookup = Lookup(
            spark.range(1_000).selectExpr("id AS key", "-id AS fact"), ["key"]
        )
        joined_df = lookup.join(df).selectExpr(
            "*", "spark_partition_id() = id div 50000 AS stayed"
        )
        assert not lookup.fits_broadcast
        matched_count, unmoved_count = joined_df.selectExpr(
            "count_if(fact = -key)", "count_if(stayed)"
        ).first()
        assert (matched_count, unmoved_count) == (200_000, 180_200)


@pytest.mark.parametrize(
    "query", [ledger.locate_mismatch_ranges, ledger.sampled_row_audit]
)
def test_digest_comparison_does_not_shuffle_value_columns(
    spark, many_files, plan_of, query
):
    shuffled_columns = get_shuffled_columns(plan_of(query(spark, many_files)))
    assert shuffled_columns and not shuffled_columns & {"memo", "voucher", "amount"}


def test_single_row_group_is_repartitioned_across_all_cores(spark, tmp_path):
    duplicate_rows = [(1, "s", "t", None, "{}")] * 5_000
    write_table(
        tmp_path / "an export" / "source_rows.parquet",
        duplicate_rows,
        SCHEMAS["source_rows"],
    )
    df = Export(spark, str(tmp_path / "an export")).spread_table("source_rows")
    num_partitions = df.selectExpr("spark_partition_id()").distinct().count()
    assert (num_partitions, df.count()) == (
        spark.sparkContext.defaultParallelism,
        5_000,
    )
