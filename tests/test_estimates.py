"""Validate sketches, samples, models and heuristics against exact results or held-out data."""

from __future__ import annotations

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

import pytest

from lakeferry import Export
from lakeferry.plans.workload import assign_balanced_batches
from lakeferry.queries import catalog, integrity, ledger, quality
from lakeferry.queries.catalog_sql import TABLE_WEIGHTS
from lakeferry.queries.integrity_sql import (
    EXACT_DISTINCT_COUNTS,
    KNOWN_SIZES,
    EXACT_MISSING_KEYS,
)
from lakeferry.queries.ledger_sql import SYNC_COPY_SQL
from lakeferry.queries.quality_sql import FREQUENT_VALUES, KNOWN_FAMILIES
from tests.support import to_multiset, query_duckdb, write_export


@pytest.fixture(params=["large_folder", "odd_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def assert_balanced(rows: list, num_batches: int) -> None:
    weights_by_batch = defaultdict(list)
    for row in rows:
        weights_by_batch[row.batch_no].append(row.weight)
    average = sum(row.weight for row in rows) / num_batches
    assert set(weights_by_batch) <= set(range(num_batches))
    assert all(
        sum(weights) - min(weights) <= average for weights in weights_by_batch.values()
    )


def test_approx_split_points_are_within_rank_tolerance(spark, folder):
    split_points = (
        quality.approx_split_points(spark, folder).orderBy("split_no").collect()
    )
    for column in ("entry_id", "account_id"):
        rows = query_duckdb(
            folder, f"SELECT {column} FROM ledger_source WHERE {column} IS NOT NULL"
        )
        values = sorted(value for (value,) in rows)
        bounds = [row for row in split_points if row.column_name == column]
        assert [row.split_no for row in bounds] == list(range(1, 16))
        for _, split_no, count, bound in bounds:
            target_rank = count * split_no / 16
            tolerance = 0.005 * count + 1
            lower_rank = bisect_left(values, bound)
            upper_rank = bisect_right(values, bound)
            assert count == len(values) and lower_rank < upper_rank
            assert (
                lower_rank <= target_rank + tolerance
                and upper_rank >= target_rank - tolerance
            )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    expected = sorted(query_duckdb(folder, EXACT_DISTINCT_COUNTS))
    actual = sorted(integrity.approx_distinct_reconcile(spark, folder).collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    for approx_row, exact_row in zip(actual, expected, strict=True):
        assert approx_row[5:] == pytest.approx(exact_row[5:], rel=0.05)


def test_approx_missing_keys_have_no_false_positives_and_high_recall(spark, folder):
    actual = to_multiset(integrity.approx_missing_keys(spark, folder))
    expected = to_multiset(query_duckdb(folder, EXACT_MISSING_KEYS))
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected) > 0


def test_approx_hot_values_include_frequent_and_exclude_rare_values(spark, folder):
    allowed = {row[:4]: row[4:] for row in query_duckdb(folder, FREQUENT_VALUES)}
    actual = {
        row[:4]: row for row in quality.approx_hot_values(spark, folder).collect()
    }
    required = {
        value for value, (count, total) in allowed.items() if 10 * count >= total
    }
    assert required and required <= actual.keys() <= allowed.keys()
    for value, row in actual.items():
        count, total = allowed[value]
        assert (
            row.row_count == total and abs(row.estimated_count - count) <= 0.02 * total
        )


def test_row_audit_is_exact_on_unbiased_ten_percent_sample(spark, folder):
    verdict_by_action = {
        "inserted": "missing",
        "deleted": "extra",
        "collapsed": "doubled",
    }
    verdict_by_action |= {"updated": "changed", "unchanged": "equal"}
    population = {
        (row[0], row[2], verdict_by_action[row[1]])
        for row in query_duckdb(folder, SYNC_COPY_SQL)
    }
    sample = set(ledger.sampled_row_audit(spark, folder).collect())
    assert sample <= population
    sample_counts = Counter(verdict for *_, verdict in sample)
    for verdict, total in Counter(verdict for *_, verdict in population).items():
        assert abs(sample_counts[verdict] - total / 10) <= 1.5 * math.sqrt(total) + 2


def test_copy_batches_are_balanced(spark, folder):
    actual = catalog.balanced_copy_batches(spark, folder).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        query_duckdb(folder, TABLE_WEIGHTS)
    )
    assert_balanced(actual, 16)


@pytest.mark.parametrize("sizes", [[5], [0] * 300, [10**15, 10**9, *range(400)]])
def test_batches_are_balanced_and_order_independent_for_edge_case_weights(
    spark, tmp_path, sizes
):
    def compute_batches(order: list[int], name: str) -> list:
        folder = write_export(
            tmp_path / name,
            info_tables=[("s", f"t{n}", "BASE TABLE") for n in order],
            sys_schemas=[(1, "s")],
            sys_tables=[(n, f"t{n}", 1, None, None) for n in order],
            sys_partitions=[(n, n, 1, 1, sizes[n]) for n in order],
        )
        return sorted(
            assign_balanced_batches(Export(spark, folder).catalog, 4).collect()
        )

    order = list(range(len(sizes)))
    actual = compute_batches(order, "ascending")
    assert_balanced(actual, 4)
    assert actual == compute_batches(order[::-1], "descending")


def test_size_forecast_beats_median_baseline_on_held_out_tables(spark, large_folder):
    rows = integrity.forecast_published_size(spark, large_folder).collect()
    baseline = median(row.actual_bytes for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    error = mean(
        abs(math.log(row.predicted_bytes / row.actual_bytes)) for row in test_rows
    )
    assert error <= 0.7 * mean(
        abs(math.log(baseline / row.actual_bytes)) for row in test_rows
    )


def test_size_forecasts_are_positive_finite_and_deterministic(spark, folder):
    first, second = (
        integrity.forecast_published_size(spark, folder).collect() for _ in range(2)
    )
    assert to_multiset(first) == to_multiset(second)
    assert all(0 < row.predicted_bytes < math.inf for row in first)
    assert to_multiset(row[:4] for row in first) == to_multiset(
        query_duckdb(folder, KNOWN_SIZES)
    )


def test_infers_type_families_on_held_out_tables(spark, large_folder):
    hits_by_family = defaultdict(list)
    for row in (
        quality.infer_column_types(spark, large_folder)
        .filter("role = 'test'")
        .collect()
    ):
        hits_by_family[row.known_family].append(
            row.predicted_family == row.known_family
        )
    assert (
        mean(mean(hits) for hits in hits_by_family.values() if len(hits) >= 10) >= 0.8
    )


def test_type_inference_covers_uncataloged_columns_and_skips_opaque_types(
    spark, odd_folder
):
    rows = quality.infer_column_types(spark, odd_folder).collect()
    train_families = {row.known_family for row in rows if row.role == "train"}
    assert {row.predicted_family for row in rows} <= train_families
    assert {row.role for row in rows if row.column_name == "Sobra"} == {"predict"}
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        query_duckdb(odd_folder, KNOWN_FAMILIES)
    )


def test_distinguishes_renamed_from_new_columns_by_value(spark, tmp_path):
    rng = random.Random(5)
    source_rows, lake_rows = [], []
    for key in range(60):
        price, cost, phone, fax = (str(rng.randrange(10**6)) for _ in range(4))
        source_fields = {
            "Precio": price,
            "Costo": cost,
            "Fax2": phone,
            "Activo": rng.choice("01"),
        }
        lake_fields = {
            "costo_2": price,
            "precio_2": cost,
            "fax": fax,
            "borrado": rng.choice("01"),
        }
        source_rows.append((key, "s", "T", None, json.dumps(source_fields)))
        lake_row = (
            key,
            "s",
            "t",
            "f",
            None,
            datetime(2024, 1, 1),
            json.dumps(lake_fields),
        )
        lake_rows += [lake_row] * (key % 3)
    folder = write_export(
        tmp_path,
        info_columns=[
            ("s", "T", name, 1, "int", "YES", None, None, None)
            for name in source_fields
        ],
        source_rows=[*source_rows, (1, "s", "T", None, None)],
        lake_rows=lake_rows,
    )
    actual_df = integrity.match_renamed_columns(spark, folder).select(
        "column_name", "published_name"
    )
    expected = {"Precio": "costo_2", "Costo": "precio_2", "Fax2": None, "Activo": None}
    assert dict(actual_df.collect()) == expected
