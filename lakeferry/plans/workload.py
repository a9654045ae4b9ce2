"""Split the copy workload into per-table key ranges and balanced batches of tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted_col
from lakeferry.keys import ROW_KEY, TABLE_KEY
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.ordering import with_running_totals
from lakeferry.runtime.scratch import materialize_observed
from lakeferry.sources.catalog import Catalog

HEAVY_TABLES_PER_BATCH = 8


def compute_equal_width_ranges(
    source_rows: DataFrame, ranges: int, least_rows: int
) -> DataFrame:
    """Split each table's keys into equal-width ranges and count the rows in each.

    A table with fewer than ``least_rows`` rows gets one range. Keys may span all 64 bits; slower
    decimal arithmetic is used only for rows where bigint arithmetic would overflow.
    """
    num_ranges_expr = f"if(count(*) >= {least_rows}, {ranges}, 1)"
    span_expr = "CAST(max(row_key) AS decimal(20)) - min(row_key)"
    key_bounds = source_rows.groupBy(*TABLE_KEY).agg(
        F.expr("min(row_key) AS lowest"),
        F.expr("max(row_key) AS highest"),
        F.expr(
            f"CAST(({span_expr} - ({span_expr}) % {num_ranges_expr}) / {num_ranges_expr} + 1 AS decimal(20)) AS width"
        ),
    )
    key_bounds = key_bounds.selectExpr("*", "try_cast(width AS bigint) AS plain_width")
    range_no_expr = """int(coalesce(try_subtract(row_key, lowest) div plain_width,
                               (CAST(row_key AS decimal(20)) - lowest) div width)) AS range_no"""
    bounds_lookup = Lookup(key_bounds, TABLE_KEY)
    range_counts = (
        bounds_lookup.join(source_rows.select(*ROW_KEY))
        .groupBy(*TABLE_KEY, F.expr(range_no_expr))
        .agg(F.expr("count(*) AS row_count"))
    )
    return range_counts.join(bounds_lookup.facts, TABLE_KEY).selectExpr(
        *TABLE_KEY,
        "range_no",
        "bigint(lowest + range_no * width) AS lower_bound",
        "bigint(least(lowest + (range_no + 1) * width - 1, highest)) AS upper_bound",
        "row_count",
    )


def estimate_split_points(
    df: DataFrame, columns: Sequence[str], ranges: int, accuracy: int = 2_000
) -> DataFrame:
    """Estimate equal-frequency split points for each integer column, using one-pass quantiles.

    Each split point is a value in the column, with relative rank error at most 1 / ``accuracy``.
    """
    quantiles = [split_no / ranges for split_no in range(1, ranges)]
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted_col(name)).alias("value_count"),
            F.percentile_approx(
                quoted_col(name).cast("bigint"), quantiles, accuracy
            ).alias("cuts"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*column_stats).alias("sketched"))
        .selectExpr("inline(sketched)")
        .selectExpr(
            "column_name", "value_count", "posexplode(cuts) AS (place, split_value)"
        )
        .selectExpr(
            "column_name", "place + 1 AS split_no", "value_count", "split_value"
        )
    )


def assign_balanced_batches(
    catalog: Catalog, batches: int, table_overhead: int = 100
) -> DataFrame:
    """Assign each table a ``batch_no`` so that batches have roughly equal total ``weight``.

    A table's weight is its catalog row count plus ``table_overhead``. The largest few are greedily
    assigned to the least-loaded batch. The rest are sorted by descending weight and split by
    cumulative weight to even out the loads. A batch gets no more tables once it reaches the mean.
    """
    sort_order = [F.desc("weight"), *TABLE_KEY]
    weighted_tables, metrics = materialize_observed(
        catalog.with_stated_rows(catalog.tables).selectExpr(
            *TABLE_KEY, f"{table_overhead} + coalesce(stated_rows, 0) AS weight"
        ),
        total=F.sum("weight"),
    )
    largest_tables = weighted_tables.orderBy(*sort_order).take(
        HEAVY_TABLES_PER_BATCH * batches
    )
    loads, greedy_assignments = [0] * batches, []
    for table in largest_tables:
        greedy_assignments.append(loads.index(min(loads)))
        loads[greedy_assignments[-1]] += table.weight
    boundaries = accumulate(
        _compute_batch_capacities(loads, metrics["total"] or 0), initial=sum(loads)
    )
    ranked = with_running_totals(
        weighted_tables, sort_order, place=F.lit(1), reach=F.col("weight")
    )
    return ranked.selectExpr(
        *TABLE_KEY,
        "weight",
        f"""coalesce(
                get(array({", ".join(map(str, greedy_assignments))}), try_cast(place - 1 AS int)),
                size(filter(array({", ".join(map(str, boundaries))}), cut -> cut <= reach - weight)) - 1
            ) AS batch_no""",
    )


def _compute_batch_capacities(loads: list[int], total_weight: int) -> list[int]:
    """Return each batch's remaining capacity, balancing underloaded ones to fit the total."""
    eligible_loads = sorted(loads)
    while eligible_loads[-1] * len(eligible_loads) > total_weight:
        total_weight -= eligible_loads.pop()
    target_load = -(-total_weight // len(eligible_loads))
    return [max(target_load - load, 0) for load in loads]
