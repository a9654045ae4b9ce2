"""Global ranks and running totals that avoid shuffling a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.runtime.scratch import materialize_observed


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add an inclusive running total for each integer measure. ``order_by`` must be unique.

    The rows are range-partitioned and materialized to fix the partition boundaries. Each partition
    is then summed independently and offset by the total of the preceding partitions. Only one total
    per shuffle partition is collected to the driver. Use ``lit(1)`` as a measure for row numbers.
    """
    partitioned_df, metrics = materialize_observed(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        last_range=F.max("_range"),
    )
    offsets = _compute_range_offsets(
        partitioned_df, metrics["last_range"] or 0, measures
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offsets[name] + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    return partitioned_df.withColumns(totals).drop("_range")


def _compute_range_offsets(
    partitioned_df: DataFrame, last_range: int, measures: dict[str, Column]
) -> dict[str, Column]:
    sums = {name: [0] * last_range for name in measures}
    if last_range:
        preceding_ranges = partitioned_df.filter(F.col("_range") < last_range).groupBy(
            "_range"
        )
        for row in preceding_ranges.agg(
            *[F.sum(measures[name]).alias(name) for name in sums]
        ).collect():
            for name in sums:
                sums[name][row["_range"]] = row[name]
    offsets = {}
    for name, values in sums.items():
        literals = ", ".join(f"{offset}L" for offset in accumulate(values, initial=0))
        offsets[name] = F.expr(f"array({literals})[_range]")
    return offsets
