"""Count rows per table on both sides of a migration, and compare the counts.

Rows are aggregated before any join, so only one row per table and task is shuffled, and no
payload is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import with_folder_columns
from lakeferry.keys import FOLDER_KEY, TABLE_KEY


def with_source_count(tables: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Add ``source_count``: each table's exported row count, or 0."""
    row_counts = source_rows.groupBy(*TABLE_KEY).agg(F.expr("count(*) AS source_count"))
    return tables.join(row_counts, TABLE_KEY, "left").fillna(0, "source_count")


def with_lake_count(tables: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Add ``destination_count``: the row count of each table's lake folder, or 0."""
    row_counts = lake_rows.groupBy(*FOLDER_KEY).agg(
        F.expr("count(*) AS destination_count")
    )
    joined = with_folder_columns(tables).join(row_counts, FOLDER_KEY, "left")
    return joined.drop(*FOLDER_KEY).fillna(0, "destination_count")


def compare_counts(table_counts: DataFrame) -> DataFrame:
    """Return each table's counts, their absolute difference ``missing_count``, and a ``status``."""
    return table_counts.selectExpr(
        *TABLE_KEY,
        "source_count",
        "destination_count",
        "abs(source_count - coalesce(destination_count, 0)) AS missing_count",
        """CASE WHEN destination_count IS NULL THEN 'absent'
                WHEN destination_count = source_count THEN 'match'
                WHEN destination_count < source_count THEN 'short'
                ELSE 'surplus' END AS status""",
    )


def totals(comparison: DataFrame) -> DataFrame:
    """Aggregate the count comparison per schema, plus a grand total row with a null schema."""
    metric_exprs = {
        "table_count": "1",
        "absent_tables": "int(status = 'absent')",
        "mismatched_tables": "int(status IN ('short', 'surplus'))",
        "source_total": "source_count",
        "destination_total": "coalesce(destination_count, 0)",
        "missing_total": "missing_count",
    }
    exploded = comparison.selectExpr(
        "explode(array(table_schema, NULL)) AS table_schema",
        *[f"{expr} AS {name}" for name, expr in metric_exprs.items()],
    )
    # Unlike a rollup, this produces a grand total row even when there are no tables.
    zero_row = comparison.sparkSession.sql(
        f"SELECT string(NULL){', 0' * len(metric_exprs)}"
    )
    sums = [F.expr(f"sum({name}) AS {name}") for name in metric_exprs]
    return exploded.union(zero_row).groupBy("table_schema").agg(*sums)


def find_stale_statistics(statistics: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Return tables with stale row count statistics. A migration would skip a ``false_empty`` one."""
    stale = with_source_count(statistics, source_rows).filter(
        "source_count <> stated_rows"
    )
    return stale.selectExpr(
        *TABLE_KEY,
        "stated_rows",
        "source_count AS actual_rows",
        "source_count - stated_rows AS difference",
        """CASE WHEN stated_rows = 0 THEN 'false_empty'
                WHEN source_count = 0 THEN 'false_filled'
                ELSE 'off' END AS verdict""",
    )
