"""Run one Spark job per table concurrently.

Tables with different schemas need separate writes, and a small table alone underutilizes the
cluster. Only table metadata and summary metrics pass through the driver, never table rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from itertools import chain, islice
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.keys import TABLE_KEY
from lakeferry.runtime.scratch import new_scratch_path

CONCURRENCY_SETTING = "spark.lakeferry.concurrentTables"
DEFAULT_CONCURRENCY = 8
ROWS_HELD_IN_MEMORY = 20_000

Item = TypeVar("Item")
Result = TypeVar("Result")


class TablesFailed(RuntimeError):
    """Some table writes failed; all others succeeded. ``errors`` maps tables to exceptions."""

    def __init__(self, errors: dict[str, Exception]):
        messages = (
            f"{name}: {str(error).strip()[:300]}"
            for name, error in sorted(errors.items())
        )
        super().__init__("\n".join([f"{len(errors)} tables failed", *messages]))
        self.errors = errors


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run ``work`` on each item in a thread pool and yield the results as they complete.

    Items are consumed lazily as workers become available. After a failure, running jobs finish,
    no new jobs are submitted, and the exception is raised.
    """
    max_workers = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    with ThreadPoolExecutor(max_workers) as pool:
        running = set()
        for item in items:
            if len(running) >= max_workers:
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in finished)
            # Wrapped per item, so that each gets its own copy of the caller's job group and tags.
            running.add(pool.submit(inheritable_thread_target(spark)(work), item))
        yield from (future.result() for future in as_completed(running))


def run_with_deferred_errors(
    spark: SparkSession, work: Callable[[Item], Result], tables: Iterable[Item]
) -> Iterator[Result]:
    """Like :func:`run_concurrently`, but continue on failure and raise all errors at the end."""
    errors: dict[str, Exception] = {}

    def try_process_table(table: Item) -> list[Result]:
        try:
            return [work(table)]
        except Exception as error:
            errors[str(table)] = error
            return []

    yield from chain.from_iterable(run_concurrently(spark, try_process_table, tables))
    if errors:
        raise TablesFailed(errors) from next(iter(errors.values()))


def run_to_dataframe(
    spark: SparkSession,
    work: Callable[[Item], Iterable[tuple]],
    items: Iterable[Item],
    schema: str,
) -> DataFrame:
    """Run ``work`` on all items concurrently and combine the resulting rows into one DataFrame."""
    return to_dataframe(
        spark, chain.from_iterable(run_concurrently(spark, work, items)), schema
    )


def measure_tables(
    tables: DataFrame, metrics_fn: Callable[[str, str], Iterable[tuple]], *columns: str
) -> DataFrame:
    """Run ``metrics_fn(schema, table)`` per table and return the table key plus ``columns``."""

    def measure_table(table: tuple[str, str]) -> list[tuple]:
        return [(*table, *metrics) for metrics in metrics_fn(*table)]

    schema = ", ".join([*[f"{name} string" for name in TABLE_KEY], *columns])
    return run_to_dataframe(
        tables.sparkSession,
        measure_table,
        tables.select(*TABLE_KEY).toLocalIterator(),
        schema,
    )


def to_dataframe(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Convert tuples to a DataFrame, spilling large inputs to Parquet in chunks to limit memory."""
    spark_schema = StructType.fromDDL(schema)

    def create_chunk_df(chunk: Iterable[tuple]) -> DataFrame:
        records = [dict(zip(spark_schema.names, row, strict=True)) for row in chunk]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    row_iter = iter(rows)
    chunk = list(islice(row_iter, ROWS_HELD_IN_MEMORY))
    if len(chunk) < ROWS_HELD_IN_MEMORY:
        return create_chunk_df(chunk)
    path = new_scratch_path(spark, "figures")
    while chunk:
        create_chunk_df(chunk).write.mode("append").parquet(path)
        chunk = list(islice(row_iter, ROWS_HELD_IN_MEMORY))
    return spark.read.schema(spark_schema).parquet(path)
