"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.functions.names import WORK_FOLDER
from lakeferry.sources.export import SCHEMAS


def write_table(path: Path, rows: Iterable[tuple], schema: str, **options) -> None:
    """Write tuples to a single Parquet file."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), path, **options
    )


def write_export(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write an export with the given rows; unspecified tables are written empty."""
    for name in {*SCHEMAS, *tables}:
        write_table(folder / f"{name}.parquet", tables.get(name, []), SCHEMAS[name])
    return str(folder)


def open_with_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in an export."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` against an export in DuckDB and return the rows."""
    return open_with_duckdb(folder).execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame and query have the same columns and rows, including duplicates."""
    connection = open_with_duckdb(folder)
    connection.register("found", actual_df.toArrow())
    connection.execute(f"CREATE TABLE stated_result AS {sql}")
    expected_columns = [
        row[0] for row in connection.execute("DESCRIBE stated_result").fetchall()
    ]
    assert actual_df.columns == expected_columns
    extra = connection.execute("FROM found EXCEPT ALL FROM stated_result").fetchall()
    missing = connection.execute("FROM stated_result EXCEPT ALL FROM found").fetchall()
    assert (
        not extra + missing
    ), f"surplus {extra[:3]!s:.900}, lacking {missing[:3]!s:.900}"


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as an unordered multiset. Rows are keyed by ``repr``, so NaN equals NaN."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(repr(tuple(row)) for row in collected)


def collect_as_dict(rows: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict mapping ``key_col`` to ``value_col``."""
    return dict(rows.select(key_col, value_col).collect())


def data_files(folder: Path | str) -> set[Path]:
    """Return data files outside a mount's work folder. Unique names make rewrites detectable."""
    return {
        path for path in Path(folder).rglob("part-*") if WORK_FOLDER not in path.parts
    }


def with_read_counter(rows: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return an equivalent DataFrame that increments ``read_counter`` each time a row is read."""
    counting_rdd = rows.rdd.map(lambda row: read_counter.add(1) or row)
    return rows.sparkSession.createDataFrame(counting_rdd, rows.schema)


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that reads fail, restoring them on exit."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
