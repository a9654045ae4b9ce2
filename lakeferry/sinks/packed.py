"""Store any number of typed tables in one Parquet dataset, written by a single Spark job.

One job and one directory per table works for hundreds of tables, but doesn't scale to hundreds of
thousands of tiny ones. Instead, each row is packed into one typed array per storage type, and a
column index stored alongside the rows maps array elements to columns. :meth:`PackedStore.read`
unpacks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.values import cast_to_target_type
from lakeferry.keys import TABLE_KEY
from lakeferry.runtime import files
from lakeferry.runtime.slicing import MAX_SLICE_ROWS, repartition_by_group
from lakeferry.sinks.quarantine import REJECTED_COLUMNS, build_rejected_column

# Array column name -> (element type, LIKE pattern for the target types it stores).
ARRAY_TYPES = {
    "integers": ("bigint", "%int"),
    "decimals": ("decimal(38,0)", "decimal%"),
    "floats": ("float", "float"),
    "doubles": ("double", "double"),
    "booleans": ("boolean", "boolean"),
    "dates": ("date", "date"),
    "timestamps": ("timestamp", "timestamp"),
    "strings": ("string", "string"),
    "binaries": ("binary", "binary"),
}

COLUMN_POSITIONS_EXPR = "struct({}) AS places".format(
    ", ".join(
        f"""filter(sequence(0, size(columns) - 1),
                   place -> columns[place].target_type LIKE '{pattern}') AS {name}"""
        for name, (_, pattern) in ARRAY_TYPES.items()
    )
)
"""SQL expression for the positions of the columns stored in each array of a planned table."""

ROWS_PER_BUCKET = 1_000_000
MIN_SHARED_BUCKETS = 8
_REJECTED_BUCKET = -1


class PackedStore:
    """A packed dataset at ``root``, partitioned by bucket (``shelf``) and sorted by table.

    Large tables get a dedicated bucket and small tables share buckets, so reading one table never
    opens the files of a much larger one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._rows_path = files.join(root, "rows")
        self._index_path = files.join(root, "columns")

    @staticmethod
    def lay_out(tables_df: DataFrame) -> DataFrame:
        """Add a bucket (``shelf``) and column positions (``places``) to planned, counted tables."""
        is_small = f"source_count < {ROWS_PER_BUCKET}"
        full_buckets_expr = (
            f"sum(if({is_small}, source_count, 0)) div {ROWS_PER_BUCKET}"
        )
        shared_count_df = tables_df.selectExpr(
            f"greatest({full_buckets_expr}, {MIN_SHARED_BUCKETS})"
        )
        return tables_df.withColumn("shared", shared_count_df.scalar()).selectExpr(
            *TABLE_KEY,
            "columns",
            "checks",
            "source_count",
            f"if({is_small}, pmod(xxhash64(table_no), shared), shared + table_no) AS shelf",
            COLUMN_POSITIONS_EXPR,
        )

    def overwrite(
        self, layouts_df: DataFrame, validated_df: DataFrame, total_rows: int
    ) -> None:
        """Overwrite the store with validated rows that have their table's ``shelf`` and ``places``.

        Rejected rows go to a dedicated bucket in the same pass, with their payload and reason.
        A shared bucket that is too large for one task is split using a per-table salt.
        """
        bucket_row_count = min(ROWS_PER_BUCKET, total_rows // MIN_SHARED_BUCKETS)
        salt = F.pmod(
            F.xxhash64(*TABLE_KEY), F.lit(bucket_row_count // MAX_SLICE_ROWS + 1)
        )
        packed_df = validated_df.select(
            "shelf", "source_count", *TABLE_KEY, *pack_values(), build_rejected_column()
        )
        salted_df = packed_df.withColumn("section", F.xxhash64("shelf", salt))
        sorted_df = (
            repartition_by_group(salted_df, "section", "source_count", total_rows)
            .drop("section")
            .withColumn("shelf", F.expr(f"nvl2(rejected, {_REJECTED_BUCKET}, shelf)"))
            .sortWithinPartitions("shelf", *TABLE_KEY)
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("shelf").parquet(self._rows_path)
        _build_column_index(layouts_df).write.mode("overwrite").parquet(
            self._index_path
        )

    def read(self, schema: str, table: str) -> DataFrame:
        """Read one table with its target column names and types."""
        table_filter = (F.col("table_schema") == schema) & (
            F.col("table_name") == table
        )
        columns = (
            self.spark.read.parquet(self._index_path).filter(table_filter).collect()
        )
        if not columns:
            raise LookupError(f"the store has no table {schema}.{table}")
        packed_df = self._rows().filter(
            table_filter & (F.col("shelf") == columns[0].shelf)
        )
        return packed_df.select(
            *map(_unpack_column, sorted(columns, key=lambda column: column.place))
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined rows."""
        return (
            self._rows().filter(F.col("shelf") == _REJECTED_BUCKET).select("rejected.*")
        )

    def figures(self) -> DataFrame:
        """Return ``written_count``, non-null ``value_count`` and ``rejected_count`` per table."""
        non_null_count_expr = " + ".join(
            f"array_size(array_compact({name}))" for name in ARRAY_TYPES
        )
        return (
            self._rows()
            .groupBy(*TABLE_KEY)
            .agg(
                F.expr(f"count_if(shelf <> {_REJECTED_BUCKET}) AS written_count"),
                F.expr(f"coalesce(sum({non_null_count_expr}), 0) AS value_count"),
                F.expr(f"count_if(shelf = {_REJECTED_BUCKET}) AS rejected_count"),
            )
        )

    def _rows(self) -> DataFrame:
        arrays_ddl = ", ".join(
            f"{name} array<{dtype}>" for name, (dtype, _) in ARRAY_TYPES.items()
        )
        rejected_ddl = ", ".join(
            f"{name}: {dtype}" for name, dtype in REJECTED_COLUMNS.items()
        )
        return self.spark.read.schema(
            f"""table_schema string, table_name string, {arrays_ddl}, rejected struct<{rejected_ddl}>,
                shelf bigint"""
        ).parquet(self._rows_path)


def pack_values() -> list[Column]:
    """Pack validated rows into typed arrays using ``places``. Rejected rows get null arrays."""

    def build_array(name: str) -> Column:
        values = F.transform(
            f"places.{name}", lambda position: _pack_element(name, position)
        )
        return F.when(F.isnull("reason"), values).alias(name)

    return list(map(build_array, ARRAY_TYPES))


def _pack_element(array_name: str, position: Column) -> Column:
    """Cast the string at ``position`` to the array's element type. Decimals are stored unscaled."""
    text = F.col("texts")[position]
    if array_name == "decimals":
        integer_part = F.substring_index(text, ".", 1)
        fraction = F.substr(text, F.octet_length(integer_part) + 2)
        text = F.concat(
            integer_part, F.rpad(fraction, F.col("checks")[position]["scale"], "0")
        )
    return cast_to_target_type(text, ARRAY_TYPES[array_name][0])


def _unpack_column(column: Row) -> Column:
    value = F.col(column.array)[column.element]
    if column.array == "decimals":
        value = F.concat(value, F.lit(f"E-{column.scale}"))
    return value.cast(column.target_type).alias(column.target_name)


def _build_column_index(layouts_df: DataFrame) -> DataFrame:
    map_entries = ", ".join(f"'{name}', places.{name}" for name in ARRAY_TYPES)
    return (
        layouts_df.selectExpr("*", f"explode(map({map_entries})) AS (array, held)")
        .selectExpr("*", "posexplode(held) AS (element, place)")
        .selectExpr("*", "columns[place] AS spec", "checks[place].scale AS scale")
        .select(*TABLE_KEY, "spec.*", "scale", "place", "shelf", "array", "element")
    )
