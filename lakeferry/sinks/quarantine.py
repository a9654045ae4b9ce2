"""Quarantine rows that can't be loaded, with their full payload and rejection reason."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.runtime import files
from lakeferry.runtime.fanout import to_dataframe

REJECTED_COLUMNS = {
    "table_schema": "string",
    "table_name": "string",
    "row_key": "bigint",
    "modified_at": "timestamp_ntz",
    "payload": "string",
    "reason": "string",
    "column_name": "string",
    "bad_value": "string",
    "fault_count": "int",
}


def build_rejected_column() -> Column:
    """Build the ``rejected`` struct of :data:`REJECTED_COLUMNS`, which is null for valid rows."""
    return F.expr(
        f"nvl2(reason, struct({', '.join(REJECTED_COLUMNS)}), NULL) AS rejected"
    )


class Quarantine:
    """Storage for one run's rejected rows, in a new directory under ``root``.

    Each run has its own directory, so reruns never duplicate or overwrite quarantined rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = files.join(root, files.generate_timestamped_name())

    def add(self, rejected_df: DataFrame) -> None:
        """Append rows that have the :data:`REJECTED_COLUMNS`. This method is thread-safe."""
        casts = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in REJECTED_COLUMNS.items()
        ]
        rejected_df.selectExpr(*casts).write.parquet(
            files.join(self.path, uuid.uuid4().hex)
        )

    def read(self) -> DataFrame:
        """Return all rows quarantined so far in this run."""
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in REJECTED_COLUMNS.items()
        )
        if not files.exists(self.spark, self.path):
            return to_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
