"""File formats and the options they need for lossless round trips."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lakeferry.functions.names import quote

logger = logging.getLogger(__name__)

# Timestamps in partition paths and text files would otherwise use the session time zone.
_UTC_OPTIONS = {"timeZone": "UTC"}

# Text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    **_UTC_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Nulls are written as empty fields and empty strings as quoted ones. Spark's reader distinguishes
# them only if nullValue is non-empty, so use a sentinel containing Unicode noncharacters.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\ufdd0null\ufdd0",
}

_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static", "overwriteSchema": "true"}

# Delta allows these characters in column names only when column mapping is enabled.
_DELTA_INVALID_COLUMN_CHARS = set(" ,;{}()\n\t=")


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source, its options, and the column types that it can't round-trip.

    ``skips_days`` marks formats whose calendar omits 5 to 14 October 1582.
    """

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    refused_types: tuple[str, ...] = ()
    skips_days: bool = False

    def check(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if ``df`` has column types that this format can't round-trip."""
        unsupported_cols = [
            name for name, spark_type in df.dtypes if spark_type in self.refused_types
        ]
        if unsupported_cols:
            raise ValueError(
                f"{self.name} files can't hold the columns {unsupported_cols}"
            )

    def table_properties(self, columns: Sequence[str]) -> dict[str, str]:
        """Return the table properties required to support these column names."""
        needs_mapping = (
            self.name == "delta" and set("".join(columns)) & _DELTA_INVALID_COLUMN_CHARS
        )
        return {"delta.columnMapping.mode": "name"} if needs_mapping else {}

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Return a writer that overwrites an entire table with ``df``."""
        self.check(df)
        options = {
            **self.options,
            **self.table_properties(df.columns),
            **_OVERWRITE_OPTIONS,
        }
        # A row with a single empty field would be a blank line, which readers skip.
        if self.name == "csv" and len(df.columns) - len(partition_by) > 1:
            options["nullValue"] = ""
        writer = df.write.format(self.name).mode("overwrite").options(**options)
        return writer.partitionBy(*partition_by) if partition_by else writer

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table. Pass ``schema`` to restore column order and keep ``'007'`` as a string."""
        reader = spark.read.format(self.name).options(**self.options)
        if schema is None:
            return reader.load(path)
        df = (reader if self.name == "delta" else reader.schema(schema)).load(path)
        return df.select(*map(quote, schema.names))


FORMATS = {
    "delta": FileFormat("delta"),
    "parquet": FileFormat("parquet", _UTC_OPTIONS),
    "orc": FileFormat("orc", _UTC_OPTIONS, skips_days=True),
    "json": FileFormat("json", _TIMESTAMP_OPTIONS),
    "csv": FileFormat("csv", _CSV_OPTIONS, refused_types=("binary",)),
}
DEFAULT_FORMAT = "delta"


def resolve_format(spark: SparkSession, name: str = DEFAULT_FORMAT) -> FileFormat:
    """Look up a format by name. Delta falls back to Parquet if Delta Lake isn't configured."""
    if name not in FORMATS:
        raise ValueError(f"unknown file format {name!r}; use one of {list(FORMATS)}")
    if name == "delta" and not _has_delta(spark):
        logger.info("Delta Lake isn't set up in this session; using Parquet")
        return FORMATS["parquet"]
    return FORMATS[name]


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` for a partitioned write to avoid small files and split skewed partitions."""
    if not partition_by:
        return df
    return df.hint("rebalance", *map(quote, partition_by))


def _has_delta(spark: SparkSession) -> bool:
    return (
        "DeltaSparkSessionExtension"
        in (spark.conf.get("spark.sql.extensions", None) or "")
        or spark.conf.get("spark.sql.sources.default") == "delta"
    )
