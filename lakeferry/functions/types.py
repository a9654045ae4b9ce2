"""Mappings from source types to Spark types.

A type is *plain* if the type map supports it, and *opaque* otherwise. In addition to its own
entries, every map supports ``numeric`` and ``decimal`` within Spark's precision and scale limits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TypeMap = Mapping[str, str]

# Default type mappings. Two are narrowing conversions: the source's tinyint is unsigned
# and its float is 64-bit.
STANDARD_TYPES: TypeMap = {
    "char": "string",
    "varchar": "string",
    "nvarchar": "string",
    "bit": "boolean",
    "tinyint": "tinyint",
    "smallint": "smallint",
    "int": "int",
    "bigint": "bigint",
    "float": "float",
    "date": "date",
    "datetime": "timestamp",
    "varbinary": "binary",
}

# The standard map with tinyint and float widened, plus additional source types.
LOSSLESS_TYPES: TypeMap = {
    **STANDARD_TYPES,
    "tinyint": "smallint",
    "float": "double",
    "nchar": "string",
    "text": "string",
    "ntext": "string",
    "xml": "string",
    "uniqueidentifier": "string",
    "datetime2": "timestamp",
    "smalldatetime": "timestamp",
    "real": "float",
    "money": "decimal(19,4)",
    "smallmoney": "decimal(10,4)",
    "image": "binary",
    "binary": "binary",
}

# Identity mapping of scalar types, for sources that already use Spark types.
SPARK_TYPES: TypeMap = {
    name: name
    for name in ("string", "boolean", "binary", "date", "timestamp", "timestamp_ntz")
    + ("tinyint", "smallint", "int", "bigint", "float", "double")
}

# Source types grouped by the text format of their exported values.
TYPE_FAMILIES = {
    "text": (
        "char",
        "varchar",
        "nvarchar",
        "nchar",
        "text",
        "ntext",
        "xml",
        "uniqueidentifier",
    ),
    "bit": ("bit",),
    "integer": ("tinyint", "smallint", "int", "bigint"),
    "decimal": ("numeric", "decimal", "money", "smallmoney"),
    "float": ("float", "real"),
    "date": ("date",),
    "datetime": ("datetime", "datetime2", "smalldatetime"),
    "varbinary": ("varbinary", "binary", "image"),
}


def target_type(type_map: TypeMap = STANDARD_TYPES) -> Column:
    """Return the Spark type name for each catalog column, or null if its type is unsupported."""
    decimal_type = F.expr("""CASE WHEN data_type IN ('numeric', 'decimal')
                 AND numeric_precision BETWEEN 1 AND 38
                 AND numeric_scale BETWEEN 0 AND numeric_precision
           THEN concat('decimal(', numeric_precision, ',', numeric_scale, ')') END""")
    return F.coalesce(_map_data_type(type_map), decimal_type)


def family() -> Column:
    """Return the type family of each catalog column, or null if its type has none."""
    return _map_data_type(
        {name: group for group, names in TYPE_FAMILIES.items() for name in names}
    )


def definition() -> Column:
    """Build the DDL type and nullability constraint from a column's metadata.

    Spark accepts ``numeric`` as an alias for ``decimal``, so the source's type name is preserved.
    """
    type_expr = "if(data_type = 'numeric', replace(target_type, 'decimal', 'numeric'), target_type)"
    return F.expr(f"concat({type_expr}, if(is_required, ' not null', ''))")


def _map_data_type(mapping: Mapping[str, str]) -> Column:
    cases = " ".join(
        f"WHEN '{source}' THEN '{result}'" for source, result in mapping.items()
    )
    return F.expr(f"CASE data_type {cases} END")
