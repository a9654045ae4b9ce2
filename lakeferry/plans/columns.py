"""Map catalog columns to target names and types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions import types
from lakeferry.functions.names import target_name
from lakeferry.functions.values import COLUMN_CHECK_EXPR
from lakeferry.keys import COLUMN_KEY, TABLE_KEY
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.plans.specs import (
    SPEC_FIELDS,
    ColumnSpec,
    TableSpec,
    check_name_collisions,
)

COLUMN_ORDER = ["ordinal_position", "column_name"]


def describe_columns(columns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each column's target name and type, its ``family`` and ``is_required``.

    ``target_type`` is null for unsupported types. Only decimals have a target precision and scale.
    """
    mapped_columns = columns.select(
        "*",
        target_name("column_name", rules.replacements).alias("target_name"),
        types.target_type(rules.type_map).alias("target_type"),
        types.family().alias("family"),
    )
    split_template = "split_part(btrim(target_type, 'decimal()'), ',', {})"
    decimal_arg_template = f"if(family = 'decimal', int({split_template}), NULL)"
    return mapped_columns.selectExpr(
        "*",
        f"{decimal_arg_template.format(1)} AS target_precision",
        f"{decimal_arg_template.format(2)} AS target_scale",
        "is_nullable = 'NO' AS is_required",
    )


def plain(columns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply :func:`describe_columns` and keep the supported columns (those with a target type)."""
    return describe_columns(columns, rules).filter("target_type IS NOT NULL")


def collect_supported_columns(item_expr: str, alias: str) -> Column:
    """Build an aggregate that collects ``item_expr`` for a table's supported columns, in order.

    Expects :func:`describe_columns` output. The source database's column limit bounds the array.
    """
    entry_expr = f"if(target_type IS NULL, NULL, struct({', '.join(COLUMN_ORDER)}, {item_expr} AS item))"
    return F.expr(f"sort_array(collect_list({entry_expr})).item AS {alias}")


def build_table_checks(column_metadata: DataFrame) -> DataFrame:
    """Group :func:`describe_columns` output by table, with ``checks`` for its supported columns."""
    return column_metadata.groupBy(*TABLE_KEY).agg(
        collect_supported_columns(COLUMN_CHECK_EXPR, "checks")
    )


def build_table_spec(
    columns: DataFrame, schema: str, table: str, rules: Rules = DEFAULT_RULES
) -> TableSpec:
    """Build a spec of one table's supported columns. Raises an error naming any that collide."""
    table_columns = columns.filter(
        (F.col("table_schema") == schema) & (F.col("table_name") == table)
    )
    spec_rows = sorted(plain(table_columns, rules).select(*SPEC_FIELDS).collect())
    if not spec_rows:
        raise ValueError(f"the catalog has no usable column for {schema}.{table}")
    return TableSpec(
        schema, table, tuple(ColumnSpec(**row.asDict()) for row in spec_rows)
    )


def rename_columns(
    df: DataFrame, replacements: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename a typed table's columns to target names. Raises an error naming any that collide."""
    names_expr = F.transform(
        F.lit(df.columns), lambda name: target_name(name, replacements)
    )
    target_names = df.sparkSession.range(1).select(names_expr).first()[0]
    check_name_collisions("the table", zip(df.columns, target_names, strict=True))
    return df.toDF(*target_names)


def compare_name_rules(
    columns: DataFrame, replacements: Mapping[str, str]
) -> DataFrame:
    """Return each distinct column name with its default ``target_name`` and its ``custom_name``."""
    name_counts = columns.groupBy("column_name").agg(F.expr("count(*) AS column_count"))
    return name_counts.withColumns(
        {
            "target_name": target_name("column_name"),
            "custom_name": target_name("column_name", replacements),
        }
    )


def find_name_collisions(columns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find columns that share a target name within a table. Target names are case-insensitive."""
    name_window = Window.partitionBy(*TABLE_KEY, "shared_name")
    return (
        columns.withColumn(
            "shared_name", F.lower(target_name("column_name", rules.replacements))
        )
        .select(
            *COLUMN_KEY,
            "shared_name",
            F.count("*").over(name_window).alias("group_size"),
            F.min(F.struct(*COLUMN_ORDER))
            .over(name_window)["column_name"]
            .alias("first_column"),
        )
        .filter("group_size > 1")
    )


def map_lossless_types(columns: DataFrame) -> DataFrame:
    """Map each column to its lossless type and compare the result with the standard type map."""
    column_metadata = describe_columns(columns, Rules(type_map=types.LOSSLESS_TYPES))
    return column_metadata.withColumn("standard_type", types.target_type()).selectExpr(
        *COLUMN_KEY,
        "data_type",
        "target_type",
        """CASE WHEN target_type IS NULL THEN 'unsupported'
                WHEN standard_type IS NULL THEN 'added'
                WHEN standard_type = target_type THEN 'standard'
                ELSE 'widened' END AS status""",
        "is_required",
    )
