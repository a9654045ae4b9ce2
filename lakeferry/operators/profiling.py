"""Profile the data in source columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.payloads import with_payload_values
from lakeferry.keys import COLUMN_KEY, TABLE_KEY
from lakeferry.operators.unpivot import unpivot_payload_values
from lakeferry.plans.columns import describe_columns
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.runtime.joins import Lookup

MAX_SHUFFLED_VALUE_LENGTH = 64


def profile_columns(columns: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Compute exact row, null, empty string and distinct counts, and maximum length, per column."""
    payload_keys = columns.selectExpr(*TABLE_KEY, "column_name AS key")
    indexed_columns, values = unpivot_payload_values(
        payload_keys, TABLE_KEY, source_rows
    )
    # Long values are identified by their length and the SHA-256 of the full value.
    distinct_key = f"if(octet_length(value) > {MAX_SHUFFLED_VALUE_LENGTH}, sha2(value, 256), value)"
    column_stats = (
        values.selectExpr(
            "column_no", "length(value) AS length", f"{distinct_key} AS identity"
        )
        .groupBy("column_no", "length", "identity")
        .agg(F.expr("count(*) AS times"))
        .groupBy("column_no")
        .agg(
            F.expr("sum(times) AS row_count"),
            F.expr("sum(if(length IS NULL, 0, times)) AS value_count"),
            F.expr("sum(if(length = 0, times, 0)) AS empty_count"),
            F.expr("count(identity) AS distinct_count"),
            F.expr("max(length) AS max_length"),
        )
    )
    return (
        indexed_columns.withColumnRenamed("key", "column_name")
        .join(column_stats, "column_no", "left")
        .fillna(0, ["row_count", "value_count", "empty_count", "distinct_count"])
        .selectExpr(
            *COLUMN_KEY,
            "row_count",
            "row_count - value_count AS null_count",
            "empty_count",
            "distinct_count",
            "max_length",
            "row_count > 0 AND row_count = distinct_count AS is_candidate_key",
        )
    )


def measure_unsupported_type_impact(
    columns: DataFrame, source_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each type the rules can't map, count the columns, values and bytes that aren't migrated."""
    unsupported = describe_columns(columns, rules).filter("target_type IS NULL")
    names_lookup = Lookup(
        unsupported.groupBy(*TABLE_KEY).agg(
            F.expr("collect_list(column_name) AS names")
        ),
        TABLE_KEY,
    )
    usage = (
        with_payload_values(names_lookup.join(source_rows))
        .selectExpr(
            *TABLE_KEY, "inline(arrays_zip(names, texts)) AS (column_name, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy(*COLUMN_KEY)
        .agg(F.expr("count(*) AS filled"), F.expr("sum(octet_length(value)) AS bytes"))
    )
    return (
        unsupported.join(usage, COLUMN_KEY, "left")
        .groupBy("data_type")
        .agg(
            F.expr("count(*) AS column_count"),
            F.expr("count(DISTINCT table_schema, table_name) AS table_count"),
            F.expr("count_if(is_required) AS required_columns"),
            F.expr("coalesce(sum(filled), 0) AS value_count"),
            F.expr("coalesce(sum(bytes), 0) AS value_bytes"),
            F.expr("count_if(filled IS NULL) AS unused_columns"),
        )
    )
