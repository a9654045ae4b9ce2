"""Validate exported rows of all tables against the catalog in one pass, and cast their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.payloads import decode_payload, let, extract_field_values
from lakeferry.functions.values import VALIDATION_ERRORS, VALIDATION_RESULTS_EXPR
from lakeferry.keys import COLUMN_KEY, TABLE_KEY
from lakeferry.plans.columns import plain, build_table_checks, build_table_spec
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize

_CELL_EXPR = "struct(checks[place].name AS name, texts[place] AS value, fault AS fault)"
_INVALID_CELLS_EXPR = f"""if(array_max(verdicts) IS NULL, array(),
    filter(transform(verdicts, (fault, place) -> {_CELL_EXPR}), one -> one.fault IS NOT NULL))"""


def decode_and_validate(result_expr: str) -> Column:
    """Apply :func:`decode_payload` and validate the values against the row's ``checks``.

    ``result_expr`` may reference ``texts`` (raw values) and ``verdicts`` (validation results).
    """
    values_expr = extract_field_values("checks.name")
    return decode_payload(
        let("texts", values_expr, let("verdicts", VALIDATION_RESULTS_EXPR, result_expr))
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Validate exported rows against their ``checks`` column, which is null for unknown tables.

    Adds ``faults``, a ``(name, value, fault)`` struct per invalid value in column order, and
    ``fault_count``. ``reason`` is null for an accepted row; otherwise it is ``'unknown_table'``,
    ``'broken_payload'`` or the first error, whose ``column_name`` and ``bad_value`` are also added.
    """
    return _with_rejection_reason(
        df.withColumn("faults", decode_and_validate(_INVALID_CELLS_EXPR))
    )


def validate_rows_with_texts(df: DataFrame) -> DataFrame:
    """Like :func:`validate_rows`, but also add ``texts``: all raw values in column order."""
    result = decode_and_validate(
        f"struct({_INVALID_CELLS_EXPR} AS faults, texts AS texts)"
    )
    return _with_rejection_reason(
        df.withColumn("found", result).selectExpr("* EXCEPT (found)", "found.*")
    )


def with_outcome(validated_df: DataFrame) -> DataFrame:
    """Add ``outcome``: ``'accepted'``, or the row's most severe error across all columns."""
    severity_cases = " ".join(
        f"WHEN array_contains(faults.fault, '{error}') THEN '{error}'"
        for error in VALIDATION_ERRORS
    )
    return validated_df.selectExpr(
        "*", f"CASE {severity_cases} ELSE coalesce(reason, 'accepted') END AS outcome"
    )


def contract_violations(
    columns: DataFrame, source_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count target type and not-null violations for each supported column.

    Aggregates only the invalid cells, plus one sentinel per row to count the rows checked.
    """
    checks_lookup = Lookup(build_table_checks(plain(columns, rules)), TABLE_KEY)
    sentinel = (
        "struct(string(NULL) AS name, string(NULL) AS value, string(NULL) AS fault)"
    )
    metrics = materialize(
        validate_rows(checks_lookup.join(source_df))
        .selectExpr(
            *TABLE_KEY,
            f"inline(faults || array({sentinel})) AS (column_name, value, fault)",
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr("count(*) AS marks"),
            F.expr("count_if(fault = 'null_required') AS null_violations"),
            F.expr("count_if(fault = 'malformed') AS malformed_count"),
            F.expr("count_if(fault = 'overflow') AS overflow_count"),
        )
    )
    row_counts = metrics.filter("column_name IS NULL").selectExpr(
        *TABLE_KEY, "marks AS checked_count"
    )
    return (
        checks_lookup.facts.selectExpr(
            *TABLE_KEY, "explode(checks.name) AS column_name"
        )
        .join(row_counts, TABLE_KEY, "left")
        .join(metrics, COLUMN_KEY, "left")
        .selectExpr("* EXCEPT (marks)", "marks IS NULL AS is_clean")
        .fillna(0)
    )


def count_narrowing_losses(columns: DataFrame, source_df: DataFrame) -> DataFrame:
    """Per tinyint and float column, count valid values the standard type map cannot preserve."""
    narrowed_columns = plain(columns.filter("data_type IN ('tinyint', 'float')"))
    validated_cells = decode_and_validate(
        "arrays_zip(checks.name, checks.narrow, texts, verdicts)"
    )
    is_lossy = "if(is_tinyint, size > 127, double(float(size)) <> size)"
    metrics = (
        Lookup(build_table_checks(narrowed_columns), TABLE_KEY)
        .join(source_df)
        .select(*TABLE_KEY, validated_cells.alias("judged"))
        .selectExpr(
            *TABLE_KEY, "inline(judged) AS (column_name, is_tinyint, text, fault)"
        )
        .selectExpr("*", "if(fault <=> 'malformed', NULL, abs(double(text))) AS size")
        .selectExpr("*", f"if({is_lossy}, size, NULL) AS lost")
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr("count(size) AS value_count"),
            F.expr("count(lost) AS lost_count"),
            F.expr("max(lost) AS largest_lost"),
        )
    )
    audit_df = narrowed_columns.select(*COLUMN_KEY, "data_type").join(
        metrics, COLUMN_KEY, "left"
    )
    return audit_df.fillna(0, ["value_count", "lost_count"])


def cast_to_target_schema(
    columns: DataFrame,
    source_df: DataFrame,
    schema: str,
    table: str,
    passthrough_cols: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cast one table's parseable rows to their target types and column names.

    ``passthrough_cols`` come first in the output. Values that cannot be cast become null and are
    counted in ``lost_values``; their rows are kept. Raises an error if column names collide.
    """
    table_filter = (F.col("table_schema") == schema) & (F.col("table_name") == table)
    spec = build_table_spec(columns, schema, table, rules)
    checks = (
        build_table_checks(plain(columns.filter(table_filter), rules))
        .select("checks")
        .scalar()
    )
    validated_df = validate_rows_with_texts(
        source_df.filter(table_filter).withColumn("checks", checks)
    )
    lost_count = F.expr(
        "size(array_remove(faults.fault, 'null_required')) AS lost_values"
    )
    typed_cols = spec.typed_columns(unless_in="faults.name")
    return validated_df.filter("faults IS NOT NULL").select(
        *passthrough_cols, *typed_cols, lost_count
    )


def _with_rejection_reason(validated_df: DataFrame) -> DataFrame:
    return validated_df.selectExpr(
        "*",
        """CASE WHEN checks IS NULL THEN 'unknown_table'
                WHEN faults IS NULL THEN 'broken_payload'
                ELSE get(faults, 0).fault END AS reason""",
        "get(faults, 0).name AS column_name",
        "get(faults, 0).value AS bad_value",
        "coalesce(array_size(faults), 0) AS fault_count",
    )
