"""Validate exported string values against column metadata and cast them to their target types.

A *check* is the small struct that :data:`COLUMN_CHECK_EXPR` builds from a column's metadata. Since
checks are data, one expression can validate any number of tables. The expressions are Spark SQL
strings, so they work both in projections and in higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats of exported values.
INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
FLOAT_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATETIME_PATTERN = rf"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}\.[0-9]{{3}}"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}(?:\.[0-9]{{1,7}})?"
HEX_PATTERN = r"(?:[0-9a-fA-F]{2})*+"

VALIDATION_ERRORS = ("null_required", "malformed", "overflow")
"""Possible validation errors for a value, most severe first."""

_VALUE = "texts[place]"
_CHECK = "checks[place]"


def matches_pattern(value_expr: str, pattern: str) -> str:
    """Build a SQL predicate that tests whether the entire value matches ``pattern``."""
    return rf"{value_expr} RLIKE r'\A{pattern}\z'"


def cast_to_target_type(text: Column, target_type: str) -> Column:
    """Cast a validated string to ``target_type``. Timestamps are UTC in any session time zone."""
    if target_type == "binary":
        return F.unhex(text)
    return (F.concat(text, F.lit("Z")) if target_type == "timestamp" else text).cast(
        target_type
    )


def _parses_as(pattern: str, spark_type: str, condition: str = "IS NOT NULL") -> str:
    """Build a SQL predicate that validates a value with a regex and a cast.

    Casts tolerate spaces, signs and partial dates, so they only check ranges and calendar validity.
    """
    return f"{matches_pattern(_VALUE, pattern)} AND (try_cast({_VALUE} AS {spark_type}) {condition}) <=> true"


def _fits_decimal() -> str:
    integer_part = f"substring_index({_VALUE}, '.', 1)"
    # Trimming is slow, so only strip the sign and leading zeros if the value is too long with them.
    return f"""{matches_pattern(_VALUE, DECIMAL_PATTERN)}
        AND octet_length({_VALUE}) - octet_length({integer_part}) - 1 <= {_CHECK}.scale
        AND (octet_length({_VALUE}) <= {_CHECK}.whole_digits
             OR octet_length(trim(LEADING '-0' FROM {integer_part})) <= {_CHECK}.whole_digits)"""


# Maps each column type condition to the predicate its values must satisfy, most common first.
_TYPE_CHECKS = {
    "data_type = 'bigint'": _parses_as(INTEGER_PATTERN, "bigint"),
    "family = 'text'": "true",
    "family = 'decimal'": _fits_decimal(),
    "data_type = 'smallint'": _parses_as(INTEGER_PATTERN, "smallint"),
    "data_type = 'int'": _parses_as(INTEGER_PATTERN, "int"),
    "data_type = 'tinyint'": _parses_as(INTEGER_PATTERN, "int", "BETWEEN 0 AND 255"),
    "family = 'bit'": f"{_VALUE} IN ('0', '1')",
    "family = 'date'": _parses_as(DATE_PATTERN, "date"),
    "data_type = 'datetime'": _parses_as(DATETIME_PATTERN, "date"),
    "family = 'float'": _parses_as(
        FLOAT_PATTERN, "double", "NOT IN (double('inf'), double('-inf'))"
    ),
    "family = 'varbinary'": matches_pattern(_VALUE, HEX_PATTERN),
    "family = 'datetime'": _parses_as(TIMESTAMP_PATTERN, "date"),
}

# Detects well-formed values that don't fit a narrower target type. Keyed like _TYPE_CHECKS.
_OVERFLOW_CHECKS = {
    "data_type = 'tinyint'": f"int({_VALUE}) > 127",
    "family = 'float'": f"""abs(float({_VALUE})) = float('inf')
        OR (float({_VALUE}) = 0 AND double({_VALUE}) <> 0)""",
    "family = 'datetime'": f"substring({_VALUE}, 27) > '0'",
}
_IS_NARROW_TYPE = (
    "target_type = 'tinyint' OR data_type IN ('real', 'datetime2', 'smalldatetime')"
)

_OVERFLOW_CASES = " ".join(
    f"WHEN {list(_TYPE_CHECKS).index(condition)} THEN {expr}"
    for condition, expr in _OVERFLOW_CHECKS.items()
)
_CHECK_INDEX_CASES = " ".join(
    f"WHEN {condition} THEN {index}" for index, condition in enumerate(_TYPE_CHECKS)
)
_TYPE_CHECK_CASES = " ".join(
    f"WHEN {index} THEN {expr}" for index, expr in enumerate(_TYPE_CHECKS.values())
)

COLUMN_CHECK_EXPR = f"""struct(
    column_name AS name, CASE {_CHECK_INDEX_CASES} END AS test, is_required AS required,
    {_IS_NARROW_TYPE} AS narrow, target_precision - target_scale AS whole_digits,
    target_scale AS scale)"""
"""The validation rules for a column of a supported type, built from its metadata."""

VALIDATION_RESULTS_EXPR = f"""transform(checks.test, (test, place) -> CASE
    WHEN {_VALUE} IS NULL THEN if({_CHECK}.required, 'null_required', NULL)
    WHEN NOT CASE test {_TYPE_CHECK_CASES} END THEN 'malformed'
    WHEN {_CHECK}.narrow AND CASE test {_OVERFLOW_CASES} END THEN 'overflow' END)"""
"""Validates ``texts`` against ``checks``: one of :data:`VALIDATION_ERRORS` or null per value."""
