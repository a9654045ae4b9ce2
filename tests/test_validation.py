"""Tests for payload decoding, row validation and casting to the target schema."""

from __future__ import annotations

import json

import pytest

from lakeferry import LOSSLESS_TYPES, Rules
from lakeferry.functions.payloads import decode_payload
from lakeferry.keys import TABLE_KEY
from lakeferry.operators.validation import (
    cast_to_target_schema,
    validate_rows,
    with_outcome,
)
from lakeferry.plans.columns import describe_columns, build_table_checks
from lakeferry.plans.settings import DEFAULT_RULES
from lakeferry.plans.specs import NameCollisionError
from lakeferry.runtime.fanout import to_dataframe
from lakeferry.sources.export import SCHEMAS
from tests.samples import MALFORMED_PAYLOADS, EDGE_CASE_PAYLOADS, VALUES
from tests.support import configured


def make_column_row(table, name, kind, position=1, nullable="YES") -> tuple:
    return "s", table, name, position, kind[0], nullable, None, *kind[1:]


def screened(spark, columns, rows, rules=DEFAULT_RULES) -> list:
    """Validate ``(table, fields)`` pairs and return the results in input order."""
    catalog_df = describe_columns(
        to_dataframe(spark, columns, SCHEMAS["info_columns"]), rules
    )
    source_rows = [
        (key, "s", row[0], None, json.dumps(row[1])) for key, row in enumerate(rows)
    ]
    joined_df = to_dataframe(spark, source_rows, SCHEMAS["source_rows"]).join(
        build_table_checks(catalog_df), TABLE_KEY, "left"
    )
    return with_outcome(validate_rows(joined_df)).orderBy("row_key").collect()


def test_only_flat_objects_of_strings_and_nulls_are_decoded(spark):
    expected = dict.fromkeys(MALFORMED_PAYLOADS) | EDGE_CASE_PAYLOADS
    payloads_df = to_dataframe(
        spark, [(payload,) for payload in expected], "payload string"
    )
    assert dict(payloads_df.select("payload", decode_payload()).collect()) == expected


def test_large_payload_with_escapes_is_fully_decoded(spark):
    fields = {f"k{i}": 'é"\\\n' * 200 for i in range(1_000)}
    payloads_df = to_dataframe(spark, [(json.dumps(fields),)], "payload string")
    assert payloads_df.select(decode_payload()).first()[0] == fields


@pytest.mark.parametrize("ansi", [True, False])
def test_each_type_accepts_valid_values_and_rejects_invalid_values(spark, ansi):
    expected = {}
    for type_spec, (valid_values, invalid_values) in VALUES.items():
        for value in valid_values:
            overflows = type_spec[0] == "tinyint" and int(value) > 127
            expected[str(type_spec), value] = "overflow" if overflows else None
        expected |= {(str(type_spec), value): "malformed" for value in invalid_values}
    columns = [make_column_row(str(type_spec), "v", type_spec) for type_spec in VALUES]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        results = screened(
            spark, columns, [(table, {"v": value}) for table, value in expected]
        )
    assert dict(zip(expected, [row.reason for row in results], strict=True)) == expected


def test_lossless_type_map_accepts_more_values_but_rejects_lossy_casts(spark):
    expected = {
        ("tinyint", "255"): None,
        ("tinyint", "256"): "malformed",
        ("money", "-1.2345"): None,
        ("smallmoney", "1234567.0"): "malformed",
        ("datetime2", "2024-02-29 10:00:00.1234560"): None,
        ("datetime2", "2024-02-29 10:00:00.1234567"): "overflow",
        ("real", "-3.4e38"): None,
        ("real", "1e300"): "overflow",
        ("real", "1e-300"): "overflow",
        ("smalldatetime", "2023-02-29 10:00:00"): "malformed",
        ("image", "0aFF"): None,
        ("xml", "<a/>"): None,
    }
    columns = [
        make_column_row(dtype, "v", (dtype, None, None))
        for dtype in {dtype for dtype, _ in expected}
    ]
    rows = [(dtype, {"v": value}) for dtype, value in expected]
    results = screened(spark, columns, rows, Rules(type_map=LOSSLESS_TYPES))
    assert [row.reason for row in results] == list(expected.values())


def test_reason_is_first_error_and_outcome_is_most_severe(spark):
    columns = [
        make_column_row("t", "c", ("int", 10, 0), 3, nullable="NO"),
        make_column_row("t", "a", ("tinyint", 3, 0), 1),
        make_column_row("t", "b", ("xml", None, None), 2, nullable="NO"),
    ]
    rows = [("t", {"a": "200"}), ("t", {"c": "1", "extra": "x"}), ("other", {})]
    results = [
        (row.reason, row.column_name, row.bad_value, row.fault_count, row.outcome)
        for row in screened(spark, columns, rows)
    ]
    assert results == [
        ("overflow", "a", "200", 2, "null_required"),
        (None, None, None, 0, "accepted"),
        ("unknown_table", None, None, 0, "unknown_table"),
    ]


def test_cast_to_target_schema_rejects_column_name_collisions(odd):
    with pytest.raises(NameCollisionError, match="Año.*ANO"):
        cast_to_target_schema(
            odd.catalog.columns, odd.table("source_rows"), "Ventas", "Cobros"
        )


def test_cast_to_target_schema_rejects_unknown_table(odd):
    with pytest.raises(ValueError, match="no usable column"):
        cast_to_target_schema(
            odd.catalog.columns, odd.table("source_rows"), "Nadie", "Nada"
        )
