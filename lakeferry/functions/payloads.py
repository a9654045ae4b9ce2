"""Parse the JSON payloads of exported rows.

A valid payload is a flat object of strings and nulls with unique keys. Anything else is malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import target_name

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_MEMBER = rf"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|null){_SPACE}"
FLAT_JSON_PATTERN = (
    rf"\A{_SPACE}\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?+\}}{_SPACE}\z"
)


def let(name: str, value_expr: str, body_expr: str) -> str:
    """Build SQL that evaluates ``value_expr`` once and binds it to ``name`` in ``body_expr``."""
    return f"transform(array({value_expr}), {name} -> {body_expr})[0]"


def decode_payload(result_expr: str = "fields") -> Column:
    """Parse ``payload`` into a map named ``fields`` and evaluate ``result_expr`` against it.

    The result is null for a malformed payload. ``from_json`` also accepts numbers, nested values,
    duplicate keys and trailing text, so its output is validated. Most payloads pass a JSON
    round-trip check; only the rest fall back to the slower regex.

    Exploding a single-element array ensures that each row is parsed only once, since the optimizer
    never inlines a generator into downstream filters.
    """
    parse_expr = (
        "from_json(payload, 'map<string,string>', map('allowSingleQuotes', 'false'))"
    )
    is_valid = f"""(to_json(fields) = payload OR payload RLIKE r'{FLAT_JSON_PATTERN}')
        AND array_size(array_distinct(map_keys(fields))) = array_size(map_keys(fields))"""
    decode_expr = let("fields", parse_expr, f"if({is_valid}, {result_expr}, NULL)")
    return F.expr(f"explode(array({decode_expr}))")


def extract_field_values(names_expr: str) -> str:
    """Build SQL that looks up each name in the array ``names_expr`` in the ``fields`` map.

    Each map lookup is a linear scan, so a fast path skips the lookups in the common case where the
    payload has exactly these keys in this order.
    """
    lookup_expr = f"transform({names_expr}, name -> fields[name])"
    return f"if(map_keys(fields) = {names_expr}, map_values(fields), {lookup_expr})"


def with_payload_values(df: DataFrame, names_expr: str = "names") -> DataFrame:
    """Add ``texts``: the payload's values for ``names_expr``, or null if it is malformed."""
    return df.withColumn("texts", decode_payload(extract_field_values(names_expr)))


def cells(
    df: DataFrame, keep_cols: Sequence[str], mark_rows: bool = False
) -> DataFrame:
    """Explode valid payloads into one row per field, with ``keep_cols``, ``key`` and ``value``.

    With ``mark_rows``, each valid payload also emits a marker row with a null key, so a table's
    rows and values can be counted in a single pass.
    """
    marker = "array(struct(string(NULL) AS key, string(NULL) AS value))"
    explode_expr = (
        f"inline(map_entries(fields) || {marker})" if mark_rows else "explode(fields)"
    )
    return df.select(*keep_cols, decode_payload().alias("fields")).selectExpr(
        *keep_cols, explode_expr
    )


def rename_keys_to_target(fields: Column) -> Column:
    """Rename the keys of ``fields`` to target names. Keys that would collide are left unchanged."""

    def build_renamed_map(names: Column) -> Column:
        lowercase_names = F.transform(names, lambda name: F.lower(name))

        def resolve_collision(name: Column, source_key: Column) -> Column:
            matches = F.filter(lowercase_names, lambda other: other == F.lower(name))
            return F.when(F.size(matches) == 1, name).otherwise(source_key)

        keys = F.when(
            F.size(F.array_distinct(lowercase_names)) == F.size(names), names
        ).otherwise(F.zip_with(names, F.map_keys(fields), resolve_collision))
        return F.map_from_arrays(keys, F.map_values(fields))

    # A single-element array binds the names to a lambda variable, so they're computed once per row.
    target_names = F.transform(F.map_keys(fields), lambda key: target_name(key))
    return F.transform(F.array(target_names), build_renamed_map)[0]
