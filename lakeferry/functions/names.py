"""Convert source names to target names, quoted identifiers and folder names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented letters that are replaced in target names by default, and their ASCII equivalents.
ACCENTED_LETTERS = "áéíóúäëïöüñ"
UNACCENTED_LETTERS = "aeiouaeioun"

# Names that parse as integers get a prefix to make them valid identifiers.
INTEGER_LITERAL = r"\A *[+-]?[0-9]++(?:_[0-9]++)*+ *\z"
NUMBER_PREFIX = "C_"

EMPTY_NAME_FOLDER = "%--"
"""The folder for an empty name. It is invalid percent-encoding, so no other name maps to it."""

WORK_FOLDER = "_lakeferry"
"""A mount's reserved working folder. A schema with this name is percent-encoded."""

_UNSAFE_PATH_PATTERN = re.compile(
    rf"[\x00-\x1f%/\\:*?\[\]{{}}]|\A(?=(?:\.\.?|{WORK_FOLDER})\Z)."
)


def target_name(
    name: Column | str, replacements: Mapping[str, str] | None = None
) -> Column:
    """Normalize a source column name to its target name.

    The name is lowercased. An integer such as ``2019`` becomes ``C_2019``. For other names,
    ``replacements`` are applied in order, each to the previous result. If none are given, the
    accents in :data:`ACCENTED_LETTERS` are stripped.
    """
    lowercased = F.lower(name)
    if replacements:
        normalized = lowercased
        for old, new in replacements.items():
            normalized = F.replace(normalized, F.lit(old), F.lit(new))
    else:
        is_ascii = F.octet_length(name) == F.length(name)
        unaccented = F.translate(lowercased, ACCENTED_LETTERS, UNACCENTED_LETTERS)
        normalized = F.when(is_ascii, lowercased).otherwise(unaccented)
    is_number = F.regexp_like(name, F.lit(INTEGER_LITERAL))
    return F.when(is_number, F.concat(F.lit(NUMBER_PREFIX), name)).otherwise(normalized)


def quote(name: str) -> str:
    """Quote a name as a Spark identifier. In SQL text, Spark still substitutes any ``${...}``."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with this literal name, even if it contains special characters."""
    return F.col(quote(name))


def unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Return a helper column name that doesn't collide with ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def quoted(name: Column | str) -> Column:
    """Quote each value in a column of names, like :func:`quote`."""
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def sql_string_literal(text: str) -> str:
    """Escape ``text`` as a Spark SQL string literal that is safe from variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def encode_folder_name(name: str) -> str:
    """Encode a name as a single path segment.

    Spaces and accents are preserved. Characters that allow path traversal or globbing are
    percent-encoded, so a source name can't redirect a write to another location.
    """
    return (
        _UNSAFE_PATH_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
        or EMPTY_NAME_FOLDER
    )


def decode_folder_name(folder: str) -> str:
    """Decode a folder name produced by :func:`encode_folder_name`."""
    return "" if folder == EMPTY_NAME_FOLDER else unquote(folder)


def with_folder_columns(tables: DataFrame) -> DataFrame:
    """Add ``schema_dir`` and ``table_dir``, the two path segments of each source table's folder."""
    return tables.selectExpr(
        "*", "table_schema AS schema_dir", "lower(table_name) AS table_dir"
    )
