"""Losslessly encode and decode values that a partition path or file format would alter.

Empty or overlong strings can't be used as partition values, and ORC can't represent the ten days
skipped by the Gregorian calendar reform. Such values are stored as surrogates, with the original in
an auxiliary data column, ``LAKEFERRY_EXACT_<name>``, which is null for all other rows. The column
is only added to tables that contain such values.

A column that can't be used for partitioning, because it is binary or has a hidden or overlong name,
is kept as a data column. The table is partitioned by ``LAKEFERRY_FOLDER_<digest>`` instead.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted_col
from lakeferry.sinks.formats import FileFormat

EXACT_PREFIX = "LAKEFERRY_EXACT_"
FOLDER_PREFIX = "LAKEFERRY_FOLDER_"

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDER_NAME_BYTES = 255
SURROGATE_LENGTH = 48

# Characters that Spark percent-encodes in partition paths, and values that don't round-trip.
_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_UNSAFE_VALUE_PATTERN = (
    rf"(?s)\A(?:(?:{HIVE_DEFAULT_PARTITION})?(?!.)|~[0-9a-f]{{16}})|\x00|\._COPYING_"
)

# The Gregorian cutover gap, padded by one day on each side to allow for time zones.
_CALENDAR_GAP = "1582-10-04", "1582-10-15"


def get_stored_partition_columns(
    dtypes: dict[str, str], partition_by: Sequence[str]
) -> list[str]:
    """Return the physical partition column names for the logical ``partition_by`` columns."""
    return [
        (
            name
            if _is_partitionable(name, dtypes[name])
            else FOLDER_PREFIX + _short_hash(name)
        )
        for name in partition_by
    ]


def get_partition_folder(name: str, value: str | None) -> str | None:
    """Return Spark's partition directory name for a value, or ``None`` if it needs a surrogate."""
    dir_name = f"{_escape_path_name(name)}={HIVE_DEFAULT_PARTITION if value is None else _escape_path_name(value)}"
    is_unsafe = value is not None and re.search(_UNSAFE_VALUE_PATTERN, value)
    is_valid_name = (
        _is_partitionable(name, "string")
        and len(dir_name.encode()) <= MAX_FOLDER_NAME_BYTES
    )
    return dir_name if is_valid_name and not is_unsafe else None


def get_surrogate_folder(name: str, value: str) -> str | None:
    """Return a value's surrogate directory name, or ``None`` if the column isn't partitionable."""
    surrogate = f"~{hashlib.sha256(value.encode()).hexdigest()}"[:SURROGATE_LENGTH]
    return (
        f"{_escape_path_name(name)}={surrogate}"
        if _is_partitionable(name, "string")
        else None
    )


def to_stored(
    df: DataFrame,
    partition_by: Sequence[str],
    file_format: FileFormat,
    existing_cols: Collection[str] = (),
) -> DataFrame:
    """Encode ``df`` for writing to a table that already has the columns ``existing_cols``.

    Scans the potentially lossy columns once to determine which need an auxiliary column.
    """
    dtypes = dict(df.dtypes)
    encoded_cols = {}
    exact_exprs = {}
    for name, stored_name in zip(
        partition_by, get_stored_partition_columns(dtypes, partition_by), strict=True
    ):
        if stored_name != name:
            value = (
                F.hex(quoted_col(name))
                if dtypes[name] == "binary"
                else quoted_col(name).cast("string")
            )
            encoded_cols[stored_name] = _encode_partition_value(stored_name, value)
        elif dtypes[name] == "string":
            exact_exprs[name] = F.when(
                _needs_surrogate(name, quoted_col(name)), quoted_col(name)
            )
    for name, dtype in dtypes.items():
        if (
            file_format.skips_days
            and name not in partition_by
            and dtype in ("date", "timestamp")
        ):
            epoch_value = (F.unix_date if dtype == "date" else F.unix_micros)(
                quoted_col(name)
            )
            exact_exprs[name] = F.when(
                quoted_col(name).cast("date").between(*_CALENDAR_GAP), epoch_value
            )
    counts = (
        df.select(*map(F.count, exact_exprs.values())).first() if exact_exprs else []
    )
    for (name, exact_expr), count in zip(exact_exprs.items(), counts, strict=True):
        if count or EXACT_PREFIX + name in existing_cols:
            encoded_cols[EXACT_PREFIX + name] = exact_expr
            if name in partition_by:
                encoded_cols[name] = _encode_partition_value(name, quoted_col(name))
    return df.withColumns(encoded_cols) if encoded_cols else df


def from_stored(stored_df: DataFrame) -> DataFrame:
    """Reverse :func:`to_stored`, restoring the original values and dropping auxiliary columns."""
    dtypes = dict(stored_df.dtypes)
    original_cols = [
        name for name in dtypes if not name.startswith((EXACT_PREFIX, FOLDER_PREFIX))
    ]
    if len(original_cols) == len(dtypes):
        return stored_df

    def restore_column(name: str) -> Column:
        if EXACT_PREFIX + name not in dtypes:
            return quoted_col(name)
        exact_col = quoted_col(EXACT_PREFIX + name)
        decode = {"date": F.date_from_unix_date, "timestamp": F.timestamp_micros}.get(
            dtypes[name]
        )
        return F.coalesce(
            decode(exact_col) if decode else exact_col, quoted_col(name)
        ).alias(name)

    return stored_df.select(*map(restore_column, original_cols))


def _short_hash(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()[:8]


def _escape_path_name(text: str) -> str:
    return re.sub(_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", text)


def _max_value_bytes(name: str) -> int:
    return MAX_FOLDER_NAME_BYTES - len(f"{_escape_path_name(name)}=".encode())


def _is_partitionable(name: str, kind: str) -> bool:
    return (
        kind != "binary"
        and not name.startswith(".")
        and _max_value_bytes(name) >= SURROGATE_LENGTH
    )


def _needs_surrogate(name: str, value: Column) -> Column:
    escaped_bytes = F.octet_length(value) + 2 * F.regexp_count(
        value, F.lit(_ESCAPE_PATTERN)
    )
    return (escaped_bytes > _max_value_bytes(name)) | value.rlike(_UNSAFE_VALUE_PATTERN)


def _encode_partition_value(name: str, value: Column) -> Column:
    surrogate = F.concat(F.lit("~"), F.sha2(value, 256)).substr(1, SURROGATE_LENGTH)
    return F.when(_needs_surrogate(name, value), surrogate).otherwise(value)
