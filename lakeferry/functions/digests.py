"""Row digests for comparing two tables while shuffling only 16 bytes per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted_col

DIGEST_COLUMNS = ["digest_high", "digest_low"]
"""Column names for the two 64-bit halves of a digest."""


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Hash each row's ``columns`` into the :data:`DIGEST_COLUMNS`.

    Spark's hash functions skip nulls, so each value is prefixed with a null flag. The digest
    therefore changes when a value moves to another column or an empty string becomes null. It
    detects accidental corruption, not deliberate tampering.
    """
    hash_inputs = [
        expr
        for name in columns
        for expr in (quoted_col(name).isNull(), quoted_col(name))
    ]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]


def digest_sums(sign: str = "1") -> list[Column]:
    """Return aggregates that combine a group's digests into an order-independent checksum.

    The sums don't wrap around, and they detect duplicate rows that XOR would cancel out. If
    ``sign`` is a column of +1 for one table and -1 for another, both sums are 0 when they match.
    """
    return [
        F.expr(f"sum(CAST({name} AS decimal(20)) * {sign})").alias(name)
        for name in DIGEST_COLUMNS
    ]
