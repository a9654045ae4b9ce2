"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.runtime.fanout import to_dataframe

SYLLABLES = "ba do ki lu me no ra si tu ve"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "\n\nTwo  words\n",
    "?!",
    "Ünï çödé 😀 語 e\u0301 \u00a0 \u2003 \x00 \x1f \u0085 İ ẞ ΟΔΟΣ",
    "x" * 50_000,
    "again " * 8_000,
]

# Names of the operators' output and intermediate columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "blob",
        "spans",
        "content",
        "found",
        "label",
        "quality",
        "toxic",
        "score",
        "size",
        "tokens",
    ),
    *(
        "row",
        "pool",
        "start",
        "ids",
        "host",
        "path",
        "features",
        "words",
        "_salt",
        "a.b",
        "a`b",
    ),
)


def generate_prose(
    rng: random.Random, word_count: int, syllables: str = SYLLABLES
) -> str:
    """Generate random words separated by spaces, punctuation and line breaks."""
    words, syllable_list = [], syllables.split()
    for position in range(1, word_count + 1):
        endings = [" ", ", ", ". ", ".\n"]
        ending = (
            "." if position == word_count else rng.choices(endings, [30, 2, 2, 2])[0]
        )
        words.append("".join(rng.choices(syllable_list, k=rng.randint(1, 4))) + ending)
    return "".join(words)


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (ID, text) pairs, with extra columns to test for name collisions."""
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    return with_conflicting_columns(
        to_dataframe(spark, pairs, "doc_id long, text string").coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_other_columns_preserved(result: DataFrame) -> None:
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert {row[2:] for row in result.collect()} == {CONFLICTING_COLUMN_NAMES}


def collect_spans_by_id(df: DataFrame) -> dict[int, list[tuple[str, int, int]]]:
    return {
        row[0]: [(span.kind, span.start, span.end) for span in row.spans]
        for row in df.collect()
    }
