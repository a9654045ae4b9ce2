"""Convert texts to sets of word shingles, sorted in a global order with rare shingles first.

A shingle is a 63-bit token that sorts by recurrence frequency, then by descending length (since
long words are rare), and then by 53 bits of its hash. The order only affects how well a prefix
filter prunes; any order yields the same matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common.arrays import run_start_mask
from lakeferry.llm.common.tasks import split_batches, text_or_empty
from lakeferry.llm.common.words import NOT_SPACE, hash_windows, split_words, utf8_bytes
from lakeferry.runtime.scratch import materialize_observed
from lakeferry.runtime.workers import ship_library

MAX_COMMON_SHINGLES = 1_000_000

_HASH_BITS = 53
_SHORTNESS_BITS = 5
_FREQUENCY_BITS = 5


@dataclass(frozen=True)
class ShingleOrder:
    """An ordering of ``width``-word shingles: sorted ``common`` tokens with frequency classes."""

    width: int
    common: np.ndarray
    classes: np.ndarray

    @classmethod
    def learn(cls, documents: DataFrame, width: int) -> ShingleOrder:
        """Fit the ordering by counting how often each shingle recurs across texts within a batch.

        A common shingle needs more than a millionth of all recurrences, which bounds their number.
        """
        ship_library(documents.sparkSession)
        counts, metrics = materialize_observed(
            documents.select(text_or_empty())
            .mapInArrow(
                partial(_count_recurrences, width), "token long, recurrences long"
            )
            .groupBy("token")
            .agg(F.sum("recurrences").alias("recurrences")),
            total=F.sum("recurrences"),
        )
        threshold = (metrics["total"] or 0) / MAX_COMMON_SHINGLES
        common = (
            counts.filter(F.col("recurrences") > threshold).toArrow().sort_by("token")
        )
        classes = np.minimum(
            np.frexp(common["recurrences"].to_numpy())[1], 2**_FREQUENCY_BITS - 1
        )
        return cls(width, common["token"].to_numpy(), classes.astype(np.uint8))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct tokens as a flat array with per-text offsets."""
        tokens, bounds = _tokens(texts, self.width)
        positions = np.searchsorted(self.common, tokens)
        common_indices = np.flatnonzero(np.append(self.common, -1)[positions] == tokens)
        classes = self.classes[positions[common_indices]].astype(np.int64)
        tokens[common_indices] |= classes << (_HASH_BITS + _SHORTNESS_BITS)
        return _deduplicate_tokens(tokens, bounds)


def _tokens(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    hashes, starts, bounds = hash_windows(words, width)
    ends = np.minimum(starts + width, np.repeat(words.bounds[1:], np.diff(bounds)))
    _, offsets = utf8_bytes(words.values)
    shortness = np.maximum(
        2**_SHORTNESS_BITS - 1 - (offsets[ends] - offsets[starts]) // 2, 0
    )
    return (shortness << _HASH_BITS) | (hashes >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    ), bounds


def _deduplicate_tokens(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_run_start = np.append(run_start_mask(tokens), True)
    is_run_start[bounds] = True
    unique_indices = np.flatnonzero(is_run_start[:-1])
    return tokens[unique_indices], np.searchsorted(unique_indices, bounds)


def _count_recurrences(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = np.sort(
            _deduplicate_tokens(*_tokens(batch["text"].unique(), width))[0]
        )
        tokens_and_counts = np.unique(
            tokens[~run_start_mask(tokens)], return_counts=True
        )
        yield pa.record_batch(list(tokens_and_counts), ["token", "recurrences"])
