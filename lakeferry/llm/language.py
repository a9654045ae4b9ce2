"""Identify languages with a byte-level bidirectional recurrent network.

The network predicts language probabilities for every byte, which are then averaged per document.
Texts are split into short, independent windows, so each array operation processes thousands of
windows and working memory stays bounded regardless of text length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common.arrays import list_parent_indices, concat_ranges
from lakeferry.llm.common.tasks import apply_text_struct_udf
from lakeferry.llm.common.training import HASH_BUCKETS
from lakeferry.llm.common.words import utf8_bytes
from lakeferry.llm.methods.gru import PAD, BiGru
from lakeferry.runtime.joins import Lookup

UNDETERMINED = "und"
LETTER = r"\p{L}"

WINDOW_BYTES = 64
INFERENCE_BATCH_WINDOWS = 1024
EXCERPT_BYTES = 1024
TRAINING_BATCH_WINDOWS = 128

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int64)

PREDICTION_SCHEMA = pa.schema(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("probabilities", pa.list_(pa.float64())),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: sorted language labels and a network with one class per label."""

    languages: list[str]
    network: BiGru


def train_language_model(
    documents: DataFrame,
    max_examples: int = 8_000,
    units: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, with ``units`` hidden units per direction.

    Samples one excerpt from each of at most ``max_examples`` distinct texts, balanced across
    languages where there is enough data. Rows with no language or no letters are ignored. If no
    rows remain, the model has no languages.
    """
    excerpts = _sample_excerpts(documents, max_examples)
    languages, first_idx, counts = np.unique(
        excerpts["lang"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = BiGru.random(units, len(languages), rng)
    data, offsets = utf8_bytes(excerpts["excerpt"].combine_chunks())

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=TRAINING_BATCH_WINDOWS)
        excerpt_idx = first_idx[labels] + rng.integers(counts[labels])
        starts = offsets[excerpt_idx]
        ends = offsets[excerpt_idx + 1]
        starts = starts + rng.integers(np.maximum(ends - starts - WINDOW_BYTES // 2, 1))
        return _extract_windows(data, starts, ends), labels

    network.train(sample_batch, steps if len(languages) > 1 else 0)
    return LanguageModel(languages.tolist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and per-language ``probabilities`` for each row.

    Each prediction depends only on the row's full text. Ties are broken by language name in
    ascending order. Texts that are null or have no letters are labelled ``und`` with a score of 0,
    as are all texts if the model has no languages.
    """
    predicted = apply_text_struct_udf(
        documents.sparkSession, partial(_predict, model), PREDICTION_SCHEMA
    )
    return documents.select("doc_id", predicted.alias("predicted")).select(
        "doc_id", "predicted.*"
    )


def _sample_excerpts(documents: DataFrame, max_examples: int) -> pa.Table:
    """Return a sample of excerpts, stratified and sorted by language.

    The ``turn`` column is a text's approximate rank by hash within its language.
    """
    valid_df = (
        documents.select("lang", "text").dropna().filter(F.col("text").rlike(LETTER))
    )
    bucket = F.pmod(F.xxhash64("text"), F.lit(HASH_BUCKETS))
    text_count = F.approx_count_distinct(bucket).alias("texts")
    language_counts = Lookup(valid_df.groupBy("lang").agg(text_count), ["lang"])
    start = (
        bucket % F.greatest(F.octet_length("text") - EXCERPT_BYTES + 1, F.lit(1)) + 1
    )
    excerpt = F.substring(
        F.col("text").cast("binary"), start.cast("int"), EXCERPT_BYTES
    )
    approx_rank = bucket / HASH_BUCKETS * F.col("texts")
    return (
        language_counts.join(valid_df)
        .filter(approx_rank < 2 * max_examples)
        .select(approx_rank.alias("turn"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_examples)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, _LOWER_CASE[data.take(positions, mode="clip")], PAD
    )


def _predict(model: LanguageModel, texts: pa.Array) -> list:
    data, offsets = utf8_bytes(texts)
    has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets) * (has_letter & bool(model.languages))
    window_counts = -(-sizes // WINDOW_BYTES)
    doc_idx = list_parent_indices(window_counts)
    starts = offsets[doc_idx] + WINDOW_BYTES * concat_ranges(0, window_counts)
    totals = np.zeros((len(texts), len(model.languages)))
    for batch_start in range(0, len(starts), INFERENCE_BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_WINDOWS)
        symbols = _extract_windows(data, starts[batch], offsets[doc_idx[batch] + 1])
        np.add.at(
            totals, doc_idx[batch], model.network.label(symbols).sum(0, dtype=float).T
        )
    mean_probs = np.minimum(totals / np.maximum(sizes, 1)[:, None], 1)
    # "und" has probability 0, so argmax selects it only for texts that skipped inference.
    scores = np.column_stack([np.zeros(len(texts)), mean_probs])
    labels = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
    row_offsets = len(model.languages) * np.arange(len(texts) + 1)
    return [
        labels,
        scores.max(axis=1),
        pa.ListArray.from_arrays(row_offsets, mean_probs.ravel()),
    ]
