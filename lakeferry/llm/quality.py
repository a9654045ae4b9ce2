"""Filter documents by content ratio, using line-level sequence labelling.

A conditional random field labels each line as content or boilerplate from its features and its
neighbours' labels, so a short line counts as prose inside prose and as a menu entry inside a menu.
The features are language-agnostic. Two base rules reject texts that are too short or repetitive.

Words are separated by ASCII whitespace and lines by line feeds. Blank lines are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common.arrays import list_counts, list_sums, list_parent_indices
from lakeferry.llm.common.tasks import apply_text_struct_udf
from lakeferry.llm.common.training import bounded_sample
from lakeferry.llm.common.words import (
    NOT_SPACE,
    Words,
    hash_windows,
    hash_words,
    byte_class_mask,
    split_words,
    utf8_bytes,
)
from lakeferry.llm.methods.crf import ChainCrf
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize_observed

SYMBOLS = rb"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

# Character classes whose proportion of a line is used as a feature.
CHARACTER_CLASSES = {
    "symbols": SYMBOLS,
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "punctuation": rb"[.,;:?]",
    "other_marks": rb"[!()+/=@\[\\\]^_`{}~-]",
}
FEATURES = (
    *(
        "bias",
        "log_words",
        "word_length",
        "ends_sentence",
        "repeats_a_line",
        "echoed_words",
    ),
    *CHARACTER_CLASSES,
)

RUN_LINES = 4
CHAIN_LINES = 32

ASSESSMENT_SCHEMA = pa.schema(
    [
        *[
            (name, pa.int64())
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ],
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("content_share", pa.float64()),
        ("is_content", pa.list_(pa.bool_())),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    least_words: int = 10
    most_repeated_percent: int = 20
    least_content_share: float = 0.5


def train_line_labeller(
    documents: DataFrame, labels: DataFrame, max_examples: int = 4_000
) -> ChainCrf:
    """Train a CRF on ``labels`` with ``doc_id`` and ``quality`` (1 is content, 0 is boilerplate).

    ``quality`` is an array of per-line labels, or a single label for all lines. One run of lines
    is sampled from each of at most ``max_examples`` labelled documents. The runs are concatenated
    into chains, so the model sees label transitions even if no single document contains one.

    Null labels are ignored, and duplicate ids use the minimum label. Unless both classes are
    present there is nothing to learn, and the model labels every line as content.
    """
    deduped_labels, metrics = materialize_observed(
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality")),
        documents=F.count("*"),
    )
    sample = bounded_sample(
        deduped_labels, F.col("doc_id"), max_examples, metrics["documents"]
    )
    examples = Lookup(sample, ["doc_id"]).join(documents.select("doc_id", "text"))
    runs = _sample_line_runs(examples).groupBy("doc_id").agg(F.min("run").alias("run"))
    table = (
        runs.select(F.xxhash64("doc_id").alias("lot"), "run").toArrow().sort_by("lot")
    )
    lines = pc.list_flatten(table["run"]).combine_chunks()
    is_content = lines.field("label").to_numpy().astype(np.int64)
    if len(np.unique(is_content)) < 2:
        return ChainCrf.indifferent(len(FEATURES))
    features = lines.field("features").flatten().to_numpy().reshape(-1, len(FEATURES))
    chains = np.resize(
        np.arange(len(lines)), (-(-len(lines) // CHAIN_LINES), CHAIN_LINES)
    ).T
    return ChainCrf.fit(features[chains], is_content[chains])


def assess_quality(
    documents: DataFrame, labeller: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and filter decision.

    - ``n_words``: number of words; ``word_chars``: number of code points in them
    - ``n_symbols``: number of characters in ``#*$%&|<>``
    - ``n_dup_lines``: number of lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by 5-grams that occur more than once
    - ``base_failed``: too few words, or too many repeated ones
    - ``is_content``: per-line labels; ``content_share``: content lines' fraction of ``word_chars``
    - ``kept``: the base rules pass and ``content_share`` meets the threshold

    Null or empty text has no words and therefore fails. Every row gets its own result.
    """
    assessment = _assessment_column(documents, labeller, rules).alias("assessed")
    return documents.select("doc_id", assessment).select("doc_id", "assessed.*")


def filter_by_quality(
    documents: DataFrame, labeller: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, without a shuffle."""
    return documents.filter(_assessment_column(documents, labeller, rules)["kept"])


class _Lines:
    """The non-blank lines in a batch of texts. ``bounds`` holds each text's line offsets."""

    def __init__(self, texts: pa.Array):
        raw_lines = pc.split_pattern(texts, "\n")
        words = split_words(raw_lines.flatten(), NOT_SPACE)
        non_blank = np.flatnonzero(words.counts)
        self.values = raw_lines.flatten().take(non_blank)
        self.bounds = np.searchsorted(non_blank, raw_lines.offsets.to_numpy())
        self.words = Words(
            words.values, np.append(words.bounds[non_blank], len(words.values))
        )
        self.word_chars = list_sums(
            pc.utf8_length(words.values).to_numpy(), self.words.bounds
        )
        line_bytes, byte_offsets = utf8_bytes(self.values)
        self.class_counts = {
            name: list_counts(byte_class_mask(line_bytes, pattern), byte_offsets)
            for name, pattern in CHARACTER_CLASSES.items()
        }
        keys = (
            list_parent_indices(np.diff(self.bounds)) << 32
        ) | self.values.dictionary_encode().indices
        self.is_repeat = np.ones(len(keys), bool)
        self.is_repeat[np.unique(keys, return_index=True)[1]] = False

    def features(self) -> np.ndarray:
        """Return one row of ``FEATURES`` per line, with values roughly between 0 and 1."""
        word_counts = self.words.counts
        hashes = hash_words(self.words.values)
        repeats_previous = np.append(False, hashes[1:] == hashes[:-1])
        last_words = self.words.values.take(self.words.bounds[1:] - 1)
        ends_sentence = pc.match_substring_regex(
            last_words, r"""[^.!?][.!?。]["')]?$"""
        )
        columns = {
            "bias": np.ones(len(word_counts)),
            "log_words": np.minimum(np.log(word_counts) / 4, 1),
            "word_length": np.minimum(self.word_chars / word_counts / 20, 1),
            "ends_sentence": ends_sentence.to_numpy(zero_copy_only=False),
            "repeats_a_line": self.is_repeat,
            "echoed_words": list_counts(repeats_previous, self.words.bounds)
            / word_counts,
        }
        for name, char_counts in self.class_counts.items():
            # The square root spreads out small ratios, where prose and boilerplate already differ.
            columns[name] = np.sqrt(char_counts / self.word_chars)
        return np.column_stack([columns[name] for name in FEATURES])


def _line_features(texts: pa.Array) -> list[pa.Array]:
    lines = _Lines(texts)
    flat = lines.features().ravel()
    rows = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(FEATURES)), flat)
    return [pa.ListArray.from_arrays(lines.bounds, rows)]


def _sample_line_runs(examples: DataFrame) -> DataFrame:
    """Sample a ``run`` of consecutive lines per example, with their ``features`` and ``label``."""
    schema = pa.schema([("lines", pa.list_(pa.list_(pa.float64())))])
    lines = apply_text_struct_udf(examples.sparkSession, _line_features, schema)[
        "lines"
    ]
    is_per_line = dict(examples.dtypes)["quality"].startswith("array")

    def attach_label(features: Column, index: Column) -> Column:
        label = F.get("quality", index) if is_per_line else F.col("quality")
        return F.struct(
            features.alias("features"), label.cast("boolean").cast("int").alias("label")
        )

    start = (
        F.pmod(F.hash("doc_id"), F.greatest(F.size("lines") - RUN_LINES + 1, F.lit(1)))
        + 1
    )
    run = F.slice(F.transform("lines", attach_label), start, RUN_LINES)
    return examples.select("doc_id", "quality", lines.alias("lines")).select(
        "doc_id", F.filter(run, lambda line: line["label"].isNotNull()).alias("run")
    )


def _assessment_column(
    documents: DataFrame, labeller: ChainCrf, rules: QualityRules
) -> Column:
    return apply_text_struct_udf(
        documents.sparkSession, partial(_assess, labeller, rules), ASSESSMENT_SCHEMA
    )


def _assess(labeller: ChainCrf, rules: QualityRules, texts: pa.Array) -> list:
    lines = _Lines(texts)
    words = Words(lines.words.values, lines.words.bounds[lines.bounds])
    n_words = words.counts
    n_repeated = _count_repeated_words(words)
    is_repetitive = 100 * n_repeated > rules.most_repeated_percent * n_words
    base_failed = (n_words < rules.least_words) | is_repetitive
    is_content = labeller.decode(lines.features(), lines.bounds)
    word_chars = list_sums(lines.word_chars, lines.bounds)
    content_share = list_sums(lines.word_chars * is_content, lines.bounds) / np.maximum(
        word_chars, 1
    )
    return [
        n_words,
        word_chars,
        list_sums(lines.class_counts["symbols"], lines.bounds),
        list_counts(lines.is_repeat, lines.bounds),
        n_repeated,
        base_failed,
        ~base_failed & (content_share >= rules.least_content_share),
        content_share,
        pa.ListArray.from_arrays(lines.bounds, is_content),
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text, comparing by 64-bit hash."""
    hashes, starts, bounds = hash_windows(words, REPEAT_NGRAM_SIZE)
    keys = hashes + list_parent_indices(np.diff(bounds)).view(np.uint64)
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    is_covered = np.zeros(len(words.values), bool)
    repeat_starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return list_counts(is_covered, words.bounds)
