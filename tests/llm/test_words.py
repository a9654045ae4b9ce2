"""Tests for word splitting, n-gram hashing, text batching and bounded sampling."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeferry.llm.common.tasks import block_slices
from lakeferry.llm.common.training import bounded_sample
from lakeferry.llm.common.words import NOT_SPACE, hash_windows, split_words
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \n", max_size=40), max_size=8)


@given(TEXTS)
def test_split_words_respects_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], NOT_SPACE)
    actual = [
        words.values[start:end].to_pylist() for start, end in pairwise(words.bounds)
    ]
    assert actual == [brute_force.spaced_words(text) for text in texts]


@given(TEXTS)
def test_hashes_match_iff_ngrams_are_equal(texts):
    hashes = hash_windows(
        split_words(pa.array(texts, pa.string()), NOT_SPACE), 3
    ).hashes.tolist()
    non_empty_word_lists = filter(None, map(brute_force.spaced_words, texts))
    ngrams = [
        ngram
        for words in non_empty_word_lists
        for ngram in brute_force.build_ngrams(words, min(3, len(words)))
    ]
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_blocks_keep_texts_whole_and_exceed_limit_by_at_most_one_text():
    texts = pa.array(["a" * 436, "b" * 436, "c" * 5_000, None, "d"])
    assert list(block_slices(texts, 1_000)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
    assert not list(block_slices(texts[:0]))


def test_bounded_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    expected = (
        spark.range(5_000).orderBy(F.pmod(F.xxhash64("id"), F.lit(2**62))).take(50)
    )
    assert (
        bounded_sample(spark.range(0, 5_000, 1, 7), F.col("id"), 50, 5_000).collect()
        == expected
    )
