"""Tests for suffix arrays and benchmark decontamination."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeferry.llm.decontamination import find_contamination, remove_contaminated
from lakeferry.llm.methods.suffix_array import SuffixArray
from lakeferry.runtime.fanout import to_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset

BENCHMARK_ITEM = " ".join(f"w{number}" for number in range(30))


def benchmark(spark, items):
    return with_conflicting_columns(
        to_dataframe(spark, items, "item_id long, text string").coalesce(1)
    )


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted_up_to_sentinel(symbols):
    text = [*symbols, 0]
    order = SuffixArray(np.array(text)).order.tolist()
    suffixes = [text[start : text.index(0, start)] for start in order]
    assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    "block_bytes", [1_000, 10**6], ids=["several blocks", "one block"]
)
def test_contamination_matches_brute_force_ngram_search(spark, block_bytes):
    rng = random.Random(0)

    def generate_text(word_count: int) -> str:
        return "".join(
            rng.choice(["a ", "A, ", "b\n", "é-"]) for _ in range(word_count)
        )

    items = [(item_id, generate_text(rng.randint(7, 25))) for item_id in range(30)]
    items += [
        (7, items[8][1]),
        (30, None),
        (31, "?"),
        (None, "two WORDS"),
        (32, "again " * 40),
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *[generate_text(rng.randrange(90)) for _ in range(200)]]
        )
    )
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), 10, block_bytes
    )
    assert {
        row[0]: row[1:4] for row in result.collect()
    } == brute_force.compute_contamination(texts, items)


def test_longest_matches_report_both_offsets_and_stop_at_document_boundaries(spark):
    words = BENCHMARK_ITEM.split()
    texts = {
        1: " ".join(["x", *words[3:20], "y", *words[18:]]),
        2: " ".join(words[:9]),
        3: " ".join(words[9:18]),
    }
    items = benchmark(spark, [(5, BENCHMARK_ITEM), (40, " ".join(words[4:15]))])
    rows = sorted(find_contamination(documents(spark, texts), items).collect())
    assert rows[0][1:] == (31, 29, ["40", "5"], [(1, 17, "5", 3), (19, 12, "5", 18)])
    assert rows[1].matches == rows[2].matches == []


def test_removes_rows_by_text_not_doc_id(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (2, None), (None, "")]
    corpus = documents(
        spark, [*clean_rows, (1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    )
    items = benchmark(spark, [(1, BENCHMARK_ITEM)])
    clean_df = remove_contaminated(corpus, items)
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert_other_columns_preserved(clean_df)
    assert find_contamination(corpus, items).count() == 5


def test_removes_contaminated_documents_across_benchmark_blocks(spark):
    items = [
        (item_id, BENCHMARK_ITEM.replace("w", letter))
        for item_id, letter in enumerate("abc")
    ]
    clean_rows = [(0, BENCHMARK_ITEM), (4, None), (4, None), (None, "")]
    corpus = documents(spark, [*items, *clean_rows])
    clean_df = remove_contaminated(corpus, benchmark(spark, items), block_bytes=1)
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert_other_columns_preserved(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    result = find_contamination(
        documents(spark, {1: BENCHMARK_ITEM}), benchmark(spark, [])
    )
    assert result.collect() == [(1, 30, 0, [], [])]
