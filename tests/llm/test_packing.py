"""Tests for best-fit decreasing bin packing and sequence packing."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeferry.llm.methods.best_fit import best_fit_decreasing
from lakeferry.llm.packing import assemble_sequences, pack_documents
from lakeferry.llm.queries import PACKING_TOKENIZER
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import to_multiset


def numbers(id_bytes: bytes) -> list[int]:
    return np.frombuffer(id_bytes, "<u4").tolist()


def assert_contiguous(pieces: list, capacity: int) -> None:
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *[(piece.offset, piece.length) for piece in group], strict=True
        )
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_decreasing_matches_exhaustive_search(sizes):
    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), 16)
    used_by_bin = {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        expected_offset = max(
            (used for used in used_by_bin.values() if used + sizes[item] <= 16),
            default=0,
        )
        assert offsets[item] == used_by_bin.get(bins[item], 0) == expected_offset
        used_by_bin[bins[item]] = expected_offset + sizes[item]


@pytest.mark.parametrize(
    "pool_bytes", [40_000, 10**7], ids=["several pools", "one pool"]
)
def test_packs_every_token_once_with_high_utilization(spark, pool_bytes):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_prose(rng, rng.randrange(130)) for _ in range(300)],
    ]
    corpus_df = documents(spark, enumerate(texts))
    pieces = sorted(
        pack_documents(corpus_df, PACKING_TOKENIZER, 1, 128, pool_bytes).collect()
    )
    assert [(*piece[:4], numbers(piece.ids)) for piece in pieces] == [
        (
            doc_id,
            start,
            len(ids[start : start + 128]),
            len(ids),
            ids[start : start + 128],
        )
        for doc_id, ids in enumerate(brute_force.encode_texts(texts, PACKING_TOKENIZER))
        for start in range(0, len(ids), 128)
    ]
    assert_contiguous(pieces, 128)
    total_capacity = 128 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.97 * total_capacity
    repacked_df = pack_documents(
        corpus_df.repartition(3), PACKING_TOKENIZER, 1, 128, pool_bytes
    )
    assert sorted(repacked_df.collect()) == pieces


def test_packs_all_duplicate_rows_when_pool_overflows(spark):
    rows = [(None, "word " * 999)] * 900
    corpus_df = documents(spark, rows)
    pieces = pack_documents(corpus_df, PACKING_TOKENIZER, 1, pool_bytes=9_999).collect()
    assert len(pieces) == 900
    assert_contiguous(pieces, 2048)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def pack_and_assemble(*texts: str) -> list[tuple]:
        pieces_df = pack_documents(
            documents(spark, enumerate(texts)), PACKING_TOKENIZER, 1, 8
        )
        sequences_df = assemble_sequences(pieces_df, pad_id=7, capacity=8)
        return [(row.offsets, numbers(row.ids)) for row in sequences_df.collect()]

    assert pack_and_assemble("", "a") == [([0, 2], [64, 1, 1, 7, 7, 7, 7, 7])]
    assert pack_and_assemble("a", "b") == [([0, 2], [64, 1, 65, 1])]


def test_packing_uses_single_shuffle(spark, capsys):
    pack_documents(documents(spark, {1: "a", 2: "b"}), PACKING_TOKENIZER, 1).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input(spark):
    assert not to_multiset(pack_documents(documents(spark, []), PACKING_TOKENIZER, 1))
