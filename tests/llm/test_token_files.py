"""Tests for tokenization, Simple-8b encoding and token file round trips."""

from __future__ import annotations

import random
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from lakeferry.llm.common.tokenizing import Encoder, read_tokenizer_definition
from lakeferry.llm.methods import simple8b
from lakeferry.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from lakeferry.llm.token_files import read_token_files, write_token_files
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import to_multiset, configured

TEXT_FRAGMENTS = [
    *"aS.,'1 \n\t\x00\x1c\x85\xa0\u2003\u3000\u0301é語Σ😀",
    " ",
    " ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=20
)
TOKEN_IDS = st.integers(0, 32).flatmap(
    lambda bits: st.integers(max(2**bits - 3, 0), 2**bits - 1)
)
TOKEN_RUNS = st.lists(
    st.tuples(TOKEN_IDS, st.sampled_from([1, 1, 2, 7, 250, 1_024])), max_size=20
)


@cache
def both_encoders(file: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(read_tokenizer_definition(file)), Tokenizer.from_str(
        read_tokenizer_definition(file)
    )


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, bounds = encoder.encode(pa.array(texts, pa.string()), 1)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


@pytest.mark.parametrize("file", [FILE_TOKENIZER, PACKING_TOKENIZER])
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    assert_same_ids(*both_encoders(file), texts)


def test_encodes_correctly_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr("lakeferry.llm.common.tokenizing.REMEMBERED_WORDS", 20)
    encoder = Encoder(read_tokenizer_definition(FILE_TOKENIZER))
    rng = random.Random(0)
    for num_words in (5, 200, 200):
        assert_same_ids(
            encoder, both_encoders(FILE_TOKENIZER)[1], [generate_prose(rng, num_words)]
        )


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        Encoder(tokenizer.to_str()), tokenizer, ["One, two.\nThree", "", "four"]
    )


@given(TOKEN_RUNS, st.data())
def test_simple8b_round_trips_any_slice(runs, data):
    ids = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    encoded = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(encoded), ids)
    assert np.array_equal(simple8b.decode(encoded, start, stop), ids[start:stop])


def test_simple8b_word_layout():
    encoded = simple8b.encode(
        np.array([0x801, 0x802, 0x803, 0x804, 0x805] * 200, np.uint32)
    )
    assert encoded.words[0] == 0xB_805_804_803_802_801
    assert simple8b.encode(np.zeros(480, np.uint32)).words.tolist() == [0, 0]


def test_simple8b_escapes_outlier_instead_of_increasing_bit_width():
    encoded = simple8b.encode(np.array([2] * 15 + [2**32 - 1] + [2] * 14, np.uint32))
    assert (len(encoded.words), encoded.escapes.tolist()) == (1, [2**32 - 1])


def test_round_trip_returns_all_documents_ordered_by_id(spark, tmp_path):
    rng = random.Random(0)
    folder = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_prose(rng, rng.randrange(400)) for _ in range(60)],
    ]
    rows = list(zip(rng.sample(range(-99, 2**40), len(texts)), texts, strict=True))
    rows += [(None, "no id"), (5, "twice"), (5, "twice"), (5, "differently")]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        manifest_df = write_token_files(
            documents(spark, rows), str(folder), FILE_TOKENIZER, 1
        )
    assert manifest_df.count() == len(list(folder.glob("*.s8b"))) > 1
    (folder / "part-00000000-of-a-lost-task.s8b").write_bytes(b"S8B1")
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    doc_ids, texts = zip(*rows, strict=True)
    expected = zip(
        doc_ids, brute_force.encode_texts(texts, FILE_TOKENIZER), strict=True
    )
    assert to_multiset(
        zip([row.doc_id for row in actual], ids, strict=True)
    ) == to_multiset(expected)
    assert [row.start for row in actual] == [0, *accumulate(map(len, ids[:-1]))]
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(n for n in doc_ids if n is not None),
    ]


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    corpus_df = documents(spark, {1: "a few words"})
    folder = tmp_path / "tokens"
    write_token_files(corpus_df, str(folder), FILE_TOKENIZER, 1)
    with pytest.raises(FileExistsError):
        write_token_files(corpus_df, str(folder), FILE_TOKENIZER, 1)
    [file] = folder.glob("*.s8b")
    # Deliberately corrupt the last byte of the file.
    file.write_bytes(file.read_bytes()[:-1] + b"?")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(folder)).collect()


def test_empty_input(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), f"{tmp_path}/t", FILE_TOKENIZER, 1
    ).isEmpty()
    assert read_token_files(spark, f"{tmp_path}/t").isEmpty()
