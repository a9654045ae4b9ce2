"""Tests for the built-in queries on a realistic corpus."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from lakeferry.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support import assert_matches_sql, query_duckdb


@pytest.fixture(scope="module")
def texts(sample_folder) -> dict[int, str]:
    return dict(
        query_duckdb(
            sample_folder, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_benchmark_overlap(spark, sample_folder):
    result_df = queries.benchmark_overlap(spark, sample_folder)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_OVERLAP_SQL, sample_folder)


def test_near_duplicate_components(spark, sample_folder):
    result_df = queries.near_duplicate_components(spark, sample_folder)
    assert_matches_sql(
        result_df, queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL, sample_folder
    )


@pytest.mark.parametrize(
    ("query", "spans_of", "kinds"),
    [
        (queries.secret_findings, brute_force.secret_spans, "assign access hex"),
        (
            queries.personal_data_findings,
            brute_force.personal_spans,
            "email ip card phone",
        ),
    ],
)
def test_span_reports(spark, sample_folder, texts, query, spans_of, kinds):
    def build_expected_row(doc_id: int) -> tuple:
        spans = spans_of(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds.split()]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert sorted(query(spark, sample_folder).collect()) == list(
        map(build_expected_row, texts)
    )


def test_token_file_index(spark, sample_folder, texts):
    expected, start = [], 0
    encoded = brute_force.encode_texts(texts.values(), queries.FILE_TOKENIZER)
    for doc_id, ids in zip(texts, encoded, strict=True):
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(queries.token_file_index(spark, sample_folder).collect()) == expected


def test_packed_pieces(spark, sample_folder, texts):
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    encoded = brute_force.encode_texts(texts.values(), queries.PACKING_TOKENIZER)
    ids_by_doc = dict(zip(texts, encoded, strict=True))
    total_tokens = sum(map(len, encoded))
    assert all(
        piece.ids_crc32
        == checksum(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert 2048 * len({piece.sequence_id for piece in pieces}) < 1.01 * total_tokens


def test_url_verdicts(spark, sample_folder):
    verdicts = (
        queries.url_verdicts(spark, sample_folder).filter("rule IS NULL").collect()
    )
    blocked_words = ("casino", "bets", "pills", "adult", "ads", "spam")
    blocked_hosts = {row.host for row in verdicts if row.verdict == "block"}
    assert blocked_hosts == {
        row.host for row in verdicts if any(word in row.host for word in blocked_words)
    }


def test_toxicity_scores(spark, sample_folder):
    labels = dict(query_duckdb(sample_folder, "SELECT doc_id, toxic FROM labels"))
    predictions = queries.toxicity_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    label_pred_pairs = [
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    ]
    assert label_pred_pairs.count((1, 1)) > 2 * label_pred_pairs.count((1, 0))
    assert label_pred_pairs.count((0, 0)) > 40 * label_pred_pairs.count((0, 1))


def test_quality_verdicts(spark, sample_folder):
    labels = dict(query_duckdb(sample_folder, "SELECT doc_id, quality FROM labels"))
    verdicts = (
        queries.quality_verdicts(spark, sample_folder)
        .filter("NOT base_failed")
        .collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in verdicts if row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.99


def test_language_predictions(spark, sample_folder):
    languages = dict(query_duckdb(sample_folder, "SELECT doc_id, lang FROM documents"))
    predictions = (
        queries.language_predictions(spark, sample_folder).filter("held_out").collect()
    )
    held_out_ids = {
        doc_id for doc_id in languages if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    assert {row.doc_id for row in predictions} == held_out_ids
    assert (
        np.mean([row.lang_pred == languages[row.doc_id] for row in predictions]) > 0.98
    )
