"""Tests for the conditional random field (CRF), base quality rules and quality filtering."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from lakeferry.llm.methods.crf import ChainCrf
from lakeferry.llm.quality import assess_quality, filter_by_quality, train_line_labeller
from lakeferry.runtime.fanout import to_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_prose,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, quality int"
SENTENCE = "Rain fell all night, and by morning the river had covered the lower road."
MENU = "Home | News | Shop | Contact"


def generate_menu(rng: random.Random) -> str:
    return "\n".join(
        " | ".join(generate_prose(rng, 6).split()) for _ in range(rng.randint(3, 9))
    )


def compute_path_score(model: ChainCrf, features: np.ndarray, labels) -> float:
    return features @ model.weights @ labels + sum(
        model.transitions[pair] for pair in pairwise(labels)
    )


@pytest.fixture(scope="module")
def labeller(spark) -> ChainCrf:
    rng = random.Random(0)
    texts = {
        n: generate_prose(rng, 80) if n % 4 else generate_menu(rng) for n in range(200)
    } | {200: None}
    labels = [*[(n, int(n % 4 > 0)) for n in texts], (0, 0), (1, None), (None, 1)]
    return train_line_labeller(
        documents(spark, texts), to_dataframe(spark, labels, LABELS_SCHEMA), 150
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    bounds = np.cumsum([0, 3, 0, 1, 8, 5, 8])
    features = rng.normal(size=(bounds[-1], 3))
    decoded = model.decode(features, bounds)
    for start, end in pairwise(bounds):
        paths = product([0, 1], repeat=end - start)
        scores = {
            path: compute_path_score(model, features[start:end], path) for path in paths
        }
        assert tuple(decoded[start:end]) == max(scores, key=scores.get)


def test_crf_gradients_match_numerical_gradients():
    rng = np.random.default_rng(0)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(5, 3))
    labels = (1, 1, 0, 1, 0)

    def compute_loss() -> float:
        scores = [
            compute_path_score(model, features, path)
            for path in product([0, 1], repeat=5)
        ]
        return np.logaddexp.reduce(scores) - compute_path_score(model, features, labels)

    gradients = model.gradients(features[:, None], np.array(labels)[:, None])
    for weights, gradient in zip(
        [model.weights, model.transitions], gradients, strict=True
    ):
        assert gradient == pytest.approx(
            brute_force.compute_numerical_gradient(compute_loss, weights), abs=1e-5
        )


def test_base_metrics_match_brute_force(spark, labeller):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "é\t", "\n", "\r\n", " ", "<#> ", "\u00a0"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)
    ]
    threshold_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *random_texts, *random_texts[:9], threshold_text])
    )
    quality_df = assess_quality(documents(spark, texts), labeller)
    actual = {row.doc_id: row[1:7] for row in quality_df.collect()}
    assert actual == {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in texts.items()
    }


def test_keeps_held_out_prose_and_drops_boilerplate(spark, labeller):
    rng = random.Random(1)
    good_rows = [
        *[(n, generate_prose(rng, 50)) for n in range(50)],
        *[(None, SENTENCE)] * 2,
    ]
    bad_rows = [
        *[(n, generate_menu(rng)) for n in range(50)],
        (1, None),
        (2, "Too short."),
    ]
    filtered_df = filter_by_quality(documents(spark, good_rows + bad_rows), labeller)
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(good_rows)
    assert_other_columns_preserved(filtered_df)


def test_labels_each_line_and_filters_by_content_share(spark, labeller):
    rng = random.Random(0)
    article = [" ".join(generate_prose(rng, 12).split()) for _ in range(3)]
    page = [MENU, *article, generate_menu(rng), generate_menu(rng)]
    texts = {1: f"{MENU}\n\n{SENTENCE}", 2: "\n".join(page)}
    first, second = sorted(assess_quality(documents(spark, texts), labeller).collect())
    assert (first.is_content, first.content_share, first.kept) == (
        [False, True],
        60 / 82,
        True,
    )
    assert second.is_content[:5] == [False, True, True, True, False] and not second.kept


def test_accepts_per_line_labels(spark):
    corpus_df = documents(spark, {n: f"{MENU}\n{SENTENCE}" for n in range(20)})
    labels_df = to_dataframe(
        spark, [(n, [1, 0]) for n in range(20)], "doc_id long, quality array<int>"
    )
    assert assess_quality(
        corpus_df, train_line_labeller(corpus_df, labels_df)
    ).first().is_content == [1, 0]


def test_only_base_rules_apply_without_training_data(spark):
    labeller = train_line_labeller(
        documents(spark, []), to_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert assess_quality(documents(spark, []), labeller).isEmpty()
    filtered_df = filter_by_quality(
        documents(spark, {1: generate_menu(random.Random(0)), 2: MENU}), labeller
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
