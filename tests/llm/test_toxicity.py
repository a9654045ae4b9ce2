"""Tests for the label model and weakly supervised toxicity classifier. All toxic text is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm.methods.label_model import fit_label_model
from lakeferry.llm.toxicity import (
    LexiconVoter,
    TermBlock,
    score_toxicity,
    train_toxicity_model,
)
from lakeferry.runtime.fanout import to_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_as_dict

LABELS_SCHEMA = "doc_id long, toxic int"


def test_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    accuracies = [0.9, 0.85, 0.8, 0.75, 0.7]
    votes = [
        true_labels ^ (rng.random(len(true_labels)) > accuracy)
        for accuracy in accuracies
    ]
    correlated_votes = votes[4] ^ (rng.random(len(true_labels)) > 0.98)
    vote_matrix = np.column_stack([*votes, correlated_votes]).astype(int)
    vote_patterns, counts = np.unique(vote_matrix, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.full(len(vote_patterns), np.nan))
    assert model.accuracies[:5] == pytest.approx(accuracies, abs=0.02)
    assert model.dependencies[4, 5] > 0.4 > 100 * model.dependencies[0, 1]
    base_posterior, correlated_posterior = model.posterior(
        np.array([[1, 0, 0, 1, 1, 0], [1, 0, 0, 1, 1, 1]])
    )
    assert correlated_posterior == pytest.approx(base_posterior, abs=0.1)


def test_lexicon_counts_distinct_words_not_matching_stems():
    padding = " ".join(f"w{number}" for number in range(30))
    texts = ["zorgish zorgish", "zorgish zorgy", f"zorgish zorgy {padding}", ""]
    voter = LexiconVoter("zorg", ["zor*", "zorg*", "zorgish"], least=2, least_share=0.1)
    assert voter.vote(TermBlock(pa.array(texts))).tolist() == [
        False,
        True,
        False,
        False,
    ]


def test_learns_out_of_lexicon_terms_from_labels_despite_duplicates(spark):
    rng = random.Random(0)
    slurs = [f"zorg{suffix}" for suffix in "abcdefghijkl"]
    texts = {
        n: " ".join([generate_prose(rng, 60), *rng.sample(slurs, 3 * (n % 5 == 0))])
        for n in range(600)
    }
    duplicates = {1_000 + n: f"innocent bystander {texts[0]}" for n in range(100)}
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [(n, 1) for n in duplicates]
    labels += [(0, 0), (None, 1), (301, None), (9_999, 1)]
    edge_case_rows = [(None, "x"), (1, texts[1]), (2, None)]
    corpus_df = documents(spark, [*texts.items(), *duplicates.items(), *edge_case_rows])
    model = train_toxicity_model(
        corpus_df, to_dataframe(spark, labels, LABELS_SCHEMA), max_examples=500
    )
    eval_texts = {
        -1: "innocent bystander",
        -2: f"{generate_prose(rng, 30_000)} ZORGX zorgy zorga",
    }
    scores = collect_as_dict(
        score_toxicity(documents(spark, texts | eval_texts), model), "doc_id", "score"
    )
    assert {n for n in range(300, 600) if scores[n] >= 0.7} == set(range(300, 600, 5))
    assert scores[-1] < 0.3 and scores[-2] >= 0.7


def test_classifier_generalizes_beyond_voters_without_labels(spark):
    rng = random.Random(0)
    toxic_words = ["idiot", "loser", "scum", "bastard", "numpty", "numpty"]
    texts = {
        n: " ".join(
            [generate_prose(rng, 40), *rng.sample(toxic_words, 4 * (n % 4 == 0))]
        )
        for n in range(400)
    }
    model = train_toxicity_model(
        documents(spark, texts), to_dataframe(spark, [], LABELS_SCHEMA)
    )
    rows = [(-1, "numpty"), (-1, "numpty"), *[(None, text) for text in EDGE_CASE_TEXTS]]
    scores = [
        row.score for row in score_toxicity(documents(spark, rows), model).collect()
    ]
    assert len(scores) == len(rows)
    assert scores[0] == scores[1] >= 0.7 and all(
        0 < score < 0.1 for score in scores[2:]
    )


def test_ambiguous_stem_is_scored_by_match_count_and_text_length(spark):
    rng = random.Random(0)

    def generate_text(num_words: int, num_toxic_words: int) -> str:
        suffixes = rng.sample(range(10_000), num_toxic_words)
        return " ".join(
            [
                generate_prose(rng, num_words),
                *[f"zorgish{suffix}" for suffix in suffixes],
            ]
        )

    specs = [(60, 4), (60, 3), (60, 1), (1_500, 4), *[(60, 0)] * 16]
    texts = {n: generate_text(*specs[n % 20]) for n in range(1_000)}
    labels_df = to_dataframe(
        spark, [(n, int(n % 20 < 2)) for n in range(900)], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        documents(spark, texts).filter("doc_id < 900"), labels_df
    )
    scores = collect_as_dict(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    held_out_ids = range(900, 1_000)
    assert [n for n in held_out_ids if scores[n] >= 0.7] == [
        n for n in held_out_ids if n % 20 < 2
    ]


def test_label_model_counts_duplicate_rows_once(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{generate_prose(rng, 30)} {'idiot scum' * (n % 4 == 0)}")
        for n in range(40)
    ]
    baseline_model, model_with_duplicates = (
        train_toxicity_model(
            documents(spark, corpus), to_dataframe(spark, [], LABELS_SCHEMA)
        ).label_model
        for corpus in (rows, rows + rows[:1] * 200)
    )
    assert model_with_duplicates.joint == pytest.approx(baseline_model.joint)


def test_empty_input(spark):
    model = train_toxicity_model(
        documents(spark, []), to_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert score_toxicity(documents(spark, {1: "text"}), model).first().score < 0.1
