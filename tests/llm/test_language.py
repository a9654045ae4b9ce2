"""Tests for the bidirectional GRU and language identification."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeferry.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from lakeferry.llm.methods.gru import PAD, BiGru
from lakeferry.runtime.fanout import to_dataframe
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.support import to_multiset

# The first two languages have identical character frequencies and differ only in character order.
SYLLABLES_BY_LANGUAGE = {
    "forth": "tak rem sol",
    "back": "kat mer los",
    "far": "語 ñé жи",
}
EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture
def network() -> BiGru:
    weights = BiGru.random(2, 3, np.random.default_rng(0)).parameters
    return BiGru(*(values.astype(float) for values in weights))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    languages = ["forth"] * 300 + ["back"] * 30 + ["far"] * 5
    rows = [
        (generate_prose(rng, 60, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in languages
    ]
    rows += [*rows[:1] * 200, (None, "lost"), ("123", "lost"), ("text", None)]
    examples_df = with_conflicting_columns(to_dataframe(spark, rows, EXAMPLES_SCHEMA))
    return train_language_model(examples_df, max_examples=45, steps=120)


def test_backpropagation_matches_numerical_gradients(network):
    symbols = np.array([[1, 2], [3, 1], [2, PAD], [1, PAD]])
    labels = np.array([2, 0])

    def compute_loss() -> float:
        return -np.log(network.label(symbols)[:, labels, [0, 1]][symbols != PAD]).mean()

    gradients = network.gradients(symbols, labels)
    for weights, gradient in zip(network.parameters, gradients, strict=True):
        assert gradient == pytest.approx(
            brute_force.compute_numerical_gradient(compute_loss, weights), abs=1e-5
        )


def test_gru_uses_bidirectional_context_and_ignores_padding(network):
    probabilities = network.label(
        np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9], [PAD] * 3])
    )
    assert len({tuple(middle) for middle in probabilities[1].T}) == 3
    assert probabilities[:3, :, :1] == pytest.approx(
        network.label(np.array([[1], [2], [3]]))
    )
    assert not probabilities[3].any()


def test_identifies_held_out_texts_including_rare_language(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES_BY_LANGUAGE) * 30
    texts = dict(
        enumerate(
            generate_prose(rng, rng.randint(4, 90), SYLLABLES_BY_LANGUAGE[lang])
            for lang in languages
        )
    )
    predictions = sorted(identify_languages(documents(spark, texts), model).collect())
    assert model.languages == sorted(SYLLABLES_BY_LANGUAGE)
    assert [row.lang_pred for row in predictions] == languages
    assert all(row.score == max(row.probabilities) <= 1 for row in predictions)


def test_pools_probabilities_over_entire_long_text(spark, model):
    rng = random.Random(2)
    text = generate_prose(rng, 10_000, SYLLABLES_BY_LANGUAGE["forth"]) + generate_prose(
        rng, 30_000, SYLLABLES_BY_LANGUAGE["back"]
    )
    prediction = identify_languages(documents(spark, {1: text}), model).first()
    assert prediction.probabilities == pytest.approx([0.75, 0, 0.25], abs=0.03)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, "12 😀 ?! \u0301")]
    predictions_df = identify_languages(documents(spark, rows), model).drop(
        "probabilities"
    )
    assert to_multiset(predictions_df) == to_multiset(
        (doc_id, "und", 0.0) for doc_id, _ in rows
    )


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), ([("a", "one")], ("one", 1))]
)
def test_fewer_than_two_languages(spark, examples, expected):
    model = train_language_model(to_dataframe(spark, examples, EXAMPLES_SCHEMA))
    assert (
        identify_languages(documents(spark, {1: "text"}), model).first()[1:3]
        == expected
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
