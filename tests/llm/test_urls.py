"""Tests for URL rules, lexical features and the boosted tree classifier. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import urls
from lakeferry.llm.queries import URL_RULES
from lakeferry.runtime.fanout import to_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, collect_as_dict

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def pages(spark, rows):
    return with_conflicting_columns(
        to_dataframe(spark, rows, "page_id long, url string")
    )


def examples(seed: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs. Blocked URLs have exactly one of: random host, many parameters, suspicious TLD."""
    rng, rows = random.Random(seed), []
    for spam_signal in rng.choices(["host", "parameters", "suffix", None, None], k=400):
        host = (
            f"{rng.getrandbits(64):x}"
            if spam_signal == "host"
            else rng.choice(["news", "shop"])
        )
        tld = "xyz" if spam_signal == "suffix" else rng.choice(["net", "edu", "biz"])
        query = "&".join(
            ["a=b"] * rng.randint(*((5, 8) if spam_signal == "parameters" else (0, 2)))
        )
        rows.append(
            (f"http://{host}.{tld}/{rng.randrange(9_999)}?{query}", bool(spam_signal))
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> urls.UrlModel:
    rows = [*examples(1), *examples(1)[:9], (None, True), ("http://a.net/", None)]
    labelled_df = with_conflicting_columns(
        to_dataframe(spark, rows, LABELLED_URLS_SCHEMA)
    )
    return urls.train_url_model(labelled_df, max_examples=300, trees=4)


def test_model_classifies_held_out_urls(spark, model):
    held_out = examples(2)
    classified_df = urls.classify_urls(
        pages(spark, enumerate(url for url, _ in held_out)), [], model
    )
    verdicts = collect_as_dict(classified_df, "page_id", "verdict")
    assert (
        sum((verdicts[n] == "block") == row[1] for n, row in enumerate(held_out)) >= 392
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    expected = {
        "http://org/": ("org", "/", "org/", "allow"),
        "http://A.Example.ORG/es/X?y#z": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://É.com/de/\n://b.org/": ("É.com", "/de/\n://b.org/", "com/de/", "block"),
        "http://a.com/fr/"
        + "x" * 99_999: ("a.com", "/fr/" + "x" * 99_999, "com/fr/", "allow"),
    }
    classified_df = urls.classify_urls(
        pages(spark, enumerate(expected)), URL_RULES, model
    )
    assert [row[1:5] for row in sorted(classified_df.collect())] == list(
        expected.values()
    )


def test_falls_back_to_model_score_when_no_rule_matches(spark, model):
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "a.org/"),
        (3, "s://a.org?/"),
        (4, "s://org:8/"),
    ]
    verdicts = urls.classify_urls(pages(spark, rows), URL_RULES, model).collect()
    assert to_multiset(row[:3] for row in verdicts) == to_multiset(
        [
            (1, "", ""),
            (1, "", ""),
            (None, "", ""),
            (2, "", ""),
            (3, "a.org", ""),
            (4, "org:8", "/"),
        ]
    )
    assert all(row.rule is None for row in verdicts)
    assert all((row.verdict == "block") == (row.block_score > 0.5) for row in verdicts)


@pytest.mark.parametrize("labelled", [[], [("http://a.net/", False)]])
def test_model_trained_without_blocked_examples_allows_urls(spark, labelled):
    model = urls.train_url_model(
        to_dataframe(spark, labelled, LABELLED_URLS_SCHEMA), trees=2
    )
    classified_df = urls.classify_urls(pages(spark, [(1, "http://b.xyz/")]), [], model)
    assert classified_df.first().verdict == "allow"
    assert urls.classify_urls(pages(spark, []), URL_RULES, model).isEmpty()


def test_lexical_features(spark):
    features = urls.lexical_features(F.lit("12?a&b#&"), F.lit("a-1."), F.lit("/x//y/"))
    row = spark.range(1).withColumns(features).first()
    assert (row.path_depth, row.parameters, row.host_hyphens) == (2, 2, 1)
    assert (row.url_digit_ratio, row.url_entropy, row.host_entropy) == (0.25, 2.75, 2.0)


def test_url_labelling_matches_only_whole_words_in_host(spark):
    expected = {"s://big-casino.net": True, "s://roads.net/casino": False, None: False}
    labelled_df = urls.label_by_host_words(pages(spark, enumerate(expected)))
    assert [row.blocked for row in labelled_df.collect()] == list(expected.values())
