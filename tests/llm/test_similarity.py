"""Tests that the Jaccard join finds the same connected components as an all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeferry.llm import similarity
from lakeferry.llm.methods import prefix_filter
from lakeferry.llm.similarity import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from lakeferry.runtime import joins
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_prose,
)
from tests.support import to_multiset, collect_as_dict, configured


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_prose(rng, rng.randint(0, 2)).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Texts with near-threshold clusters, an edit chain, a shared passage, duplicates and edge cases."""
    rng = random.Random(0)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "again " * 9,
        generate_prose(rng, 150),
    ]
    for _ in range(25):
        corpus.append(edited(rng, corpus[-1], 2))
    for num_words in (12, 50, 90, 400):
        original = generate_prose(rng, num_words)
        corpus += [
            edited(rng, original, rng.randint(0, 2 + num_words // 40))
            for _ in range(45)
        ]
    passage = generate_prose(rng, 70)
    corpus += [f"{generate_prose(rng, rng.randrange(30))} {passage}" for _ in range(50)]
    return dict(zip(rng.sample(range(-500, 2**40), len(corpus)), corpus, strict=True))


@pytest.mark.parametrize(
    ("rule", "broadcast_limit"),
    [(SimilarityConfig(4, 85), 10**7), (SimilarityConfig(5, 80, tile_tokens=6_000), 0)],
    ids=["one tile a crowd", "many tiles and no broadcasts"],
)
def test_components_match_brute_force(spark, texts, rule, broadcast_limit):
    with configured(spark, {joins.BROADCAST_LIMIT_SETTING: broadcast_limit}):
        result = find_near_duplicates(documents(spark, texts), rule)
    expected = brute_force.find_connected_components(texts, rule.width, rule.percent)
    assert {row[0]: row[1:] for row in result.members.collect()} == expected
    for *pair, jaccard in result.links.collect():
        left, right = (
            brute_force.shingles(texts[doc_id], rule.width) for doc_id in pair
        )
        assert jaccard == len(left & right) / len(left | right) >= rule.percent / 100


def test_salting_hot_keys_preserves_components(spark, texts, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_PROBE_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        members = find_near_duplicates(documents(spark, texts)).members.collect()
    assert {
        row[0]: row[1:] for row in members
    } == brute_force.find_connected_components(texts, 5, 80)


def test_every_link_option_counts_all_similar_pairs(spark, texts):
    shingle_sets = [brute_force.shingles(text, 5) for text in texts.values()]
    match_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets)
        for a in shingle_sets
    ]
    expected = [
        count - 1 if shingles else 0
        for shingles, count in zip(shingle_sets, match_counts, strict=True)
    ]
    config = SimilarityConfig(every_link=True, tile_tokens=9_000)
    actual = collect_as_dict(
        find_near_duplicates(documents(spark, texts), config).members,
        "doc_id",
        "n_links",
    )
    assert actual == dict(zip(texts, expected, strict=True))


@given(
    st.lists(st.sets(st.integers(0, 13), min_size=1), min_size=1, max_size=25),
    st.sampled_from([30, 50, 80, 100]),
    st.randoms(),
)
def test_prefix_filter_preserves_components_for_any_valid_match_count(
    token_sets, percent, rng
):
    tokens = np.concatenate(list(map(sorted, token_sets)))
    sizes = np.array(list(map(len, token_sets)))
    max_matches = prefix_filter.most_matches(sizes, percent).tolist()
    required_matches = np.array([rng.randint(1, limit) for limit in max_matches])
    roots = np.arange(len(token_sets))
    for *pair, _ in list(
        prefix_filter.find_similar_pairs(
            tokens, sizes, required_matches, roots, percent
        )
    ):
        roots[roots == roots[pair].max()] = roots[pair].min()
    texts = {
        index: " ".join(map(str, token_set))
        for index, token_set in enumerate(token_sets)
    }
    expected = brute_force.find_connected_components(texts, 1, percent)
    assert roots.tolist() == [root for _, root in expected.values()]


def test_similarity_threshold_is_inclusive(spark):
    specs = {1: ("a", 20), 2: ("a", 17), 3: ("b", 20), 4: ("b", 16)}
    texts = {
        n: " ".join(f"{prefix}{k}" for k in range(size))
        for n, (prefix, size) in specs.items()
    }
    members_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(1, 85)
    ).members
    assert sorted(members_df.collect()) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 20, 3),
        (4, 16, 4),
    ]


def test_deduplication_keeps_lowest_id_and_unmatchable_rows(spark):
    first, second = (generate_prose(random.Random(seed), 80) for seed in (1, 2))
    expected_rows = [
        (1, first),
        (1, first),
        (None, first),
        (5, None),
        (6, None),
        (7, ""),
        (8, "other"),
    ]
    duplicate_rows = [
        (2, f"{first} more"),
        (2, second),
        (3, f"{second} more"),
        (4, first.upper()),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows)
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected_rows
    )
    assert_other_columns_preserved(deduplicated_df)


def test_repeated_rows_are_deduplicated_before_tile_join(spark, monkeypatch):
    row_counts = []
    original_join_tiles = similarity._join_tiles

    def spy_join_tiles(assignments_df, *args):
        row_counts.append(assignments_df.count())
        return original_join_tiles(assignments_df, *args)

    monkeypatch.setattr(similarity, "_join_tiles", spy_join_tiles)
    text = generate_prose(random.Random(0), 80)
    result = find_near_duplicates(
        documents(spark, [(1, text)] * 500 + [(2, f"{text} more")])
    )
    assert to_multiset(result.members.select("doc_id", "component_id")) == to_multiset(
        [(1, 1)] * 500 + [(2, 1)]
    )
    assert row_counts == [2]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).members.isEmpty()
