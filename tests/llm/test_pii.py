"""Tests for regex-based and contextual PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import random

import pytest

from lakeferry.llm.pii import (
    CONTEXTUAL,
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from lakeferry.runtime.fanout import to_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    collect_spans_by_id,
)
from tests.support import to_multiset

PHONES = [f"+1 555 010 {number:04}" for number in range(40)]
LOCAL_NUMBERS = [f"555-01{number:02}" for number in range(30)]


@pytest.fixture(scope="module")
def letters() -> dict[int, str]:
    """Texts where 'ring' precedes seed and unseen numbers, 'fax' only unseen ones, and 'the' any word."""
    texts = [f"Please ring {number} today" for number in [*PHONES * 9, *LOCAL_NUMBERS]]
    texts += [f"Our fax: {number}." for number in [*LOCAL_NUMBERS, "(020) 555 999"]]
    texts += [f"the cat, the dog and the {number}" for number in PHONES]
    texts += ["We shipped the AB-12345 model", "Please ring tomorrow or ring 12"]
    texts += ["seen near 10.0.0.1"] * 50 + ["seen near XY-98765"]
    return dict(enumerate(texts))


def collect_contextual_matches(findings_df, texts) -> set[str]:
    spans = collect_spans_by_id(findings_df)
    return {
        texts[doc_id][start:end]
        for doc_id in spans
        for kind, start, end in spans[doc_id]
        if kind == CONTEXTUAL
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "1",
        "0255",
        "256",
        "b.c",
        "1.2.3",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555 010", "x@y.z"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(600)]
    edge_cases = [
        "a@b.c_d@e.f",
        "9" * 30 + ".1.1.1",
        "1 " * 40_000,
        "a@b" + ".c" * 40_000,
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS[:-2], *random_texts, *edge_cases, "é 1.1.1.1 " * 5_000]
        )
    )
    spans_by_id = collect_spans_by_id(find_personal_data(documents(spark, texts)))
    seed_spans = {
        doc_id: [span for span in spans if span[0] != CONTEXTUAL]
        for doc_id, spans in spans_by_id.items()
    }
    assert seed_spans == {
        doc_id: brute_force.personal_spans(text) for doc_id, text in texts.items()
    }


def test_patterns_learned_from_seeds_find_unseen_identifiers(spark, letters):
    findings_df = find_personal_data(
        documents(spark, letters), settings=BootstrapConfig(turns=1)
    )
    assert collect_contextual_matches(findings_df, letters) == set(LOCAL_NUMBERS)


def test_discovered_identifiers_bootstrap_new_patterns(spark, letters):
    findings_df = find_personal_data(documents(spark, letters))
    assert collect_contextual_matches(findings_df, letters) == {
        *LOCAL_NUMBERS,
        "(020) 555 999",
    }


def test_known_identifiers_are_used_as_seeds(spark):
    texts = {number: f"badge EMP-{number:04}" for number in range(12)}
    known_df = to_dataframe(
        spark, [(text[6:],) for text in list(texts.values())[:10]], "instance string"
    )
    assert (
        len(
            collect_contextual_matches(
                find_personal_data(documents(spark, texts), known_df), texts
            )
        )
        == 12
    )


def test_returns_one_result_per_input_row(spark):
    rows = [(1, "a@b.cd"), (1, "a@b.cd"), (1, "x" * 2_000_000), (None, "1.1.1.1")]
    findings_df = find_personal_data(documents(spark, rows)).select(
        "doc_id", "spans.kind"
    )
    assert to_multiset(findings_df) == to_multiset(
        [(1, ["email"]), (1, ["email"]), (1, []), (None, ["ip"])]
    )


def test_redacts_seeds_and_discovered_identifiers_in_duplicate_rows(spark, letters):
    rows = [(-1, "é a@b.cd or 555-0107!")] * 2 + [
        (-1, "plain"),
        (-2, None),
        (None, "1.1.1.1"),
    ]
    redacted_df = redact_personal_data(documents(spark, [*letters.items(), *rows]))
    expected = [(-1, "é [REDACTED] or [REDACTED]!")] * 2 + [
        *rows[2:4],
        (None, "[REDACTED]"),
    ]
    assert to_multiset(
        redacted_df.filter("nvl(doc_id, -1) < 0").select("doc_id", "text")
    ) == to_multiset(expected)
    assert redacted_df.count() == len(letters) + len(rows)
    assert_other_columns_preserved(redacted_df)


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
