"""Brute-force reference implementations used to verify the text operators."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from lakeferry.llm.common.tokenizing import read_tokenizer_definition

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def build_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    )
    detectors = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return _find_spans(text, detectors)


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_card_number(match: re.Match) -> bool:
        doubled = [sum(divmod(digit * 2, 10)) for digit in get_digits(match)[-2::-2]]
        return (
            14 <= len(get_digits(match)) <= 19
            and sum(doubled + get_digits(match)[::-2]) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(get_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, detectors)


def compute_contamination(
    texts: Mapping[int, str | None], items: Iterable[tuple], ngram_size: int = 10
) -> dict[int, tuple[int, int, list[str]]]:
    """Return each document's word count, matched word count and matching benchmark item IDs."""
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for ngram in build_ngrams(words, min(ngram_size, len(words))) if words else []:
            ngram_index.setdefault(ngram, set()).add(item_id)
    lengths, results = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(build_ngrams(words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram] - {None}
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids)),
        )
    return results


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    counts = Counter(build_ngrams(words, 5))
    repeat_starts = [
        start for start, ngram in enumerate(build_ngrams(words, 5)) if counts[ngram] > 1
    ]
    repeated_word_count = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 10 or 100 * repeated_word_count > 20 * len(words),
    )


def encode_texts(texts: Iterable[str | None], tokenizer: str) -> list[list[int]]:
    encoder = Tokenizer.from_str(read_tokenizer_definition(tokenizer))
    encodings = encoder.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = spaced_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return set(build_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_connected_components(
    texts: Mapping[int, str | None], shingle_size: int, min_jaccard_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the minimum ID in its connected component."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= min_jaccard_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    }


def compute_numerical_gradient(
    loss: Callable[[], float], weights: np.ndarray
) -> np.ndarray:
    """Estimate the gradient of ``loss`` with respect to ``weights`` using finite differences."""
    gradient = np.zeros_like(weights)
    base_loss = loss()
    for index in np.ndindex(weights.shape):
        weights[index] += 1e-6
        gradient[index] = (loss() - base_loss) / 1e-6
        weights[index] -= 1e-6
    return gradient


def _find_spans(text: str | None, detectors: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in detectors.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
