"""Prefix filtering with multiple required matches (Wang, Li and Feng, 2012).

All sets must use the same token order. A set's *slack* is the number of its tokens that a similar
set can lack, and its *k-prefix* is its first ``slack + k`` tokens. Two similar sets share at least
``k`` tokens of their k-prefixes. A larger ``k`` scans more inverted index entries but leaves fewer
candidate pairs to verify.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lakeferry.llm.common.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
)

MIN_MATCH_LIMIT = 3
TOKENS_PER_EXTRA_MATCH = 40


def min_overlap(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return each set's minimum overlap with a similar set, which is also that set's minimum size."""
    return -(-sizes * threshold_pct // 100)


def indexed_matches(sizes: np.ndarray) -> np.ndarray:
    """Return the ``k`` of the k-prefix used to index each set."""
    return MIN_MATCH_LIMIT + sizes // TOKENS_PER_EXTRA_MATCH


def most_matches(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the largest ``k`` a set can require while all similar sets' k-prefixes are indexed."""
    overlap = min_overlap(sizes, threshold_pct)
    return np.minimum(overlap, indexed_matches(overlap))


def find_similar_pairs(
    tokens: np.ndarray,
    sizes: np.ndarray,
    min_matches: np.ndarray,
    clusters: np.ndarray,
    threshold_pct: int,
    all_pairs: bool = False,
) -> Iterator[tuple[int, int, float]]:
    """Yield pairs of similar sets with their Jaccard similarity.

    ``tokens`` holds the concatenated sorted sets. Each set probes the preceding sets using the
    prefix for its ``min_matches``. Sets in the same cluster are not compared, and unless
    ``all_pairs`` is set, each emitted pair merges two clusters. A group of near-duplicates then
    costs about one verification per set, and the pairs still give the same connected components.
    """
    codes = np.unique(tokens, return_inverse=True)[1]
    offsets = sizes_to_offsets(sizes)
    clusters = clusters.copy()
    overlaps = min_overlap(sizes, threshold_pct)
    index = _PrefixIndex(codes, offsets, sizes - overlaps, min_matches.max())
    in_probe = np.zeros(len(codes), bool)
    for probe in range(1, len(sizes)):
        size_mask = (sizes[:probe] >= overlaps[probe]) & (
            overlaps[:probe] <= sizes[probe]
        )
        candidates = np.flatnonzero(size_mask & (clusters[:probe] != clusters[probe]))
        if not len(candidates):
            continue
        matches = index.matches(probe, min_matches[probe])[candidates]
        order = np.argsort(-matches, kind="stable")
        candidates = candidates[order][
            : np.count_nonzero(matches >= min_matches[probe])
        ]
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes], batch_size = True, 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            is_shared = in_probe[codes[concat_ranges(offsets[batch], sizes[batch])]]
            intersections = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            unions = sizes[batch] + sizes[probe] - intersections
            for i in np.flatnonzero(100 * intersections >= threshold_pct * unions):
                if clusters[batch[i]] != clusters[probe]:
                    yield probe, batch[i], intersections[i] / unions[i]
                    if not all_pairs:
                        clusters[clusters == clusters[probe]] = clusters[batch[i]]
            candidates = candidates[clusters[candidates] != clusters[probe]]
            batch_size = 8 * batch_size
        in_probe[probe_codes] = False


class _PrefixIndex:
    """Inverted index from token to sets, with the smallest ``k`` that puts it in each prefix."""

    def __init__(
        self, codes: np.ndarray, offsets: np.ndarray, slack: np.ndarray, max_k: int
    ):
        self._codes = codes
        self._bounds = offsets
        self._slack = slack
        lengths = np.minimum(slack + max_k, np.diff(offsets))
        prefix_codes = codes[concat_ranges(offsets[:-1], lengths)]
        order = np.argsort(prefix_codes)
        self._tokens = prefix_codes[order]
        self._sets = list_parent_indices(lengths)[order]
        self._levels = concat_ranges(1 - slack, lengths)[order]

    def matches(self, probe: int, k: int) -> np.ndarray:
        """Count the tokens that each set's k-prefix shares with the k-prefix of ``probe``."""
        prefix = self._codes[self._bounds[probe] :][: self._slack[probe] + k]
        low = np.searchsorted(self._tokens, prefix)
        entries = concat_ranges(
            low, np.searchsorted(self._tokens, prefix, "right") - low
        )
        entries = entries[self._levels[entries] <= k]
        return np.bincount(self._sets[entries], minlength=len(self._slack))
