"""A suffix array over integer symbols with vectorized multi-pattern search.

The symbol 0 is a *sentinel*: it matches nothing, not even itself. A text must end with one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from lakeferry.llm.common.arrays import concat_ranges, run_start_mask

SENTINEL = 0


class Matches(NamedTuple):
    """Query substrings of ``length`` at ``starts``, matching suffix ranks ``[low, high)``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix array of a text. ``order`` holds the start positions of the sorted suffixes."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.order = _sort_suffixes(text)

    def search(self, query: np.ndarray, min_lengths: np.ndarray) -> Iterator[Matches]:
        """Binary-search all suffixes of ``query`` at once, extending by one symbol per iteration.

        A suffix is reported at every matching length from its minimum length onward. It is pruned
        early once the preceding suffix covers all its occurrences, since its own matches are then
        only suffixes of longer matches.
        """
        starts = np.arange(len(query))
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.text))
        for length in count(1):
            can_extend = query[starts + length - 1] != SENTINEL
            starts = starts[can_extend]
            low = low[can_extend]
            high = high[can_extend]
            if not len(starts):
                return
            previous_counts = high - low
            low, high = self._narrow(low, high, length - 1, query[starts + length - 1])
            is_subsumed = np.append(
                False,
                (np.diff(starts) == 1) & (previous_counts[1:] == (high - low)[:-1]),
            )
            is_active = (high > low) & ~(is_subsumed & (length > min_lengths[starts]))
            starts = starts[is_active]
            low = low[is_active]
            high = high[is_active]
            long_enough = length >= min_lengths[starts]
            yield Matches(
                length, starts[long_enough], low[long_enough], high[long_enough]
            )

    def _narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range with a common prefix of length ``depth`` to the given next symbol."""
        lows, first_indices = np.unique(low, return_index=True)
        sizes = high[first_indices] - lows
        keys = (
            np.repeat(lows << 32, sizes)
            | self.text[self.order[concat_ranges(lows, sizes)] + depth]
        )
        shift = low - np.searchsorted(keys, low << 32)
        targets = (low << 32) | symbols
        return shift + np.searchsorted(keys, targets), shift + np.searchsorted(
            keys, targets, "right"
        )


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    keys = np.sort((text.astype(np.int64) << 32) | np.arange(len(text)))
    order, keys = keys & 0xFFFFFFFF, keys >> 32
    is_run_start = run_start_mask(keys) | (keys == SENTINEL)
    pending = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    prefix_length = 1
    while True:
        ranks[order[pending]] = np.maximum.accumulate(
            np.where(is_run_start, pending, 0)
        )
        pending = pending[~(is_run_start & np.append(is_run_start[1:], True))]
        if not len(pending):
            return order
        tied = order[pending]
        keys = (ranks[tied] << 32) | ranks[tied + prefix_length]
        sort_indices = np.argsort(keys)
        order[pending], is_run_start = tied[sort_indices], run_start_mask(
            keys[sort_indices]
        )
        prefix_length *= 2
