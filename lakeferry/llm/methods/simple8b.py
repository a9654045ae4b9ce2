"""Simple-8b compression (Anh and Moffat, 2010): pack as many IDs as fit into each 64-bit word.

The top four bits of a word select how the remaining 60 are divided into equal-width slots, with the
first ID in the lowest bits. A slot of all ones is an *escape*: the ID did not fit and is the next
entry in a list of uncompressed 32-bit IDs. This keeps a rare large ID from widening adjacent slots.

Each block of IDs starts a new word, and offsets record where its words and escapes begin. Any range
of blocks can therefore be decoded independently, in a single vectorized pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lakeferry.llm.common.arrays import concat_ranges

# IDs per word and bits per ID for each of the 16 selectors. The first two encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

BLOCK_IDS = 1024
PAYLOAD_BITS = np.uint64(60)

_BIT_MASKS = (np.uint64(1) << WIDTHS) - np.uint64(1)
_COMMON_MULTIPLE = int(np.lcm.reduce(COUNTS))


class EncodedIds(NamedTuple):
    """``size`` encoded IDs. Each offset array has one entry per block plus a final end offset."""

    size: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit IDs with Simple-8b."""
    best_selectors = _choose_selectors(ids)
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    word_starts = _find_word_starts(best_selectors, block_offsets)
    selectors = best_selectors[word_starts]
    counts = np.diff(word_starts, append=len(ids))
    shifts, masks = _slot_shifts_and_masks(selectors, counts)
    escaped = np.flatnonzero((ids >= masks) & (ids > 0))
    words = np.bitwise_or.reduceat(np.minimum(ids, masks) << shifts, word_starts)
    words |= selectors.astype(np.uint64) << PAYLOAD_BITS
    offsets = np.searchsorted(word_starts, block_offsets), np.searchsorted(
        escaped, block_offsets
    )
    return EncodedIds(len(ids), *offsets, words, ids[escaped])


def decode(encoded: EncodedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the IDs at positions ``[start, stop)``, unpacking only the blocks that contain them."""
    stop = encoded.size if stop is None else stop
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    offsets = encoded.word_offsets[start_block : stop_block + 1]
    words = encoded.words[offsets[0] : offsets[-1]]
    selectors = (words >> PAYLOAD_BITS).view(np.int64)
    counts = COUNTS[selectors]
    block_sizes = np.minimum(
        BLOCK_IDS, encoded.size - BLOCK_IDS * np.arange(start_block, stop_block)
    )
    unused_slots = np.add.reduceat(counts, offsets[:-1] - offsets[0]) - block_sizes
    counts[offsets[1:] - offsets[0] - 1] -= unused_slots
    shifts, masks = _slot_shifts_and_masks(selectors, counts)
    slots = (np.repeat(words, counts) >> shifts) & masks
    escapes = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    slots[(slots == masks) & (slots > 0)] = escapes
    return slots[
        start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS
    ].astype(np.uint32)


def _choose_selectors(ids: np.ndarray) -> np.ndarray:
    """Choose the selector that minimizes bits per ID for a word starting at each position."""
    needed_bits = np.zeros(len(ids) + COUNTS[0], np.uint8)
    needed_bits[1 : len(ids) + 1] = np.frexp(ids + 1.0)[1] * (ids > 0)
    min_cost = np.full(len(ids), np.iinfo(np.uint32).max, np.uint32)
    for selector, (count, width) in enumerate(
        zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)
    ):
        # The cumulative sums wrap at 256, but differences over at most 240 positions stay exact.
        cum_escapes = np.cumsum(needed_bits > width, dtype=np.uint8)
        escape_counts = cum_escapes[count : count + len(ids)] - cum_escapes[: len(ids)]
        half_word_cost = len(COUNTS) * _COMMON_MULTIPLE // count
        escape_cost = half_word_cost if width else half_word_cost * _COMMON_MULTIPLE
        cost = escape_counts * np.uint32(escape_cost) + np.uint32(
            2 * half_word_cost + selector
        )
        np.minimum(min_cost, cost, out=min_cost)
    return min_cost % len(COUNTS)


def _find_word_starts(
    best_selectors: np.ndarray, block_offsets: np.ndarray
) -> np.ndarray:
    """Return the index of each word's first ID, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(best_selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_word_start)


def _slot_shifts_and_masks(
    selectors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shifts = np.repeat(WIDTHS[selectors], counts) * concat_ranges(0, counts).view(
        np.uint64
    )
    return shifts, np.repeat(_BIT_MASKS[selectors], counts)
