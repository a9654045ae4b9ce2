"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakeferry.llm.common.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
)

NOT_SPACE = rb"[^\x20\x09-\x0D]"
"""Byte class for words delimited only by ASCII whitespace."""

NOT_PUNCTUATION = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
"""Byte class for words in lowercased text: digits, a-z and all non-ASCII bytes."""

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Flattened words for a batch of texts, with per-text offsets in ``bounds``."""

    values: pa.LargeStringArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


class Windows(NamedTuple):
    """Word n-grams: their ``hashes``, first-word indices and per-text offsets (``bounds``)."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets; the inverse of :func:`utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def byte_class_mask(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a regex character class."""
    table = bytearray(256)
    for member in re.findall(byte_class, bytes(range(256))):
        table[ord(member)] = 1
    return np.frombuffer(bytearray(data).translate(table), bool)


def split_words(texts: pa.Array, byte_class: bytes) -> Words:
    """Split texts into maximal runs of ``byte_class``, which must include all bytes above 127."""
    data, offsets = utf8_bytes(texts)
    in_word = byte_class_mask(data, byte_class)
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[offsets] = True
    precedes_boundary = np.concatenate([~in_word, [True]])
    precedes_boundary[offsets] = True
    starts = np.flatnonzero(in_word & follows_boundary[:-1])
    sizes = np.flatnonzero(in_word & precedes_boundary[1:]) + 1 - starts
    return Words(
        strings(data[in_word], sizes_to_offsets(sizes)),
        np.searchsorted(starts, offsets),
    )


def hash_words(values: pa.Array) -> np.ndarray:
    """Hash all bytes of each non-empty string to 64 bits, deterministically across processes."""
    data, offsets = utf8_bytes(values)
    sizes = np.diff(offsets)
    chunk_counts = (sizes + 7) // 8
    word_idx = list_parent_indices(chunk_counts)
    chunk_pos = 8 * concat_ranges(0, chunk_counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))[
        offsets[word_idx] + chunk_pos
    ]
    chunks <<= (8 * np.maximum(chunk_pos + 8 - sizes[word_idx], 0)).view(np.uint64)
    mixed = _mix_hash(_mix_hash(chunks) + chunk_pos.view(np.uint64))
    return _mix_hash(
        np.add.reduceat(mixed, sizes_to_offsets(chunk_counts)[:-1])
        + sizes.view(np.uint64)
    )


def hash_windows(words: Words, width: int) -> Windows:
    """Hash each sliding window of ``width`` words. A shorter non-empty text yields one window."""
    counts = words.counts
    window_counts = np.maximum(counts - width + 1, counts > 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    text_lengths = np.repeat(counts, window_counts)
    word_hashes = np.concatenate([hash_words(words.values), np.zeros(width, np.uint64)])
    hashes = np.zeros(len(starts), np.uint64)
    for pos in range(width):
        hashes *= _GOLDEN_RATIO_64
        hashes += word_hashes[pos:][starts] * (pos < text_lengths)
    return Windows(_mix_hash(hashes), starts, sizes_to_offsets(window_counts))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
