"""Turn blocks of texts into token ids, encoding each distinct word only once."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeferry.llm.common.words import hash_words, byte_class_mask, strings, utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 32

# No white space starts with these bytes; Unicode's other spaces start with C2, E1, E2 or E3.
_NON_SPACE_LEAD_BYTE = rb"[^\x00-\x20\xC2\xE1-\xE3]"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = "One of the words, isn't it.  Two\n\n 12 345 (né)\t à.\nthe end,  "


def read_tokenizer_definition(file: str) -> str:
    """The content of a ``tokenizers`` file; a relative path starts at ``$TOKENIZER_DIR``."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file).read_text(
        encoding="utf-8"
    )


def ids_to_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each list of ids as little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * bounds),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


class Encoder:
    """Gives the ids that a tokenizer gives for whole texts, several times as fast.

    The usual pre-tokenizers start a new piece at the space before a word, and at a full stop, comma
    or line break after a letter. Texts are cut there, and the ids of a bounded number of such words
    are remembered. A tokenizer that encodes a probe differently when cut gets whole texts.
    """

    def __init__(self, definition: str):
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WordCache()
        content, bounds = utf8_bytes(pa.array([_PROBE_TEXT]))
        by_words = self._tokenize(
            strings(content, _find_word_boundaries(content, bounds))
        )
        self._may_cut = by_words.values.equals(
            self._tokenize(pa.array([_PROBE_TEXT])).values
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and their bounds. Null is empty."""
        content, bounds = utf8_bytes(texts)
        cuts = (
            _find_word_boundaries(content, bounds)
            if self._may_cut
            else np.unique(bounds)
        )
        words = strings(content, cuts).dictionary_encode()
        recalled, unseen = self._known.recall(words.dictionary)
        new_words = words.dictionary.take(unseen)
        new_ids = self._tokenize(new_words)
        self._known.remember(new_words, new_ids)
        rows = np.arange(len(recalled))
        rows[unseen] = len(recalled) + np.arange(len(unseen))
        by_word = pa.concat_arrays([recalled, new_ids]).take(
            rows[words.indices.to_numpy()]
        )
        ends = by_word.offsets.to_numpy()[np.searchsorted(cuts, bounds)]
        return np.insert(by_word.values.to_numpy(), ends[1:], end_id), ends + np.arange(
            len(ends)
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        listed = texts.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for first in range(0, len(listed), WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                listed[first : first + WORDS_PER_CALL], add_special_tokens=False
            )
        ]
        return pa.array(ids, _ID_LIST_TYPE)


class _WordCache:
    """Short words with their ids, in flat arrays. A word is found by its hash and then compared."""

    def __init__(self):
        # The empty word, which never occurs, is what a search beyond the last hash finds.
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], _ID_LIST_TYPE)
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def recall(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Ids for all words, and the places of the unknown ones, whose ids mean nothing."""
        rows = self._rows[np.searchsorted(self._hashes, hash_words(words))]
        return self._ids.take(rows), np.flatnonzero(
            pc.not_equal(self._words.take(rows), words)
        )

    def remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Add as many of these new words as there is room for."""
        is_short = pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        kept = np.flatnonzero(is_short)[: REMEMBERED_WORDS - len(self._words)]
        if not len(kept):
            return
        hashes = hash_words(words.take(kept))
        order = np.argsort(hashes)
        places = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, places, hashes[order])
        self._rows = np.insert(self._rows, places, len(self._words) + order)
        self._words = pa.concat_arrays([self._words, words.take(kept)])
        self._ids = pa.concat_arrays([self._ids, ids.take(kept)])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that later ones find their words known."""
    return Encoder(definition)


def _find_word_boundaries(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts_word = np.append(byte_class_mask(content, _NON_SPACE_LEAD_BYTE), False)
    starts_word[bounds] = False
    is_cut = np.append((content == ord(" ")) & starts_word[1:], True)
    is_cut[1:-1] |= byte_class_mask(content[:-1], rb"[A-Za-z]") & byte_class_mask(
        content[1:], rb"[.,\n]"
    )
    is_cut[bounds] = True
    return np.flatnonzero(is_cut)
