"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Binary-searching every item suffix in every shard gives the longest exact matches and
their document and item positions. Words are compared as strings, so there are no false positives.

Document text is never shuffled. The benchmark is broadcast in blocks of bounded size, with one
pass over the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import unique_column_name
from lakeferry.llm.common.arrays import list_parent_indices, concat_ranges
from lakeferry.llm.common.documents import anti_join
from lakeferry.llm.common.tasks import (
    ROW_OVERHEAD_BYTES,
    apply_text_struct_udf,
    text_or_empty,
)
from lakeferry.llm.common.words import NOT_PUNCTUATION, Words, split_words
from lakeferry.llm.methods.suffix_array import SENTINEL, SuffixArray

SHARD_BYTES = 4 * 1024 * 1024
BENCHMARK_BLOCK_BYTES = 8 * 1024 * 1024

MATCH_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("item_id", pa.string()),
        ("item_start", pa.int64()),
    ]
)
SHARD_RESULT_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("matches", pa.list_(MATCH_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with a ``benchmark`` of ``item_id`` and ``text`` rows.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A match is at
    least ``window`` consecutive words of an item, or all words of a shorter item.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (the number of words
    covered by matches), ``item_ids`` (the sorted string IDs of all matching items) and the maximal
    ``matches``. Each match has ``start``, ``length``, ``item_id`` and ``item_start``, measured in
    words with zero-based positions. Only one of several identical matches is listed.

    Null text is treated as empty in both inputs. Items with a null ID still match but are omitted
    from ``item_ids``. Documents are deduplicated by ID and text. An empty benchmark produces no
    matches.
    """
    results_df = _apply_searches(
        documents, _build_search_columns(benchmark, window, block_bytes)
    )
    merged_df = results_df.groupBy("doc_id", "content").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_set("item_ids")).alias("item_ids"),
        F.sort_array(F.flatten(F.collect_set("matches"))).alias("matches"),
    )
    return merged_df.select(
        "doc_id",
        "n_words",
        _count_covered_words(F.col("matches")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
        "matches",
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that match the benchmark, preserving all columns.

    Rows are filtered by text, regardless of ID; null and empty texts are kept. The first benchmark
    block is applied as a filter without a shuffle. Remaining blocks are applied through an
    anti-join on content hash, so that no task holds more than one block.
    """
    first_search, *remaining_searches = _build_search_columns(
        benchmark, window, block_bytes
    )
    clean_df = documents.filter(F.size(first_search["matches"]) == 0)
    if not remaining_searches:
        return clean_df
    hash_col = unique_column_name("content", documents.columns)
    matched_df = _apply_searches(documents, remaining_searches).filter(
        F.size("matches") > 0
    )
    matched_hashes = matched_df.select(F.col("content").alias(hash_col)).distinct()
    return anti_join(
        clean_df.withColumn(hash_col, _content_hash()), matched_hashes
    ).drop(hash_col)


def _content_hash() -> Column:
    return F.unhex(F.sha2("text", 256))


def _build_search_columns(
    benchmark: DataFrame, window: int, block_bytes: int
) -> list[Column]:
    """Build one ``SHARD_RESULT_SCHEMA`` column per benchmark block, each searching ``text``."""
    if window < 1:
        raise ValueError("a match must have at least one word")
    spark = benchmark.sparkSession

    def build_search_column(items: _ItemBlock) -> Column:
        items_bc = spark.sparkContext.broadcast(items)
        return apply_text_struct_udf(
            spark,
            lambda texts: _search_shard(texts, items_bc.value),
            SHARD_RESULT_SCHEMA,
            SHARD_BYTES,
        )

    return list(
        map(build_search_column, _iter_item_blocks(benchmark, window, block_bytes))
    )


def _apply_searches(documents: DataFrame, searches: list[Column]) -> DataFrame:
    """Evaluate the search columns, returning one row per document and search."""
    content_hash = _content_hash().alias("content")
    result_dfs = (
        documents.select("doc_id", content_hash, col.alias("found")) for col in searches
    )
    return reduce(DataFrame.union, result_dfs).select("doc_id", "content", "found.*")


@dataclass(frozen=True)
class _ItemBlock:
    """A block of benchmark items encoded as one symbol array, with a sentinel after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    least_lengths: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]], window: int) -> _ItemBlock:
        words = _words(pa.array([text for _, text in rows], pa.large_string()))
        vocabulary = words.values.unique()
        symbols, offsets = _encode_words(words, vocabulary)
        min_lengths = np.full(len(symbols), window, np.int32)
        min_lengths[offsets[:-1]] = np.minimum(words.counts, window)
        ids = pa.array([item_id for item_id, _ in rows], pa.string())
        return cls(ids, vocabulary, symbols, offsets, min_lengths)


def _iter_item_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_ItemBlock]:
    rows, size = [], 0
    for row in benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).toLocalIterator():
        if size >= block_bytes:
            yield _ItemBlock.of(rows, window)
            rows, size = [], 0
        rows.append(row)
        size += len(row.text.encode()) + ROW_OVERHEAD_BYTES
    yield _ItemBlock.of(rows, window)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), NOT_PUNCTUATION)


def _encode_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as IDs. Sentinels stop matches at text ends and out-of-vocabulary words."""
    word_ids = (
        pc.index_in(words.values, vocabulary).fill_null(SENTINEL - 1).to_numpy() + 1
    )
    return np.insert(word_ids, words.bounds[1:], SENTINEL), words.bounds + np.arange(
        len(words.bounds)
    )


def _search_shard(texts: pa.Array, items: _ItemBlock) -> list:
    """Search one shard for benchmark items and return the ``SHARD_RESULT_SCHEMA`` fields."""
    words = _words(texts)
    symbols, offsets = _encode_words(words, items.vocabulary)
    suffixes = SuffixArray(symbols)
    match_lengths = np.zeros(len(symbols), np.int64)
    item_starts = np.zeros(len(symbols), np.int64)
    pairs = [np.empty(0, np.int64)]
    for length, starts, low, high in suffixes.search(
        items.symbols, items.least_lengths
    ):
        unique_lows, first_idx, inverse = np.unique(
            low, return_index=True, return_inverse=True
        )
        sizes = high[first_idx] - unique_lows
        positions = suffixes.order[concat_ranges(unique_lows, sizes)]
        match_lengths[positions], item_starts[positions] = length, np.repeat(
            starts[first_idx], sizes
        )
        is_new = length == items.least_lengths[starts]
        if is_new.any():
            doc_pairs = _pack_unique_pairs(
                list_parent_indices(sizes), _find_list_indices(offsets, positions)
            )
            item_pairs = _pack_unique_pairs(
                inverse[is_new], _find_list_indices(items.bounds, starts[is_new])
            )
            pairs.append(_join_on_passage(doc_pairs, item_pairs))
    pairs = np.unique(np.concatenate(pairs))
    pair_offsets = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
    item_ids = pa.ListArray.from_arrays(
        pair_offsets, items.ids.take(pairs & 0xFFFFFFFF)
    )
    return [
        words.counts,
        _find_maximal_matches(match_lengths, item_starts, offsets, items),
        item_ids,
    ]


def _find_list_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _pack_unique_pairs(high_bits: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into sorted, deduplicated 64-bit integers."""
    return np.unique((high_bits << 32) | low_bits)


def _join_on_passage(doc_pairs: np.ndarray, item_pairs: np.ndarray) -> np.ndarray:
    """Join packed (passage, document) and (passage, item) pairs into (document, item) pairs."""
    low = np.searchsorted(item_pairs >> 32, doc_pairs >> 32)
    sizes = np.searchsorted(item_pairs >> 32, doc_pairs >> 32, "right") - low
    return _pack_unique_pairs(
        np.repeat(doc_pairs & 0xFFFFFFFF, sizes),
        item_pairs[concat_ranges(low, sizes)] & 0xFFFFFFFF,
    )


def _find_maximal_matches(
    match_lengths: np.ndarray,
    item_starts: np.ndarray,
    offsets: np.ndarray,
    items: _ItemBlock,
) -> pa.ListArray:
    """Return each document's matches that are not contained in another match."""
    positions = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(positions + match_lengths[positions])
    positions = positions[np.diff(max_ends, prepend=0) > 0]
    item_idx = _find_list_indices(items.bounds, item_starts[positions])
    fields = [
        positions - offsets[_find_list_indices(offsets, positions)],
        match_lengths[positions],
        items.ids.take(item_idx),
        item_starts[positions] - items.bounds[item_idx],
    ]
    matches = pa.StructArray.from_arrays(fields, fields=list(MATCH_TYPE))
    return pa.ListArray.from_arrays(np.searchsorted(positions, offsets), matches)


def _count_covered_words(matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc[0], match["start"] + match["length"])
        return F.array(end, acc[1] + end - F.greatest(acc[0], match["start"]))

    return F.aggregate(matches, F.lit([0, 0]).cast("array<long>"), merge_interval)[1]
