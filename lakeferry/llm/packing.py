"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full windows and one remainder. Texts are
hash-partitioned into pools of a few thousand sequences, each a representative sample of the
corpus's length distribution. One task encodes and packs a pool, which wastes about half a sequence
more than global packing would. Texts are shuffled once; token ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from lakeferry.llm.common.tasks import ROW_OVERHEAD_BYTES, split_batches, text_or_empty
from lakeferry.llm.common.tokenizing import (
    ids_to_binary,
    read_tokenizer_definition,
    shared_encoder,
)
from lakeferry.llm.methods.best_fit import best_fit_decreasing
from lakeferry.runtime.workers import ship_library

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)

POOL_BYTES = 8 * 1024 * 1024
BUFFER_BYTES_PER_POOL_BYTE = 4
SEQUENCES_PER_POOL = 2**32


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per document piece, assigned to a sequence of at most ``capacity`` tokens.

    A piece covers ``length`` tokens from ``start``, out of the document's ``doc_tokens``, which end
    with ``end_id``. ``ids`` stores them as little-endian unsigned 32-bit integers. The piece begins
    at ``offset`` in ``sequence_id``; offsets have no gaps, but sequence ids do.

    Null text is treated as empty and yields only the end id. Every row is packed, including those
    with null or duplicate ids. Pieces of equal length are ordered by id, so the result is
    independent of partitioning. A pool heavily skewed by duplicate rows is packed in chunks.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    spark = documents.sparkSession
    ship_library(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer)
    )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_broadcast.value)
        piece_batches = (
            _split_into_pieces(
                batch["doc_id"], *encoder.encode(batch["text"], end_id), capacity
            )
            for batch in split_batches(batches)
        )
        base_id = key[0].as_py() * SEQUENCES_PER_POOL
        for chunk in _buffer_batches(
            piece_batches, BUFFER_BYTES_PER_POOL_BYTE * pool_bytes
        ):
            pieces = chunk.sort_by([(name, "ascending") for name in chunk.column_names])
            bin_ids, offsets = best_fit_decreasing(
                pieces["length"].to_numpy(), capacity
            )
            packed = pieces.append_column("sequence_id", pa.array(base_id + bin_ids))
            yield from packed.append_column("offset", pa.array(offsets)).to_batches()
            base_id += int(bin_ids.max()) + 1

    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    (total_bytes,) = texts.agg(
        F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)
    ).first()
    pool_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit((total_bytes or 0) // pool_bytes + 1)
    )
    # Assign pools round-robin; hash partitioning would give some tasks several times as many.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = texts.withColumn("pool", pool_id.cast("int")).repartitionById(
        num_partitions, "pool"
    )
    return partitioned.groupBy("pool").applyInArrow(pack_pool, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two. ``offsets`` holds the
    start position of each piece, for building attention masks.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(bounds)
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = list_parent_indices(piece_counts)
    starts = capacity * concat_ranges(0, piece_counts)
    lengths = np.minimum(capacity, doc_tokens[doc_indices] - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": ids_to_binary(ids, sizes_to_offsets(lengths)),
        }
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= flush_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
