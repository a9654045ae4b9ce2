"""Run vectorized Python on the executors over size-bounded blocks of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeferry.llm.common.arrays import sizes_to_offsets, run_start_mask
from lakeferry.runtime.workers import ship_library

BLOCK_BYTES = 2 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``block_bytes`` plus one text. Texts are never split.

    After the last slice, unused memory in Arrow's pool is released to the operating system.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    block_starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // block_bytes)
    )
    yield from starmap(slice, pairwise([*block_starts.tolist(), len(texts)]))
    pa.default_memory_pool().release_unused()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of each batch's ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in block_slices(batch["text"])
    )


def apply_text_struct_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], Sequence],
    schema: pa.Schema,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a struct from the ``text`` column with an Arrow UDF, treating null as empty.

    ``compute`` takes a block of texts and returns one array per field of ``schema``.
    """
    ship_library(spark)

    def compute_blocks(texts: pa.Array) -> pa.Array:
        blocks = [
            pa.record_batch(list(compute(texts[row_slice])), schema).to_struct_array()
            for row_slice in block_slices(texts, block_bytes)
        ]
        return pa.chunked_array(blocks, pa.struct(schema)).combine_chunks()

    # Nondeterministic so Spark doesn't evaluate it twice when a filter and a projection use it.
    udf = F.arrow_udf(compute_blocks, from_arrow_schema(schema)).asNondeterministic()
    return udf(text_or_empty())


def apply_text_scalar_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], np.ndarray | pa.Array],
    kind: pa.DataType,
) -> Column:
    """Compute a single value per text using :func:`apply_text_struct_udf`."""
    return apply_text_struct_udf(
        spark, lambda texts: [compute(texts)], pa.schema([("value", kind)])
    )["value"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")
