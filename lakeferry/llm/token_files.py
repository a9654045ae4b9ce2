"""Write a corpus as Simple-8b encoded token files, sorted by ``doc_id``, and read it back.

A folder holds ``part-*.s8b`` files and a Parquet ``manifest`` with each file's name, counts and
``start``, the number of token ids in the preceding files. Every task attempt writes to a unique file
name and only files listed in the manifest are read, so a failed or retried task can't corrupt the
output.

A file is a sequence of frames, each holding whole documents. All numbers are little-endian:

    "S8B1", uint32 CRC-32 of the rest of the frame
    uint64 x 6    lengths of the following arrays
    int64  []     document ids, omitting nulls, which sort first
    int64  []     document offsets into the frame's token ids
    int64  [] x 2 block offsets into the words and into the escapes
    uint64 []     words
    uint32 []     escapes
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.common.tasks import split_batches, text_or_empty
from lakeferry.llm.common.tokenizing import (
    ids_to_binary,
    read_tokenizer_definition,
    shared_encoder,
)
from lakeferry.llm.methods import simple8b
from lakeferry.runtime import files
from lakeferry.runtime.ordering import with_running_totals
from lakeferry.runtime.scratch import materialize
from lakeferry.runtime.workers import resolve_arrow_filesystem, ship_library

MANIFEST = "manifest"
MAGIC = b"S8B1"

_ARRAY_TYPES = [np.dtype(code) for code in ("<i8", "<i8", "<i8", "<i8", "<u8", "<u4")]
_FRAME_HEADER = struct.Struct("<4sI")
_LENGTHS = struct.Struct(f"<{len(_ARRAY_TYPES)}Q")


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the files and return their manifest.

    ``folder`` must not exist, and must be on a filesystem that PyArrow can access from every executor.
    Texts are range-partitioned by id in one shuffle, and each task streams its partition to one file.

    Null texts are treated as empty. Null ids sort first. Rows with the same id are all written,
    ordered by text hash. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    ship_library(spark)
    root = files.qualify_path(spark, folder)
    definition = spark.sparkContext.broadcast(read_tokenizer_definition(tokenizer))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches)
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.s8b"
        entry = {"file": file_name, "n_documents": 0, "n_tokens": 0}
        encoder = shared_encoder(definition.value)
        fs, path = resolve_arrow_filesystem(root)
        fs.create_dir(path)
        with fs.open_output_stream(files.join(path, file_name)) as stream:
            for chunk in chain([first_chunk], chunks):
                token_ids, offsets = encoder.encode(chunk["text"], end_id)
                stream.write(_encode_frame(chunk["doc_id"], token_ids, offsets))
                entry["n_documents"] += len(chunk)
                entry["n_tokens"] += len(token_ids)
        yield pa.RecordBatch.from_pylist([entry])

    written_files = materialize(
        documents.select(F.col("doc_id").cast("long"), text_or_empty())
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write_partition, "file string, n_documents long, n_tokens long")
    )
    with_totals = with_running_totals(written_files, ["file"], end=F.col("n_tokens"))
    manifest = with_totals.selectExpr(
        "file", "n_documents", "n_tokens", "end - n_tokens AS start"
    )
    manifest.write.parquet(files.join(folder, MANIFEST))
    return spark.read.schema(manifest.schema).parquet(files.join(folder, MANIFEST))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and token ``ids``.

    ``ids`` is binary: little-endian uint32 values. A corrupt or truncated file raises an error.
    """
    ship_library(spark)
    root = files.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_arrow_filesystem(root)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with fs.open_input_stream(files.join(path, entry["file"])) as stream:
                while start < entry["start"] + entry["n_tokens"]:
                    doc_ids, token_ids, offsets = _read_frame(stream, entry["file"])
                    columns = [
                        doc_ids,
                        start + offsets[:-1],
                        ids_to_binary(token_ids, offsets),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids"])
                    start += len(token_ids)

    manifest = spark.read.parquet(files.join(folder, MANIFEST))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = manifest.repartitionByRange(num_partitions, "file")
    return partitioned.mapInArrow(read_files, "doc_id long, start long, ids binary")


def _encode_frame(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    _, *encoded = simple8b.encode(token_ids)
    arrays = [doc_ids.drop_null().to_numpy(), offsets, *encoded]
    buffers = (
        array.astype(dtype).tobytes()
        for array, dtype in zip(arrays, _ARRAY_TYPES, strict=True)
    )
    payload = b"".join([_LENGTHS.pack(*map(len, arrays)), *buffers])
    return _FRAME_HEADER.pack(MAGIC, zlib.crc32(payload)) + payload


def _read_frame(
    stream: pa.NativeFile, file_name: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    header = stream.read(_FRAME_HEADER.size)
    lengths = stream.read(_LENGTHS.size)
    if not header.startswith(MAGIC) or len(lengths) < _LENGTHS.size:
        raise ValueError(f"token file {file_name} is damaged: a frame is missing")
    layout = list(zip(_LENGTHS.unpack(lengths), _ARRAY_TYPES, strict=True))
    buffers = [stream.read(length * dtype.itemsize) for length, dtype in layout]
    if header != _FRAME_HEADER.pack(MAGIC, zlib.crc32(b"".join([lengths, *buffers]))):
        raise ValueError(f"token file {file_name} is damaged: a checksum differs")
    non_null_doc_ids, offsets, *encoded = map(np.frombuffer, buffers, _ARRAY_TYPES)
    null_doc_ids = pa.nulls(len(offsets) - 1 - len(non_null_doc_ids), pa.int64())
    token_ids = simple8b.decode(simple8b.EncodedIds(int(offsets[-1]), *encoded))
    return (
        pa.concat_arrays([null_doc_ids, pa.array(non_null_doc_ids)]),
        token_ids,
        offsets,
    )
