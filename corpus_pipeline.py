"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory with the labels and the benchmark. All stages but the last
preserve the columns of ``docs``. Empty input yields empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.common.documents import read_documents, read_table
from lakeferry.llm.decontamination import remove_contaminated
from lakeferry.llm.packing import pack_documents
from lakeferry.llm.quality import filter_by_quality, train_line_labeller
from lakeferry.llm.queries import END_ID, PACKING_TOKENIZER
from lakeferry.llm.secret_scan import BlobLedger
from lakeferry.llm.similarity import drop_near_duplicates
from lakeferry.runtime.scratch import materialize, new_scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate.

    The boilerplate classifier is trained on the corpus labels. Each row is evaluated on its text
    alone, so duplicate rows get the same result and ids may be null.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, train_line_labeller(corpus, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near-duplicates.

    Documents match at 80 percent similarity of their five-word shingles. All rows with the lowest
    id are kept. Rows with a null id or no words never match, so they are kept too.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Each row is evaluated on its text alone, regardless of id. Null and empty texts are kept.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. Other rows are unchanged.

    No rows are dropped, null texts stay null, and duplicate texts are redacted identically.
    """
    return BlobLedger(spark, new_scratch_path(spark, "ledger")).redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, with one row of token ids and checksum per chunk.

    A null or empty text yields only the end token. Rows with null or duplicate ids are packed too.
    """
    return pack_documents(docs, PACKING_TOKENIZER, END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
