"""Read corpus tables, and filter or redact their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.names import quote, unique_column_name
from lakeferry.llm.common.spans import redact_spans
from lakeferry.runtime import files
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.slicing import repartition_scan

MIN_REPARTITION_BYTES = 1024 * 1024
REDACTION_PLACEHOLDER = "[REDACTED]"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(files.join(corpus_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a corpus's documents, repartitioning if they have too few row groups for all cores."""
    path = files.join(corpus_dir, "documents.parquet")
    return repartition_scan(spark.read.parquet(path), path, MIN_REPARTITION_BYTES)


def anti_join(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents that match a row of ``excluded_df`` on all its columns. Nulls never match."""
    filtered_df = Lookup(excluded_df, excluded_df.columns).join(
        documents_df, "left_anti"
    )
    return filtered_df.select(*map(quote, documents_df.columns))


def address() -> Column:
    """Return the SHA-256 hash of the ``text`` column, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def redact_documents(documents_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Replace the ``spans`` listed in ``findings_df`` with a placeholder in matching documents.

    ``findings_df`` must have at most one row per ``blob``, the content hash from :func:`address`.
    If an ``n_chars`` column exists, it is recomputed for redacted documents.
    """
    hash_column, spans_column = (
        unique_column_name(name, documents_df.columns) for name in ("blob", "spans")
    )
    spans_lookup = Lookup(
        findings_df.select("blob", "spans").toDF(hash_column, spans_column),
        [hash_column],
    )
    joined_df = spans_lookup.join(
        documents_df.withColumn(hash_column, address()), "left"
    )
    redacted_df = joined_df.withColumn(
        "text", redact_spans(F.col("text"), F.col(spans_column), REDACTION_PLACEHOLDER)
    )
    if "n_chars" in documents_df.columns:
        length = F.when(F.isnull(spans_column), F.col("n_chars")).otherwise(
            F.length("text")
        )
        redacted_df = redacted_df.withColumn("n_chars", length)
    return redacted_df.select(*map(quote, documents_df.columns))
