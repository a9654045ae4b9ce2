"""Predefined queries that run the text operators on a corpus, each taking ``(spark, folder)``.

A corpus is a folder of Parquet tables: ``documents``, ``labels`` for some of them, ``benchmark``
items and crawled ``pages``. Each query configures an operator and summarises its output as one
row per document that is cheap to store and to compare between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import pii, urls
from lakeferry.llm.common.documents import read_documents, read_table
from lakeferry.llm.common.spans import listing
from lakeferry.llm.decontamination import find_contamination
from lakeferry.llm.language import identify_languages, train_language_model
from lakeferry.llm.packing import pack_documents
from lakeferry.llm.quality import assess_quality, train_line_labeller
from lakeferry.llm.secret_scan import BASE_RULES, BlobLedger
from lakeferry.llm.similarity import SimilarityConfig, find_near_duplicates
from lakeferry.llm.token_files import read_token_files, write_token_files
from lakeferry.llm.toxicity import score_toxicity, train_toxicity_model
from lakeferry.runtime.scratch import new_scratch_path

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.7
END_ID = 1
FILE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, folder, "pages")
    return urls.classify_urls(
        pages, URL_RULES, urls.train_url_model(urls.label_by_host_words(pages))
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the credentials in every document, using a new ledger."""
    ledger = BlobLedger(spark, new_scratch_path(spark, "ledger"))
    findings = ledger.scan(read_documents(spark, folder))
    return _span_report(findings, [rule.kind for rule in BASE_RULES])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    held_out = _fold_id(3) == 1
    documents = read_documents(spark, folder)
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's verbatim overlap with the benchmark and the items it matches."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(read_documents(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by the base rules and its content ratio."""
    labels = read_table(spark, folder, "labels")
    labeller = train_line_labeller(read_table(spark, folder, "documents"), labels)
    return assess_quality(read_documents(spark, folder), labeller).drop("is_content")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then read them back and summarise each document."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), output_path, FILE_TOKENIZER, END_ID
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 85% on four-word shingles."""
    config = SimilarityConfig(width=4, percent=85)
    return find_near_duplicates(read_documents(spark, folder), config).members


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the PII in every document."""
    return _span_report(
        pii.find_personal_data(read_documents(spark, folder)), list(pii.SEED_KINDS)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return each piece's position."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), PACKING_TOKENIZER, END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    held_out = _fold_id(5) == 0
    model = train_language_model(
        read_table(spark, folder, "documents").filter(~held_out)
    )
    predictions = identify_languages(read_documents(spark, folder), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return a count per base kind, a digest of the base spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(listing(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        listing(F.col("spans")).alias("spans"),
    )
