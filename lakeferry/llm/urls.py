"""Allow or block URLs using rules, falling back to gradient-boosted trees when no rule matches.

The model uses only lexical URL features. Feature extraction, rules and scoring all run in the JVM.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common.training import bounded_sample
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize, materialize_observed

ALLOW, BLOCK = "allow", "block"

# Hostname keywords typical of gambling, pharmacy, adult, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("pharmacy", "pills", "viagra"),
    *("adult", "escort", "porn", "xxx"),
    *("ads", "adserver", "malware", "phishing", "spam", "tracker"),
)

# Source column and regex for a host's top-level domain and a path's file extension.
SUFFIXES = {
    "host_suffix": ("host", r"\.([a-z][a-z0-9-]{0,62})(?::[0-9]*+)?\z"),
    "path_suffix": ("path", r"\.([A-Za-z][A-Za-z0-9]{0,4})\z"),
}
SUFFIX_PRIOR_URLS = 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree model with per-suffix counts of labelled and blocked URLs."""

    trees: GBTClassificationModel | None
    suffix_counts: dict[str, Lookup]
    block_rate: float

    def score(self, parsed: DataFrame) -> DataFrame:
        """Add ``block_score`` to rows with ``url``, ``host`` and ``path``; 0 if untrained."""
        if self.trees is None:
            return parsed.withColumn("block_score", F.lit(0.0))
        scored = self.trees.transform(
            _with_features(parsed, self.suffix_counts, self.block_rate)
        )
        score = vector_to_array("probability")[1].alias("block_score")
        return scored.select(*parsed.columns, score)


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Label a ``url`` as ``blocked`` if its host has a keyword. Use when no reviewed labels exist."""
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
    return _parse_urls(pages).select(
        "url", F.col("host").rlike(pattern).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame, max_examples: int = 50_000, trees: int = 12, max_depth: int = 4
) -> UrlModel:
    """Train a model on rows with a ``url`` and a ``blocked`` label.

    Suffix statistics use all labelled URLs; the trees are fitted to at most ``max_examples``.
    Rows with nulls are ignored. A duplicate URL counts once, and is blocked if any of its rows is.
    """
    unique_urls, metrics = materialize_observed(
        labelled.select("url", F.col("blocked").cast("int"))
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("label")),
        urls=F.count("*"),
        block_rate=F.avg("label"),
    )
    if not metrics["urls"]:
        return UrlModel(None, {}, 0.0)
    aggregations = F.count("*").alias("suffix_urls"), F.sum("label").alias(
        "suffix_blocked"
    )
    suffix_counts = {
        name: Lookup(
            _parse_urls(unique_urls, "label")
            .groupBy(_extract_suffix(name))
            .agg(*aggregations),
            [name],
        )
        for name in SUFFIXES
    }
    sample = _parse_urls(
        bounded_sample(unique_urls, F.col("url"), max_examples, metrics["urls"]),
        "label",
    )
    examples = _with_features(sample, suffix_counts, metrics["block_rate"])
    sorted_examples = materialize(examples.repartition(1).sortWithinPartitions("url"))
    classifier = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0)
    return UrlModel(
        classifier.fit(sorted_examples), suffix_counts, metrics["block_rate"]
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per page.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z lowercased,
    and the path from there to ``?``, ``#`` or the end. Both are empty for a null URL or one without
    ``://``. The longest matching rule applies, with ties broken by list order. If none matches,
    ``rule`` is null and URLs scoring above ``threshold`` are blocked. Each row gets its own result.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(str(rule)), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    decision = F.coalesce(*rule_matches, F.array(F.lit(None), model_verdict))
    return model.score(_parse_urls(pages, "page_id")).select(
        "page_id",
        host,
        path,
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "block_score",
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return numeric lexical features for a non-null URL, keyed by name."""
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "url_digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "query_length": F.length(query),
    }


def _parse_urls(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    return df.select(
        *passthrough_columns,
        url.alias("url"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )


def _extract_suffix(name: str) -> Column:
    return F.regexp_extract(*SUFFIXES[name], 1).alias(name)


def _with_features(
    parsed: DataFrame, suffix_counts: dict[str, Lookup], block_rate: float
) -> DataFrame:
    features = list(
        lexical_features(F.col("url"), F.col("host"), F.col("path")).values()
    )
    url_count = F.zeroifnull("suffix_urls")
    blocked_count = F.zeroifnull("suffix_blocked")
    smoothed_rate = (blocked_count + SUFFIX_PRIOR_URLS * block_rate) / (
        url_count + SUFFIX_PRIOR_URLS
    )
    for name, lookup in suffix_counts.items():
        joined = lookup.join(parsed.select("*", _extract_suffix(name)), "left")
        suffix_features = {
            f"{name}_block_rate": smoothed_rate,
            f"{name}_frequency": F.log1p(url_count),
        }
        parsed = joined.withColumns(suffix_features).drop(
            "suffix_urls", "suffix_blocked"
        )
        features += map(F.col, suffix_features)
    return parsed.withColumn("features", array_to_vector(F.array(*features)))


def _digit_ratio(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character."""
    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    length = F.length(text)
    probabilities = F.transform(
        characters, lambda char: 1 - F.length(F.replace(text, char)) / length
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
