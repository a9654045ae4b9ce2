"""Detect PII by format, then bootstrap further matches from the surrounding context.

Addresses and numbers in a known format are the *seeds*. The words before and after them form
*patterns*, such as ``phone _`` or ``_ is my``. Patterns and identifier-like *instances* form a
graph that is scored iteratively, following Brin (1998) and Agichtein and Gravano (2000):

- A pattern's confidence is the fraction of its occurrences in the corpus that are adjacent to a
  trusted instance. So ``the _`` scores near zero, however many seeds follow it.
- An instance's confidence is the probability that at least one of its trusted patterns is correct.

Newly trusted instances support further patterns in the next iteration. No Python runs on the
executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common import spans
from lakeferry.llm.common.documents import address, redact_documents
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize

CONTEXTUAL = "contextual"
CONTEXT_CHARACTERS = 64
MIN_IDENTIFIER_LENGTH = 6

# Digit groups, or one word containing a digit or an at sign; both end in a letter or digit.
IDENTIFIER_PATTERN = (
    r"(?<![\w.%+@-])(?:"
    r"[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9])++(?![\w@])"
    r"|[A-Za-z_.%+-]*+[0-9@](?:[_.%+@-]*+[A-Za-z0-9])*+)"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(F.length(_extract_digits(value)).between(14, 19), passes_luhn)


# The regex and validator for each seed kind. The lookbehinds and possessive quantifiers don't
# affect what matches; they bound run time and stack usage on very long character runs.
SEED_KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for trusting patterns and instances.

    A pattern needs ``least_instances`` distinct trusted instances, so duplicates of one text can't
    establish it. Its confidence is smoothed by adding ``prior_misses`` to its occurrence count.
    """

    turns: int = 3
    least_instances: int = 3
    prior_misses: float = 2.0
    least_confidence: float = 0.6


def find_personal_data(
    documents: DataFrame,
    extra_seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each document's ``doc_id`` and its sorted PII ``spans``.

    Spans of kind ``email``, ``ip``, ``card`` and ``phone`` are the leftmost non-overlapping regex
    matches that pass validation. Every other mention of a trusted instance is a span of kind
    ``contextual``. ``extra_seeds`` may supply additional seeds in an ``instance`` column.

    Null or empty text has no spans. Every row gets its own result, regardless of its id.
    """
    text = F.col("text")
    scanned = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            find_seed_spans(text).alias("seeds"),
            spans.locate(text, IDENTIFIER_PATTERN, CONTEXT_CHARACTERS).alias(
                "candidates"
            ),
        )
    )
    mentions = (
        scanned.select("row", F.inline("candidates"))
        .filter(F.length("value") >= MIN_IDENTIFIER_LENGTH)
        .withColumn("instance", F.lower("value"))
    )
    edges = materialize(
        mentions.select(
            "instance", F.inline(_context_patterns(F.col("before"), F.col("after")))
        )
        .groupBy("side", "phrase", "instance")
        .agg(F.count("*").alias("mentions"))
    )
    has_seed_format = F.size(find_seed_spans(F.col("instance"))) > 0
    seeds = mentions.select("instance").distinct().filter(has_seed_format)
    if extra_seeds is not None:
        seeds = seeds.union(extra_seeds.select(F.lower("instance"))).distinct()
    trusted = score_graph(
        edges, _count_phrases(documents, edges, settings), seeds, settings
    )
    discovered = Lookup(
        trusted.filter(~has_seed_format).select("instance"), ["instance"]
    )
    span = spans.span(
        F.struct("start", "end"), F.lit(CONTEXTUAL), F.lit(len(SEED_KINDS))
    )
    contextual_spans = (
        discovered.join(mentions)
        .groupBy("row")
        .agg(F.collect_list(span).alias("added"))
    )
    all_spans = F.sort_array(F.concat("seeds", F.coalesce("added", F.array())))
    return scanned.join(contextual_spans, "row", "left").select(
        "doc_id", all_spans.alias("spans")
    )


def redact_personal_data(
    documents: DataFrame,
    extra_seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace :func:`find_personal_data` matches with placeholders, keeping all rows and columns.

    Each row is redacted based on its own text, regardless of its id, and null text stays null. If
    an ``n_chars`` column exists, it is updated to the new length wherever the text changes.
    """
    hashed_documents = documents.select(address().alias("doc_id"), "text")
    findings = find_personal_data(hashed_documents, extra_seeds, settings).toDF(
        "blob", "spans"
    )
    return redact_documents(documents, findings.filter(F.size("spans") > 0).distinct())


def find_seed_spans(text: Column) -> Column:
    """Return the spans of all PII kinds that are detected by format alone."""

    def find_spans_of_kind(rank: int, kind: str) -> Column:
        regex, is_valid = SEED_KINDS[kind]
        matches = F.filter(
            spans.locate(text, regex), lambda match: is_valid(match["value"])
        )
        return F.transform(
            matches, lambda match: spans.span(match, F.lit(kind), F.lit(rank))
        )

    return F.concat(
        *[find_spans_of_kind(rank, kind) for rank, kind in enumerate(SEED_KINDS)]
    )


def score_graph(
    edges: DataFrame,
    phrase_counts: DataFrame,
    seeds: DataFrame,
    settings: BootstrapConfig,
) -> DataFrame:
    """Return each trusted ``instance`` and its ``confidence``. Seeds have confidence 1.

    ``edges`` counts the ``mentions`` of an ``instance`` with a ``phrase`` on one ``side``, and
    ``phrase_counts`` holds each phrase's total ``occurrences``. Confidence never decreases between
    iterations, and scoring stops early when an iteration adds no trusted instances.
    """
    edges = materialize(Lookup(phrase_counts, ["phrase"]).join(edges))
    trusted = _build_instance_lookup(seeds.withColumn("confidence", F.lit(1.0)))
    seed_scores = trusted.facts
    is_trusted = F.col("confidence") >= settings.least_confidence
    hit_rate = F.sum(F.col("mentions") * F.col("confidence")) / (
        F.greatest(F.max("occurrences"), F.sum("mentions")) + settings.prior_misses
    )
    noisy_or = 1 - F.product(1 - F.col("confidence"))
    for _ in range(settings.turns):
        patterns = (
            trusted.join(edges)
            .groupBy("side", "phrase")
            .agg(hit_rate.alias("confidence"), F.count("*").alias("instances"))
            .filter(is_trusted & (F.col("instances") >= settings.least_instances))
        )
        evidence = (
            Lookup(patterns, ["side", "phrase"])
            .join(edges)
            .select("instance", "confidence")
        )
        scores = (
            evidence.union(seed_scores)
            .groupBy("instance")
            .agg(noisy_or.alias("confidence"))
        )
        previous = trusted
        trusted = _build_instance_lookup(scores.filter(is_trusted))
        if trusted.totals["instances"] == previous.totals["instances"]:
            break
    return trusted.facts


def _build_instance_lookup(confidences: DataFrame) -> Lookup:
    return Lookup(confidences, ["instance"], instances=F.count("*"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _phrase_hash(*words: Column) -> Column:
    """Return a 64-bit hash of consecutive words, or null if one is missing."""
    return F.when(words[0].isNotNull() & words[-1].isNotNull(), F.xxhash64(*words))


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the unigram and bigram before a mention, and the bigram after it."""
    last, second_last = (F.try_element_at(_words(before), F.lit(n)) for n in (-1, -2))
    first, second = (F.try_element_at(_words(after), F.lit(n)) for n in (1, 2))
    phrases = [
        ("before", [last]),
        ("before", [second_last, last]),
        ("after", [first, second]),
    ]
    patterns = [
        F.struct(F.lit(side).alias("side"), _phrase_hash(*words).alias("phrase"))
        for side, words in phrases
    ]
    return F.filter(F.array(*patterns), lambda pattern: pattern["phrase"].isNotNull())


def _count_phrases(
    documents: DataFrame, edges: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Count corpus-wide occurrences of the phrases with enough instances to become trusted."""
    support_counts = edges.groupBy("side", "phrase").count()
    candidates = support_counts.filter(
        F.col("count") >= settings.least_instances
    ).select("phrase")
    word = F.col("col")
    next_word = F.get("words", F.col("pos") + 1)
    phrases = (
        documents.select(_words(F.col("text")).alias("words"))
        .select("words", F.posexplode_outer("words"))
        .select(
            F.explode(F.array(_phrase_hash(word), _phrase_hash(word, next_word))).alias(
                "phrase"
            )
        )
    )
    matched = Lookup(candidates.distinct(), ["phrase"]).join(phrases, "left_semi")
    return matched.groupBy("phrase").agg(F.count("*").alias("occurrences"))
