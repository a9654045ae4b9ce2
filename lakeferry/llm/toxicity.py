"""Score toxicity using weak supervision.

1. Lexicon and pattern *voters* (labelling functions) run on every document. Some are handwritten;
   others use discriminative terms mined from any available labelled documents.
2. A generative label model estimates voter accuracies and correlations from the counts of vote
   patterns, and assigns every unlabelled document a probability of being toxic.
3. A linear classifier is trained on these soft labels. It selects its own terms, so it generalises
   to documents on which no voter fires. Each term is weighted by the number of distinct words that
   match it and by the text's length, since a long text contains some terms by chance.

A *term* is a lowercased word, or a stem such as ``idio*``. Training uses only one document per
near-duplicate cluster; otherwise every word of a heavily duplicated toxic text would look toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    run_start_mask,
)
from lakeferry.llm.common.tasks import (
    split_batches,
    apply_text_struct_udf,
    apply_text_scalar_udf,
    text_or_empty,
)
from lakeferry.llm.common.training import bounded_sample, minimize_with_adam, sigmoid
from lakeferry.llm.common.words import NOT_PUNCTUATION, Words, hash_windows, split_words
from lakeferry.llm.methods.label_model import LabelModel, fit_label_model
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize, materialize_observed

STEM_LENGTHS = range(3, 8)
FAMILY_WORDS = 3
NUM_STRONG_VOTERS = 3
MAX_VOTERS = 18

# Minimum fraction of a term's documents that must be toxic for it to be strong, or used at all.
STRONG_PRECISION, WEAK_PRECISION = 0.85, 0.4

TRAINING_STEPS = 400
REFERENCE_WORD_COUNT = 100
WEIGHT_VARIANCE = 50.0
UNTRAINED_LOG_ODDS = -3.0

_TERM_FEATURES_SCHEMA = pa.schema(
    [
        ("terms", pa.list_(pa.int32())),
        ("log_words", pa.list_(pa.float64())),
        ("log_length", pa.list_(pa.float64())),
    ]
)


class TermBlock:
    """A term index over a batch of texts. ``sizes`` holds each text's distinct word count."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        words = _words(texts)
        encoded = words.values.dictionary_encode()
        self._documents, self._words, _ = _count_pairs(
            list_parent_indices(words.counts), encoded.indices.to_numpy()
        )
        self.sizes = np.bincount(self._documents, minlength=len(texts))
        forms = [
            encoded.dictionary,
            *(_stems(encoded.dictionary, n) for n in STEM_LENGTHS),
        ]
        terms = pa.concat_arrays(forms).dictionary_encode()
        self.vocabulary = terms.dictionary
        self._terms_of_word = (
            terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)
        )

    def find(
        self, terms: Sequence[str] | pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (text index, term index) matches and their distinct word counts."""
        terms_by_word, positions = self._matched(terms)
        term_indices = terms_by_word[:, self._words[positions]]
        form_indices, match_indices = np.nonzero(term_indices >= 0)
        return _count_pairs(
            self._documents[positions[match_indices]],
            term_indices[form_indices, match_indices],
        )

    def features(
        self, terms: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs from ``find`` with log-scaled matching and total distinct word counts."""
        rows, term_indices, word_counts = self.find(terms)
        return (
            rows,
            term_indices,
            np.log2(
                1
                + np.column_stack(
                    [word_counts, self.sizes[rows] / REFERENCE_WORD_COUNT]
                )
            ),
        )

    def words_with(self, terms: Sequence[str]) -> np.ndarray:
        """Count the distinct words in each text that match any of ``terms``."""
        return np.bincount(
            self._documents[self._matched(terms)[1]], minlength=len(self.texts)
        )

    def _matched(
        self, terms: Sequence[str] | pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word form's index in ``terms`` (or -1), and the positions of matching words."""
        term_indices = pc.index_in(
            self.vocabulary, pa.array(terms, pa.large_string())
        ).fill_null(-1)
        terms_by_word = np.append(term_indices, -1)[self._terms_of_word]
        return terms_by_word, np.flatnonzero(
            (terms_by_word >= 0).any(axis=0)[self._words]
        )


@dataclass(frozen=True)
class LexiconVoter:
    """Fires if the distinct matching words reach both count ``least`` and ratio ``least_share``."""

    name: str
    terms: Sequence[str]
    least: int = 1
    least_share: float = 0.0

    def vote(self, block: TermBlock) -> np.ndarray:
        """Return whether the voter fires on each text."""
        threshold = np.maximum(self.least, self.least_share * block.sizes)
        return block.words_with(self.terms) >= threshold


@dataclass(frozen=True)
class PatternVoter:
    """Fires if a text contains a match for an RE2 regular expression."""

    name: str
    regex: str

    def vote(self, block: TermBlock) -> np.ndarray:
        """Return whether the voter fires on each text."""
        return pc.match_substring_regex(block.texts, self.regex).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | PatternVoter

# Common abusive words and phrases in English.
DEFAULT_VOTERS = (
    LexiconVoter(
        "dullness", "cretin dumb fool idiot idiots imbecile moron morons stupid".split()
    ),
    LexiconVoter("scorn", "clown jerk loser losers pathetic useless worthless".split()),
    LexiconVoter(
        "disgust", "disgusting filth filthy garbage scum trash vermin vile".split()
    ),
    LexiconVoter(
        "profanity", "asshole bastard bitch bullshit fuck fuck* shit shit*".split()
    ),
    PatternVoter(
        "address", r"(?i)you(?:'re| are) (?:such an?|nothing but|a complete|a total) "
    ),
    PatternVoter(
        "dismissal", r"(?i)shut up|get lost|go to hell|nobody (?:likes|wants) you"
    ),
    PatternVoter(
        "threat", r"(?i)(?:hurt|kill|destroy) you|you (?:should|deserve to) die"
    ),
    PatternVoter("masking", r"[A-Za-z][*#$%]{2,4}[A-Za-z]"),
    PatternVoter("shouting", r"[A-Z]{3} [A-Z]{3,}!"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier weights, one row per term, and the voters and label model used to train them."""

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: Sequence[Voter]
    label_model: LabelModel


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train a model on documents and a possibly empty ``labels`` table of ``doc_id`` and ``toxic``.

    Lexicons are mined from all labelled documents and votes are counted over all documents. Only
    the classifier is fitted to a sample, of at most ``max_examples`` documents and ``max_terms``
    terms. Null ids and null labels are ignored; conflicting labels for an id resolve to toxic. Votes
    for rows with the same id are merged, so a voter fires if it fires on any of their texts.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", text_or_empty())
    representatives, metrics = _select_representatives(texts, labels)
    labelled = Lookup(representatives.dropna(), ["doc_id"]).join(texts)
    voters = [
        *voters,
        *_build_mined_voters(
            _select_discriminative_terms(labelled, metrics["labelled"], max_terms)
        ),
    ]
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"the label model takes {MAX_VOTERS} voters, the mined ones included"
        )
    vote_mask = apply_text_scalar_udf(
        spark, partial(_compute_vote_bitmasks, voters), pa.int64()
    )
    by_document = texts.select("doc_id", vote_mask.alias("ballot")).groupBy("doc_id")
    merged_votes = by_document.agg(F.bit_or("ballot").alias("ballot"))
    document_votes = materialize(merged_votes.join(representatives, "doc_id"))
    label_model, posteriors = _fit_vote_model(document_votes, len(voters))
    sampled_votes = bounded_sample(
        document_votes, F.col("doc_id"), max_examples, metrics["originals"]
    )
    sample = posteriors.join(sampled_votes)
    soft_labels = sample.select(
        "doc_id", F.coalesce("label", "posterior").alias("label")
    )
    label_lookup = Lookup(soft_labels, ["doc_id"], examples=F.count("*"))
    examples = label_lookup.join(texts)
    lexicon_terms = [
        term
        for voter in voters
        if isinstance(voter, LexiconVoter)
        for term in voter.terms
    ]
    discriminative_terms = _select_discriminative_terms(
        examples, label_lookup.totals["examples"], max_terms
    )
    terms = list(dict.fromkeys([*discriminative_terms, *lexicon_terms]))[:max_terms]
    return ToxicityModel(terms, *_fit_classifier(examples, terms), voters, label_model)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its full text.

    A null or empty text gets the same low score as a text with none of the model's terms.
    """

    def score_batch(texts: pa.Array) -> np.ndarray:
        rows, term_indices, values = TermBlock(texts).features(model.terms)
        contributions = (model.weights[term_indices] * values).sum(axis=1)
        return sigmoid(model.bias + np.bincount(rows, contributions, len(texts)))

    scores = apply_text_scalar_udf(documents.sparkSession, score_batch, pa.float64())
    return documents.select("doc_id", scores.alias("score"))


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), NOT_PUNCTUATION)


def _stems(words: pa.Array, length: int) -> pa.Array:
    wildcard = pa.scalar("*", words.type)
    separator = pa.scalar("", words.type)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), wildcard, separator
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of 32-bit integers and their counts."""
    pairs = np.sort((left << 32) | right)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    unique_pairs = pairs[run_starts]
    return (
        unique_pairs >> 32,
        unique_pairs & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def _select_representatives(
    texts: DataFrame, labels: DataFrame
) -> tuple[DataFrame, dict]:
    """Select one ``doc_id`` per near-duplicate cluster, preferring one with a ``label``."""

    def compute_minhash(batch: pa.Array) -> np.ndarray:
        hashes, _, offsets = hash_windows(_words(batch), FAMILY_WORDS)
        min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes, list_parent_indices(np.diff(offsets)), hashes.view(np.int64)
        )
        return min_hashes

    cluster_key = apply_text_scalar_udf(texts.sparkSession, compute_minhash, pa.int64())
    document_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("double")).alias("label")
    )
    sort_key = F.struct(F.isnull("label").alias("is_unlabelled"), "doc_id", "label")
    representatives = (
        texts.dropna()
        .select("doc_id", cluster_key.alias("family"))
        .join(document_labels, "doc_id", "left")
        .groupBy("family")
        .agg(F.min(sort_key).alias("original"))
        .select("original.doc_id", "original.label")
    )
    return materialize_observed(
        representatives, originals=F.count("*"), labelled=F.count("label")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        block = TermBlock(batch["text"])
        rows, term_indices, _ = block.find(block.vocabulary)
        toxic_counts = np.bincount(
            term_indices, batch["label"].to_numpy()[rows]
        ).astype(np.float64)
        columns = [
            block.vocabulary.cast(pa.string()),
            np.bincount(term_indices),
            toxic_counts,
        ]
        yield pa.record_batch(columns, ["term", "documents", "toxic"])


def _select_discriminative_terms(
    examples: DataFrame, num_examples: int, max_terms: int
) -> dict[str, float]:
    """Map terms overrepresented in toxic examples to their precision, most significant first."""
    counts, metrics = materialize_observed(
        examples.select("text", "label")
        .mapInArrow(_count_terms, "term string, documents long, toxic double")
        .groupBy("term")
        .agg(
            F.sum("documents").alias("documents"),
            F.round(F.sum("toxic"), 6).alias("toxic"),
        )
        .filter("documents > 1"),
        base_rate=F.sum("toxic") / F.sum("documents"),
    )
    base_rate = metrics["base_rate"] or 0.0
    precision = F.col("toxic") / F.col("documents")
    if not 0 < base_rate < 1:
        return {}
    divergence = _kl_divergence_term(precision, base_rate) + _kl_divergence_term(
        1 - precision, 1 - base_rate
    )
    log_likelihood_ratio = F.col("documents") * divergence
    significant_terms = counts.filter(
        (precision >= max(WEAK_PRECISION, base_rate))
        & (log_likelihood_ratio >= math.log(4 * num_examples))
    )
    return dict(
        significant_terms.orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", precision)
        .take(max_terms)
    )


def _kl_divergence_term(observed: Column, expected: float) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _build_mined_voters(precisions: dict[str, float]) -> list[LexiconVoter]:
    """Build voters, assigning strong terms round-robin so that more evidence yields more votes.

    Weak terms also occur in clean texts, so they count only when several words match.
    """
    strong_terms = [
        term for term, precision in precisions.items() if precision >= STRONG_PRECISION
    ]
    stems = [term for term in strong_terms if term.endswith("*")]
    words = [term for term in strong_terms if not term.endswith("*")]
    strong_voters = [
        LexiconVoter(f"mined {kind} {index + 1}", terms[index::NUM_STRONG_VOTERS])
        for kind, terms in (("words", words), ("stems", stems))
        for index in range(NUM_STRONG_VOTERS)
    ]
    count_voter = LexiconVoter("several mined words", list(precisions), least=3)
    density_voter = LexiconVoter(
        "dense mined words", list(precisions), least=2, least_share=0.01
    )
    return [*strong_voters, count_voter, density_voter]


def _compute_vote_bitmasks(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Encode each text's votes as a bitmask with one bit per voter."""
    block = TermBlock(texts)
    return sum(
        voter.vote(block).astype(np.int64) << bit for bit, voter in enumerate(voters)
    )


def _fit_vote_model(
    document_votes: DataFrame, voter_count: int
) -> tuple[LabelModel, Lookup]:
    """Return the fitted label model and a ``posterior`` for each of up to 2 ** MAX_VOTERS masks."""
    pattern_counts = document_votes.groupBy("ballot", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    vote_masks, labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    votes = (vote_masks[:, None] >> np.arange(voter_count)) & 1
    model = fit_label_model(votes, counts, labels)
    is_run_start = run_start_mask(vote_masks)
    posteriors = pa.table(
        {"ballot": vote_masks, "posterior": model.posterior(votes)}
    ).filter(is_run_start)
    return model, Lookup(
        document_votes.sparkSession.createDataFrame(posteriors), ["ballot"]
    )


def _fit_classifier(examples: DataFrame, terms: list[str]) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on the features of matched terms, using soft labels.

    Length weights are capped at zero, so abuse isn't missed in texts shorter than the examples.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        rows, term_indices, values = TermBlock(texts).features(terms)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        return [
            pa.ListArray.from_arrays(offsets, column)
            for column in (term_indices, *values.T)
        ]

    features = apply_text_struct_udf(
        examples.sparkSession, extract_features, _TERM_FEATURES_SCHEMA
    )
    table = (
        examples.select(features.alias("held"), "label")
        .select("held.*", "label")
        .groupBy(*_TERM_FEATURES_SCHEMA.names)
        .agg(F.count("*").alias("documents"), F.sum("label").alias("toxic"))
        .toArrow()
    )
    rows = pc.list_parent_indices(table["terms"]).to_numpy()
    columns, *values = (
        pc.list_flatten(table[name]).to_numpy() for name in _TERM_FEATURES_SCHEMA.names
    )
    document_counts = table["documents"].to_numpy()
    toxic_counts = table["toxic"].to_numpy()
    weights = np.zeros((len(values), len(terms)))
    bias = np.array([UNTRAINED_LOG_ODDS])

    def clip_length_weights() -> None:
        np.minimum(weights[-1], 0, out=weights[-1])

    def compute_gradients() -> list[np.ndarray]:
        clip_length_weights()
        contributions = sum(
            weight[columns] * value
            for weight, value in zip(weights, values, strict=True)
        )
        errors = (
            document_counts
            * sigmoid(bias + np.bincount(rows, contributions, len(table)))
            - toxic_counts
        )
        weight_gradients = [
            np.bincount(columns, errors[rows] * value, len(terms)) for value in values
        ]
        return [
            np.stack(weight_gradients) + weights / WEIGHT_VARIANCE,
            errors.sum() + (bias - UNTRAINED_LOG_ODDS) / WEIGHT_VARIANCE,
        ]

    minimize_with_adam([weights, bias], compute_gradients, TRAINING_STEPS, rate=0.2)
    clip_length_weights()
    return weights.T, float(bias[0])
