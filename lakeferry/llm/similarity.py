"""Cluster near duplicates using an exact Jaccard self-join with adaptive prefix filtering.

1. Deduplicate identical shingle sets, linking each document to the lowest id with the same set.
2. Build an inverted index of all set prefixes to get the exact length of each posting list.
3. Use these lengths to weigh the cost of a longer prefix against the candidates it prunes, and pick
   the cheapest required match count per document. A document that can't reach it has no partner.
4. Use the lowest id in each token's posting list, its *hub*, as a blocking key. Similar documents
   share many tokens, so assigning each to its few main hubs puts them in a common block. Only these
   documents' sets are shuffled.
5. Run the prefix filter on each block and verify candidates in *tiles* of bounded size. An
   oversized block is first joined in overlapping tiles, which connects most of it. Documents outside
   its largest component are then compared with the whole block, so that no link is missed.

Candidate pairs exist only inside a tile, which normally returns fewer links than it has documents.
The cost is quadratic only for a block that shares most of its text yet splits into many components.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common.arrays import sizes_to_offsets, concat_ranges
from lakeferry.llm.common.documents import anti_join
from lakeferry.llm.common.spans import let
from lakeferry.llm.common.tasks import apply_text_struct_udf
from lakeferry.llm.methods import prefix_filter
from lakeferry.llm.shingles import ShingleOrder
from lakeferry.operators.graph import connected_components
from lakeferry.runtime.joins import Lookup, salted_join
from lakeferry.runtime.scratch import materialize

SIGNATURE_SCHEMA = pa.schema(
    [
        ("size", pa.int32()),
        ("slack", pa.int32()),
        ("most_matches", pa.int32()),
        ("digest", pa.binary()),
        ("prefix", pa.list_(pa.int64())),
    ]
)
LINK_SCHEMA = "doc_id long, partner_id long, similarity double"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: ``width`` words per shingle and a minimum Jaccard similarity of ``percent``.

    By default a pair is verified only if it could still merge two components. With ``every_link``
    all similar pairs of distinct sets are found, at a cost that grows with their number.

    A tile holds about ``tile_tokens`` tokens per side, with each set counting as at least
    ``least_weight`` tokens. Neither setting affects the result.
    """

    width: int = 5
    percent: int = 80
    every_link: bool = False
    tile_tokens: int = 2**19
    least_weight: int = 2**10

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity 1 to 100 percent"
            )


@dataclass(frozen=True)
class NearDuplicates:
    """The result of a similarity self-join.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its
    connected component. ``links`` has verified pairs of ``doc_id`` and ``partner_id`` with their
    ``similarity``. Documents with identical sets are linked only to the lowest id among them, which
    represents them in all other links. With ``every_link``, ``members`` also has ``n_links``: the
    number of other similar documents, including exact duplicates.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> NearDuplicates:
    """Find near duplicates with a self-join that is exact except for shingle hash collisions.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    width is one shingle. A null text or one without words has no shingles and is never linked. A
    row with a null id is never linked either, and its component is null. Rows with the same id are
    treated as one document, which is linked if any of its texts matches.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    order = spark.sparkContext.broadcast(ShingleOrder.learn(texts, rule.width))
    signature = apply_text_struct_udf(
        spark, partial(_compute_signatures, order, rule), SIGNATURE_SCHEMA
    ).alias("signature")
    signatures = materialize(
        texts.select("doc_id", signature).select("doc_id", "signature.*")
    )
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND size > 0")
    unique_signatures = _materialize_with_shuffle_cleanup(
        _deduplicate_signatures(valid_signatures)
    )
    candidates = _with_shingle_sets(
        _materialize_with_shuffle_cleanup(_plan_probes(unique_signatures)), texts, order
    )
    near_links = _find_tile_links(candidates, rule)
    exact_links = _link_exact_duplicates(valid_signatures, unique_signatures)
    links = near_links.union(exact_links)
    components = connected_components(_links_to_edges(links)).withColumnRenamed(
        "node", "doc_id"
    )
    members = signatures.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(size) AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
    )
    if rule.every_link:
        members = members.join(
            _count_links(near_links, exact_links), "doc_id", "left"
        ).fillna(0, "n_links")
    return NearDuplicates(members, links)


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the lowest id in each component, and rows with a null id."""
    members = find_near_duplicates(documents, rule).members
    return anti_join(
        documents, members.filter("doc_id <> component_id").select("doc_id")
    )


def _compute_signatures(
    order: Broadcast, rule: SimilarityConfig, texts: pa.Array
) -> list:
    tokens, offsets = order.value.sets(texts)
    sizes = np.diff(offsets)
    slack = sizes - prefix_filter.min_overlap(sizes, rule.percent)
    prefix_lengths = np.minimum(sizes, slack + prefix_filter.indexed_matches(sizes))
    digests = [
        hashlib.sha256(tokens[start:end]).digest()[:16]
        for start, end in pairwise(offsets)
    ]
    prefixes = pa.ListArray.from_arrays(
        sizes_to_offsets(prefix_lengths),
        tokens[concat_ranges(offsets[:-1], prefix_lengths)],
    )
    return [
        sizes,
        slack,
        prefix_filter.most_matches(sizes, rule.percent),
        digests,
        prefixes,
    ]


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Return one row per signature, with its lowest id as ``doc_id`` and highest as ``last_id``."""
    return signatures.groupBy("digest", "size", "slack", "most_matches").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_id"),
        F.first("prefix").alias("prefix"),
    )


def _link_exact_duplicates(
    signatures: DataFrame, unique_signatures: DataFrame
) -> DataFrame:
    representatives = unique_signatures.filter("doc_id < last_id").selectExpr(
        "digest", "doc_id AS partner_id"
    )
    duplicates = Lookup(representatives, ["digest"]).join(
        signatures.select("digest", "doc_id")
    )
    return duplicates.filter("doc_id <> partner_id").selectExpr(
        "doc_id", "partner_id", "1D AS similarity"
    )


def _count_links(near_links: DataFrame, exact_links: DataFrame) -> DataFrame:
    """Compute ``n_links`` for each linked document, counting per set, not per duplicate pair."""
    exact_links = exact_links.distinct()
    duplicate_counts = exact_links.groupBy("partner_id").agg(
        F.count("*").alias("copies")
    )
    symmetric_links = near_links.select("doc_id", "partner_id").union(
        near_links.select("partner_id", "doc_id")
    )
    representative_counts = materialize(
        symmetric_links.join(duplicate_counts, "partner_id", "left")
        .select("doc_id", (1 + F.zeroifnull("copies")).alias("n_links"))
        .union(duplicate_counts)
        .groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    count_lookup = Lookup(
        representative_counts.withColumnRenamed("doc_id", "partner_id"), ["partner_id"]
    )
    inherited_counts = count_lookup.join(exact_links).select("doc_id", "n_links")
    return (
        representative_counts.union(inherited_counts)
        .groupBy("doc_id")
        .agg(F.max("n_links").alias("n_links"))
    )


def _plan_probes(signatures: DataFrame) -> DataFrame:
    """Return the sets that may have a partner, with their ``required`` match count and ``hubs``.

    A token's ``level`` is the lowest required match count that puts it in the prefix. A large
    cluster of near duplicates shares its prefix tokens, so the longest posting lists are salted.
    """
    set_columns = ["doc_id", "size", "most_matches"]
    postings = signatures.select(
        *set_columns, "slack", F.posexplode("prefix")
    ).selectExpr(*set_columns, "col AS token", "greatest(pos - slack + 1, 1) AS level")
    token_stats = postings.groupBy("token").agg(
        (F.count("*") - 1).alias("others"), F.min("doc_id").alias("hub")
    )
    return (
        salted_join(
            postings,
            _materialize_with_shuffle_cleanup(token_stats.filter("others > 0")),
            ["token"],
            "inner",
        )
        .groupBy(*set_columns, "hub")
        .agg(F.collect_list(F.struct("level", "others")).alias("shared"))
        .groupBy(*set_columns)
        .agg(
            F.flatten(F.collect_list("shared")).alias("shared"),
            F.expr(
                "sort_array(collect_list(struct(size(shared) AS tokens, hub))) AS hubs"
            ),
        )
        .withColumns({"required": _choose_required_matches(), "hubs": _prune_hubs()})
        .select("doc_id", "size", "required", "hubs")
        .filter("required > 0 AND size(hubs) > 0")
    )


def _prune_hubs() -> Column:
    """Drop the hubs that only a few of a set's tokens map to.

    Two similar sets share ``most_matches`` indexed tokens. If each skips fewer than half that many
    tokens, they still have at least one hub in common.
    """

    def count_skipped(acc: Column, hub: Column) -> Column:
        token_count = acc[0] + hub["tokens"]
        return F.array(
            token_count, acc[1] + (2 * token_count < F.col("most_matches")).cast("int")
        )

    num_skipped = F.aggregate("hubs", F.lit([0, 0]), count_skipped)[1]
    return F.slice("hubs.hub", num_skipped + 1, F.size("hubs"))


def _choose_required_matches() -> Column:
    """Choose the cheapest required match count from 1, 2, 4 and so on, up to ``most_matches``.

    Each posting costs one step and each candidate costs the size of two sets. A candidate accounts
    for one posting per required match. If the prefix has fewer shared tokens than required, there
    can be no candidate and the result is 0.
    """

    def estimate_cost(matches: Column, shared: Column) -> Column:
        num_postings = F.aggregate(
            shared, F.lit(0.0), lambda total, token: total + token["others"]
        )
        is_feasible = (F.size(shared) >= matches).cast("int")
        cost = num_postings + is_feasible * num_postings / matches * 2 * F.col("size")
        return F.struct(cost.alias("cost"), (is_feasible * matches).alias("matches"))

    def evaluate_option(exponent: Column) -> Column:
        matches = F.least(
            F.call_function("shiftleft", F.lit(1), exponent), "most_matches"
        )
        prefix_tokens = F.filter("shared", lambda token: token["level"] <= matches)
        return let(prefix_tokens, lambda shared: estimate_cost(matches, shared))

    exponents = F.sequence(F.lit(0), F.ceil(F.log2("most_matches")).cast("int"))
    return F.array_min(F.transform(exponents, evaluate_option))["matches"]


def _materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its large shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _with_shingle_sets(
    probes: DataFrame, texts: DataFrame, order: Broadcast
) -> DataFrame:
    """Add a ``tokens`` column. Recomputing these few sets is cheaper than storing all sets.

    Duplicate rows are dropped, since tiles are assigned by id and they would all land in one tile.
    """

    def compute_shingle_sets(batch: pa.Array) -> list[pa.Array]:
        tokens, offsets = order.value.sets(batch)
        return [pa.ListArray.from_arrays(offsets, tokens)]

    shingle_sets = apply_text_struct_udf(
        texts.sparkSession,
        compute_shingle_sets,
        pa.schema([("tokens", pa.list_(pa.int64()))]),
    )
    joined = (
        Lookup(probes, ["doc_id"])
        .join(texts)
        .withColumn("tokens", shingle_sets["tokens"])
    )
    return materialize(
        joined.filter(F.size("tokens") == F.col("size")).drop("text").distinct()
    )


def _find_tile_links(candidates: DataFrame, rule: SimilarityConfig) -> DataFrame:
    weight = F.least(
        F.greatest("size", F.lit(rule.least_weight)) / rule.tile_tokens, F.lit(1.0)
    )
    assignments = candidates.select(
        "doc_id",
        "required",
        "tokens",
        F.explode("hubs").alias("hub"),
        weight.alias("weight"),
    )
    block_sizes = assignments.groupBy("hub").agg(
        F.expr("ceil(sum(weight)) AS tiles"), F.expr("count(*) AS n")
    )
    num_oversized = F.count_if(F.col("tiles") > 1)
    block_lookup = Lookup(
        block_sizes.filter("n > 1").drop("n"), ["hub"], crowds=num_oversized
    )
    assignments = block_lookup.join(assignments).withColumn(
        "component", F.col("doc_id")
    )
    overlapping_tiles = F.array_distinct(
        F.array(*[_hash_bucket(F.col("tiles"), seed) for seed in range(2)])
    )
    initial_links = _join_tiles(assignments, overlapping_tiles, rule)
    if not block_lookup.totals["crowds"]:
        return initial_links
    oversized = assignments.filter("tiles > 1")
    if rule.every_link:
        return initial_links.union(_find_remaining_links(oversized, rule)).distinct()
    components = connected_components(_links_to_edges(initial_links)).toDF(
        "doc_id", "least"
    )
    with_components = oversized.join(components, "doc_id", "left").withColumn(
        "component", F.nvl("least", "doc_id")
    )
    return initial_links.union(
        _find_remaining_links(materialize(with_components), rule)
    )


def _find_remaining_links(oversized: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compare all pairs in an oversized block, except pairs within its largest component.

    Documents outside that component are hashed into the first buckets, and the component into the
    later ones. A tile pairs one of the first buckets with itself or any later bucket.
    """
    component_weights = oversized.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    splits = component_weights.groupBy("hub").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("outer"),
        F.ceil(F.max("weight")).alias("inner"),
    )
    outer, inner = F.col("outer"), F.col("inner")
    in_largest = F.col("component") == F.col("largest")
    bucket = F.when(in_largest, outer + _hash_bucket(inner, 0)).otherwise(
        _hash_bucket(outer, 0)
    )
    paired_buckets = F.sequence(
        F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
    )
    tiles = F.transform(
        paired_buckets,
        lambda other: F.greatest(bucket, other) * outer + F.least(bucket, other),
    )
    return _join_tiles(
        Lookup(splits.filter(outer > 0), ["hub"]).join(oversized), tiles, rule
    )


def _hash_bucket(choices: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "hub", F.lit(seed)), choices)


def _join_tiles(visits: DataFrame, tiles: Column, rule: SimilarityConfig) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        pairs = prefix_filter.find_similar_pairs(
            pc.list_flatten(tile["tokens"]).to_numpy(),
            pc.list_value_length(tile["tokens"]).to_numpy().astype(np.int64),
            tile["required"].to_numpy(),
            tile["component"].to_numpy(),
            rule.percent,
            rule.every_link,
        )
        links = np.fromiter(
            pairs, [("probe", "i8"), ("partner", "i8"), ("similarity", "f8")]
        )
        ids = tile["doc_id"].to_numpy()
        columns = [ids[links["probe"]], ids[links["partner"]], links["similarity"]]
        return pa.table(columns, ["doc_id", "partner_id", "similarity"])

    tiled = visits.select(
        "hub",
        F.explode(tiles).alias("tile"),
        "doc_id",
        "component",
        "required",
        "tokens",
    )
    links = tiled.groupBy("hub", "tile").applyInArrow(join_tile, LINK_SCHEMA)
    return materialize(links.distinct())


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("doc_id AS tail", "partner_id AS head")
