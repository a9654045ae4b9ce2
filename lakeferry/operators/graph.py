"""Graph algorithms for the foreign key graph, implemented as iterative joins.

Edges are directed from ``tail`` to ``head``, both bigint. Each iteration is checkpointed to the
shared folder, which truncates lineage so a lost executor costs at most one iteration. No algorithm
computes the transitive closure: all keep constant state per node and run until convergence. The
edges of a high-degree node are never collected in one task: partial aggregation reduces them before
the shuffle, and joins have unique keys on one side, so adaptive execution can split the skewed side.

Nodes are ranked by ``xxhash64``, which permutes the 64-bit integers. Ranks therefore never tie, and
are independent of table creation order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize, materialize_observed

TRIM_RETENTION_THRESHOLD = 0.75

MAX_SHORTCUT_LENGTH = 2**31
"""Cap on shortcut length, which would otherwise keep doubling on a cycle until it overflows."""


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    return edges.filter("tail <> head").distinct()


def contract_components(edges: DataFrame, components: Lookup) -> DataFrame:
    """Return the edges between components. A node without a ``component`` is its own component."""
    for endpoint, other_endpoint in (("tail", "head"), ("head", "tail")):
        labelled = components.join(edges.withColumnRenamed(endpoint, "node"), "left")
        edges = labelled.selectExpr(
            other_endpoint, f"coalesce(component, node) AS {endpoint}"
        )
    return simplify_edges(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the minimum ID in its weakly connected ``component``.

    Each node takes the minimum label of its neighbours and its parent, and propagates that label
    to its previous parent. With shortcutting and hooking, based on Shiloach and Vishkin (1982), a
    chain of a million nodes converges in about forty iterations.
    """
    neighbours = _to_bidirectional_edges(materialize(edges)).selectExpr(
        "tail AS node", "head AS component"
    )

    def propagate_labels(state: DataFrame) -> DataFrame:
        labels = state.selectExpr("node AS component", "component AS answer")
        messages = neighbours.union(state.select("node", "component")).join(
            labels, "component"
        )
        return (
            messages.selectExpr("node", "answer", "NULL AS before")
            .union(state.selectExpr("former", "component", "NULL"))
            .union(state.select("node", "component", "component"))
            .groupBy("node")
            .agg(
                F.expr("min(answer) AS component"),
                F.expr("min(before) AS former"),
                F.expr("min(answer) < min(before) AS changed"),
            )
        )

    min_label = F.expr("least(node, min(component)) AS component")
    initial_state = neighbours.groupBy("node").agg(min_label, F.expr("node AS former"))
    return _iterate_until_converged(initial_state, propagate_labels).drop("former")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with the minimum ID in its ``component``; others may be omitted.

    For each node, find the minimum rank reachable forwards and backwards. If the two are equal, it
    is in the component of the node with that rank. Otherwise it can share a component only with
    nodes that have the same pair of ranks, so all other edges are removed and the search repeats.
    """
    label_dfs = [edges.selectExpr("tail AS node", "head AS label").limit(0)]
    edges, edge_count = _trim_edges(edges)
    while edge_count:
        ranks = (
            _propagate_best_rank(edges)
            .groupBy("node")
            .agg(
                F.expr("max(if(is_forward, best, NULL)) AS ahead"),
                F.expr("max(if(is_forward, NULL, best)) AS behind"),
            )
        )
        label_dfs.append(
            ranks.filter("ahead = behind").selectExpr("node", "ahead AS label")
        )
        unassigned = ranks.filter("ahead <> behind")
        candidate_edges = edges.join(
            unassigned.withColumnRenamed("node", "tail"), "tail"
        ).join(
            unassigned.withColumnRenamed("node", "head"), ["head", "ahead", "behind"]
        )
        edges, edge_count = _trim_edges(candidate_edges.select("tail", "head"))
    return _relabel_by_min_node(reduce(DataFrame.unionByName, label_dfs))


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` from each ``node`` with an outgoing edge. Requires a DAG.

    Uses path doubling: each node's longest known path is extended by that of its end node, so the
    number of iterations is logarithmic in the length of a chain.
    """
    one_hop_paths = materialize(edges).selectExpr(
        "tail AS node", "1L AS length", "head AS finish"
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        suffixes = paths.selectExpr(
            "node AS finish", "length AS more", "finish AS further"
        )
        extended = one_hop_paths.unionByName(paths).join(suffixes, "finish")
        return (
            extended.selectExpr(
                "node", "length + more AS length", "further AS finish", "0 AS before"
            )
            .unionByName(paths.selectExpr("*", "length AS before"))
            .groupBy("node")
            .agg(
                F.expr("max(length) AS length"),
                F.expr("max_by(finish, length) AS finish"),
                F.expr("max(length) > max(before) AS changed"),
            )
        )

    initial_state = one_hop_paths.groupBy("node", "length").agg(
        F.expr("max(finish) AS finish")
    )
    return _iterate_until_converged(initial_state, extend_paths)


def find_nearest_sources(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its minimum ``hops`` and nearest ``start`` (lowest ID on ties).

    Uses pointer jumping: each node is updated from its predecessors and from one ancestor whose
    distance doubles each iteration, so the iteration count is logarithmic in the length of a chain.
    """
    predecessors = materialize(edges).selectExpr(
        "head AS node", "tail AS via", "1L AS span"
    )
    min_aggs = [F.min(name).alias(name) for name in ("best", "via", "span")]

    def relax_edges(state: DataFrame) -> DataFrame:
        ancestor_state = state.selectExpr(
            "node AS via", "best AS heard", "via AS further", "span AS more"
        )
        shortcuts = state.selectExpr(
            *predecessors.columns, f"span < {MAX_SHORTCUT_LENGTH} AS doubles"
        )
        messages = (
            shortcuts.union(predecessors.selectExpr("*", "false"))
            .join(ancestor_state, "via")
            .selectExpr(
                "node",
                "nvl2(heard, struct(heard.hops + span AS hops, heard.start), NULL) AS best",
                "if(doubles, further, NULL) AS via",
                "if(doubles, span + more, NULL) AS span",
                "NULL AS before",
            )
        )
        current_best = state.selectExpr("node", "best", "NULL", "NULL", "best")
        changed = F.expr("NOT min(best) <=> min(before) AS changed")
        return messages.union(current_best).groupBy("node").agg(*min_aggs, changed)

    seeds = source_nodes.selectExpr("node", "struct(0L AS hops, node AS start) AS best")
    initial_state = (
        predecessors.unionByName(seeds, allowMissingColumns=True)
        .groupBy("node")
        .agg(*min_aggs)
    )
    reachable = _iterate_until_converged(initial_state, relax_edges).filter(
        "best IS NOT NULL"
    )
    return reachable.selectExpr("node", "int(best.hops) AS hops", "best.start")


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_observed(edges, edges=F.count("*"))
    return materialized, metrics["edges"]


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("""inline(array(struct(true AS is_forward, tail, head),
                        struct(false AS is_forward, head AS tail, tail AS head)))""")


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop the edges of nodes with zero in-degree or out-degree until an iteration removes too few."""
    edges, edge_count = _checkpoint_edges(edges)
    previous_count = float("inf")
    while 0 < edge_count < previous_count * TRIM_RETENTION_THRESHOLD:
        internal_nodes = (
            _to_bidirectional_edges(edges)
            .groupBy("tail")
            .agg(F.expr("min(is_forward) <> max(is_forward) AS is_passable"))
            .filter("is_passable")
        )
        retained_edges = edges.join(internal_nodes, "tail", "left_semi").join(
            internal_nodes.withColumnRenamed("tail", "head"), "head", "left_semi"
        )
        previous_count = edge_count
        edges, edge_count = _checkpoint_edges(retained_edges)
    return edges, edge_count


def _propagate_best_rank(edges: DataFrame) -> DataFrame:
    """Return the minimum reachable rank, ``best``, per node and direction, including the node's own.

    Each node is updated from its neighbours and its current ``best`` node, to shortcut long cycles.
    """
    bidirectional_edges = _to_bidirectional_edges(edges)
    neighbours = bidirectional_edges.selectExpr(
        "is_forward", "tail AS node", "xxhash64(head) AS best"
    )

    def propagate_ranks(state: DataFrame) -> DataFrame:
        ranks = state.selectExpr(
            "is_forward", "xxhash64(node) AS best", "best AS answer"
        )
        messages = neighbours.unionByName(state).join(ranks, ["is_forward", "best"])
        return (
            messages.selectExpr(
                "is_forward", "node", "answer AS best", "NULL AS before"
            )
            .unionByName(state.selectExpr("*", "best AS before"))
            .groupBy("is_forward", "node")
            .agg(
                F.expr("min(best) AS best"),
                F.expr("min(best) < min(before) AS changed"),
            )
        )

    self_ranks = neighbours.selectExpr(
        "explode(array(true, false)) AS is_forward", "node", "xxhash64(node) AS best"
    )
    grouped_ranks = neighbours.unionByName(self_ranks).groupBy("is_forward", "node")
    return _iterate_until_converged(
        grouped_ranks.agg(F.expr("min(best) AS best")), propagate_ranks
    )


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step``, which adds a ``changed`` column, until no row changes."""
    while True:
        materialized, metrics = materialize_observed(
            step(state), changes=F.count_if("changed")
        )
        state = materialized.drop("changed")
        if not metrics["changes"]:
            return state


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    labels = materialize(labels)
    component_lookup = Lookup(
        labels.groupBy("label").agg(F.expr("min(node) AS component")), ["label"]
    )
    return component_lookup.join(labels).select("node", "component")
