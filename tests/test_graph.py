"""Test graph algorithms against naive searches on graphs with long chains, cycles and hubs."""

from __future__ import annotations

import random
from functools import cache
from itertools import pairwise

import pytest

from lakeferry.operators import graph
from lakeferry.runtime.fanout import to_dataframe
from tests.support import collect_as_dict


def generate_edges() -> set[tuple[int, int]]:
    rng = random.Random(3)
    random_edges = {
        (rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(150)
    }
    chain = set(pairwise(rng.sample(range(1_000, 2_000), 120)))
    cycle = {*pairwise(range(2_000, 2_080)), (2_079, 2_000)}
    hub = {(spoke, 2_000) for spoke in range(3_000, 3_200)}
    two_cycle_chain = {
        *pairwise(range(4_000, 4_012)),
        *[(n + 1, n) for n in range(4_000, 4_012, 2)],
    }
    return {
        (a, b)
        for a, b in random_edges | chain | cycle | hub | two_cycle_chain
        if a != b
    }


def compute_hop_distances(start: int, edges: set[tuple[int, int]]) -> dict[int, int]:
    hops, frontier = {}, {start}
    while frontier:
        hops |= dict.fromkeys(frontier, max(hops.values(), default=-1) + 1)
        frontier = {head for tail, head in edges if tail in frontier} - hops.keys()
    return hops


EDGES = generate_edges()
NODES = {node for edge in EDGES for node in edge}


def create_edges_df(spark, edges):
    return to_dataframe(spark, sorted(edges), "tail bigint, head bigint")


def test_connected_components(spark):
    undirected_edges = EDGES | {(head, tail) for tail, head in EDGES}
    actual = collect_as_dict(
        graph.connected_components(create_edges_df(spark, EDGES)), "node", "component"
    )
    assert actual == {
        node: min(compute_hop_distances(node, undirected_edges)) for node in NODES
    }


def test_strongly_connected_components(spark):
    reachable = {node: compute_hop_distances(node, EDGES) for node in NODES}
    expected = {
        node: min(n for n in reachable[node] if node in reachable[n]) for node in NODES
    }
    actual = collect_as_dict(
        graph.strongly_connected_components(create_edges_df(spark, EDGES)),
        "node",
        "component",
    )
    assert {node: actual.get(node, node) for node in NODES} == expected


def test_longest_paths(spark):
    dag_edges = {(tail, head) for tail, head in EDGES if tail < head} | {
        (2_000, 2_079),
        (5, 2_040),
    }

    @cache
    def longest_path_length(node: int) -> int:
        return max(
            (1 + longest_path_length(head) for tail, head in dag_edges if tail == node),
            default=0,
        )

    actual = collect_as_dict(
        graph.longest_paths(create_edges_df(spark, dag_edges)), "node", "length"
    )
    assert actual == {tail: longest_path_length(tail) for tail, _ in dag_edges}


@pytest.mark.parametrize("starts", [[], [-7, 3, 11, 4_004, 9_999]])
def test_find_nearest_sources(spark, starts):
    candidates = [
        (n, hops, start)
        for start in starts
        for n, hops in compute_hop_distances(start, EDGES).items()
    ]
    expected = {
        min(candidate for candidate in candidates if candidate[0] == node)
        for node, _, _ in candidates
    }
    sources_df = to_dataframe(spark, [(start,) for start in starts], "node bigint")
    assert sorted(
        graph.find_nearest_sources(create_edges_df(spark, EDGES), sources_df).collect()
    ) == sorted(expected)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_materialize = graph.materialize_observed

    def materialize_spy(*args, **metrics):
        calls.append(1)
        return original_materialize(*args, **metrics)

    monkeypatch.setattr(graph, "materialize_observed", materialize_spy)
    chain_df = spark.range(60).selectExpr("id AS tail", "id + 1 AS head")
    actual_df = graph.find_nearest_sources(chain_df, spark.range(1).toDF("node"))
    assert collect_as_dict(actual_df, "node", "hops") == {
        node: node for node in range(61)
    }
    assert len(calls) <= 7
