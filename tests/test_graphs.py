"""Tests for graph algorithms on star graphs, long chains and cycles."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from moodtide.operators import graphs
from moodtide.operators.graphs import connected_components, find_roots, page_rank
from tests.compare import assert_same_rows


def build_edges(spark, edges, *column_names):
    return spark.createDataFrame(pa.table(list(zip(*edges)), names=column_names))


def test_page_rank_on_skewed_graph_matches_dense_power_iteration(spark, eager_hot_keys):
    num_nodes = 1500
    edges = [(0, leaf) for leaf in range(1, num_nodes)] + [
        (leaf, leaf // 7) for leaf in range(1, num_nodes, 3)
    ]
    adjacency = np.zeros((num_nodes, num_nodes))
    adjacency[tuple(zip(*edges))] = 1
    in_degrees = adjacency.sum(axis=0).astype(int)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(4):
        scores = 0.15 / num_nodes + 0.85 * (scores / adjacency.sum(axis=1)) @ adjacency
    ranked_df = page_rank(
        build_edges(spark, edges, "source", "target"), iterations=4, damping=0.85
    )
    assert_same_rows(
        ranked_df, zip(range(num_nodes), scores.tolist(), in_degrees.tolist())
    )


def test_connected_components_on_chain_star_and_pair(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, leaf) for leaf in range(101, 1500)]
        + [(-1, -2)]
    )
    members = defaultdict(set)
    for node, component in connected_components(
        build_edges(spark, edges, "a", "b")
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {-1, -2},
        set(range(61)),
        set(range(100, 1500)),
    ]


def test_find_roots_on_deep_chain_star_and_cycles(spark, eager_hot_keys):
    chain = [(node, node - 1) for node in range(1, 130)]
    star = [(leaf, 1000) for leaf in range(1001, 2500)]
    cycles = [(-1, -1), (-2, -3), (-3, -2), (-4, -3)]
    assert_same_rows(
        find_roots(build_edges(spark, chain + star + cycles, "node", "parent")),
        [(node, 0, node) for node, _ in chain]
        + [(leaf, 1000, 1) for leaf, _ in star]
        + [(node, None, None) for node, _ in cycles],
    )


def test_contraction_stops_at_edge_count_threshold(spark, monkeypatch):
    edge_counts = []
    original_contract = graphs._contract
    monkeypatch.setattr(
        graphs,
        "_contract",
        lambda edges, *args: edge_counts.append(edges.count())
        or original_contract(edges, *args),
    )
    edges = [(node, node + 1) for node in range(300) if node != 99] + [(-1, -2)]
    members = defaultdict(set)
    for node, component in connected_components(
        build_edges(spark, edges, "a", "b"), last_edges=100
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {-1, -2},
        set(range(100)),
        set(range(100, 301)),
    ]
    assert len(edge_counts) > 1 and min(edge_counts) > 100
