"""Tests for connected components, category ancestors and random walks."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np

from tests.compare import assert_same_rows
from tillmark.operators import graphs


def test_connected_components_of_chains_and_stars(frame):
    nodes = random.Random(2).sample(range(-500, 500), 400)
    chain = nodes[:300]
    star = nodes[300:398]
    isolated_edge = nodes[398:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), isolated_edge]
    edges_df = frame(
        "node bigint, other bigint", *edges, *(edge[::-1] for edge in edges)
    )

    components = defaultdict(list)
    for node, component in graphs.connected_components(edges_df).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, isolated_edge))
    )


def test_category_ancestors_handles_deep_chains_and_cycles(frame):
    parents = {
        **{node: node - 1 for node in range(20)},
        50: 51,
        51: 50,
        52: 50,
        60: None,
    }
    expected = [(node, ancestor) for node in range(20) for ancestor in range(node + 1)]
    expected += [(node, ancestor) for node in (50, 51, 52) for ancestor in (50, 51)]
    categories_df = frame("id bigint, parent_category_id bigint", *parents.items())
    assert_same_rows(
        graphs.category_ancestors(categories_df), [*expected, (52, 52), (60, 60)]
    )


def test_sliced_random_walk_matches_power_iteration(frame, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SLICE", 3)
    adjacency = np.random.default_rng(1).random((12, 15)) < 0.2
    adjacency[0], adjacency[:, 0] = True, True
    restart_vector = scores = np.eye(15)[4]
    for _ in range(3):
        customer_scores = adjacency @ (scores / adjacency.sum(axis=0))
        scores = (
            0.85 * adjacency.T @ (customer_scores / adjacency.sum(axis=1))
            + 0.15 * restart_vector
        )

    purchases_df = frame(
        "customer_id long, product_id long", *np.argwhere(adjacency).tolist(), (99, 99)
    )
    assert_same_rows(
        graphs.random_walk(purchases_df, 4, steps=3), enumerate(scores.tolist())
    )
