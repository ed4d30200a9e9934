"""Test connected components against a brute-force graph traversal."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stocktide.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
)
from tests.llm.corpus import brute_force_components


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=20))
def test_local_components_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = brute_force_components(
        range(12), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert find_component_roots(12, left, right).tolist() == [
        min(expected[n]) for n in range(12)
    ]


def test_long_chain_and_star_graph_converge_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    node_roots = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA)
    ).collect()
    expected = [(n, -50) for n in range(-49, 50)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    assert sorted(node_roots) == expected
