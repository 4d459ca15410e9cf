import random

import numpy as np
import pytest

from fundamill.operators import graphs
from tests.helpers import index_by_key, exact_page_rank, create_dataframe

EDGES = "src INT, dst INT"


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(5000), 900)
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:600]
    sparse_nodes = nodes[600:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(max(star_nodes), node) for node in star_nodes],
    ]
    edges += [tuple(rng.sample(sparse_nodes, 2)) for _ in range(150)] * 2
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    result_df = graphs.connected_components(create_dataframe(spark, edges, EDGES))
    expected = {
        node: min(members)
        for node, members in components.items()
        if min(members) != node
    }
    assert index_by_key(result_df, "node", "component") == expected


def test_nearest_seeds_prefers_fewer_hops_then_lower_seed(spark):
    path_edges = [(node, node + 1) for node in range(8)]
    edges_df = create_dataframe(
        spark, [*path_edges, (20, 21), (4, 9), (9, 10), (10, 4)], EDGES
    )
    seeds_df = create_dataframe(spark, [(0, "b"), (8, "a")], "node INT, seed STRING")
    assert index_by_key(
        graphs.nearest_seeds(edges_df, seeds_df), "node", "hops", "seed"
    ) == {
        **{node: (node, "b") for node in range(4)},
        **{node: (8 - node, "a") for node in range(4, 9)},
        9: (5, "a"),
        10: (5, "a"),
    }


def _random_edges() -> set[tuple[int, int]]:
    """Generate edges for a graph with a hub, a cycle that forms a rank sink, and isolated nodes."""
    rng = random.Random(3)
    cycle_edges = {(100 + step, 100 + (step + 1) % 30) for step in range(30)}
    sampled_edges = {tuple(rng.sample(range(100), 2)) for _ in range(150)}
    return (
        sampled_edges | cycle_edges | {(node, 0) for node in range(1, 70)} | {(0, 100)}
    )


@pytest.mark.parametrize(
    "edges", [set(), {(0, 1)}, _random_edges()], ids=["none", "one", "many"]
)
def test_page_rank_converges_to_exact_fixed_point(spark, edges):
    nodes = range(140)
    result_df = graphs.page_rank(
        create_dataframe(spark, zip(nodes), "node INT"),
        create_dataframe(spark, edges, EDGES),
    )
    scores = index_by_key(result_df, "node", "score")
    assert scores == pytest.approx(exact_page_rank(nodes, edges), rel=1e-7)
    assert np.isclose(sum(scores.values()), 1)
