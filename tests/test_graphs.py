import random

import pytest

from clearshelf.operators import graphs
from clearshelf.sources.storage import IterationCheckpointer, input_files
from tests.brute_force import laws
from tests.support import assert_same_rows


def create_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "a bigint, b bigint")


def generate_random_edges(seed, num_nodes, max_edges):
    rng = random.Random(seed)
    return {
        (rng.randrange(num_nodes), int(num_nodes * rng.random() ** 2))
        for _ in range(max_edges)
    }


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrame checkpointed in each iteration of a graph algorithm."""
    calls = []
    original_checkpoint = IterationCheckpointer.checkpoint
    monkeypatch.setattr(
        IterationCheckpointer,
        "checkpoint",
        lambda self, df: calls.append(df) or original_checkpoint(self, df),
    )
    return calls


def test_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.checkpoint(spark.range(3))
    assert checkpointer.checkpoint(first_df.union(first_df)).count() == 6
    assert not any(file.exists() for file in input_files(first_df))


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark, passes):
    chain_edges = [(0, None), *[(node, node - 1) for node in range(1, 600)]]
    cycle_edges = [(1000 + node, 1000 + (node + 1) % 8) for node in range(8)] + [
        (2000, 1003),
        (3000, 3000),
    ]
    assert_same_rows(
        graphs.find_roots(create_edges_df(spark, chain_edges + cycle_edges)),
        [(node, 0, node) for node in range(600)],
    )
    assert len(passes) < 15


def test_connected_components_handles_long_chains_hubs_and_random_graphs(spark, passes):
    shuffled_nodes = random.Random(1).sample(range(1000, 1500), 500)
    edges = {
        *generate_random_edges(2, 300, 200),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
    }
    edges |= {(node, node + 1) for node in range(2000, 2500)} | {
        (3999, node) for node in range(3000, 3300)
    }
    undirected_edges = edges | {edge[::-1] for edge in edges}
    expected = []
    visited = set()
    for node in sorted({node for edge in edges for node in edge}):
        if node not in visited:
            visited |= (component := set(laws.distances(undirected_edges, [node])))
            expected += [(member, node) for member in component - {node}]
    assert_same_rows(
        graphs.connected_components(create_edges_df(spark, edges)), expected
    )
    assert len(passes) < 15


def test_shortest_distances_on_random_graph_with_hubs(spark):
    edges = (
        generate_random_edges(3, 300, 450)
        | {(7, node) for node in range(100, 160)}
        | {(400, 401), (401, 400)}
    )
    distances_df = graphs.shortest_distances(
        create_edges_df(spark, edges),
        spark.createDataFrame([(150,), (299,), (999,)], "goal bigint"),
    )
    assert_same_rows(distances_df, laws.distances(edges, [150, 299, 999]).items())


@pytest.mark.parametrize(
    "hops",
    [(-1,), (-1, 1), (-1, -2)],
    ids=["chain", "two_way_chain", "chain_with_skips"],
)
def test_shortest_distances_converges_in_few_iterations_on_long_chains(
    spark, passes, hops
):
    edges = {(node, node + hop) for node in range(1, 150) for hop in hops}
    assert_same_rows(
        graphs.shortest_distances(create_edges_df(spark, edges), spark.range(1)),
        laws.distances(edges, [0]).items(),
    )
    assert len(passes) < 25


@pytest.mark.parametrize(("iterations", "damping"), [(0, 0.85), (7, 0.5)])
def test_page_rank_matches_power_iteration(spark, iterations, damping):
    edges = {(src, dst) for src, dst in generate_random_edges(4, 60, 120) if src != dst}
    ranks_df = graphs.page_rank(create_edges_df(spark, edges), iterations, damping)
    assert_same_rows(ranks_df, laws.page_rank(edges, iterations, damping))
