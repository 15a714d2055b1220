from __future__ import annotations

import random

import pytest

from portpulse.operators import graph
from portpulse.sources.local import create_local_df
from portpulse.sources.scratch import store


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_connected_components_of_long_chain_star_and_clique(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(graph, "BROADCAST_ROWS", broadcast_rows)
    nodes = random.Random(0).sample(range(-500, 500), 420)
    chain = nodes[:200]
    star = nodes[200:400]
    clique = nodes[400:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), leaf) for leaf in star),
    ]
    edges += [(a, b) for a in clique for b in clique] + [
        (900, 900),
        (901, None),
        (None, None),
    ]
    actual = graph.connected_components(
        create_local_df(spark, edges, "a INT, b INT")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
    )


def test_connected_components_of_empty_graph(spark):
    assert (
        graph.connected_components(create_local_df(spark, [], "a INT, b INT")).count()
        == 0
    )


def test_hop_distances_on_long_chains_converge_in_few_iterations(spark):
    directed_edges = [(n, n + 1) for n in range(300)]
    bidirectional_edges = [
        edge for n in range(1_000, 1_300) for edge in ((n, n + 1), (n + 1, n))
    ]
    extra_edges = [(10, 200), (0, 1_000), (-1, -2), (-2, -1), (-1, 5)]
    edges_df = create_local_df(
        spark, [*directed_edges, *bidirectional_edges, *extra_edges], "a INT, b INT"
    )
    origins_df = create_local_df(spark, [(0,)], "n INT")
    materialized_dfs = []
    distances_df = graph.compute_hop_distances(
        edges_df, origins_df, lambda df: materialized_dfs.append(df) or store(df)
    )
    expected = {n: n if n < 200 else n - 189 for n in range(301)} | {
        n: n - 999 for n in range(1_000, 1_301)
    }
    assert dict(distances_df.collect()) == expected and len(materialized_dfs) < 30
