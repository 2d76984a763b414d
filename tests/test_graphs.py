import random

import numpy as np

from chronomart.operators import graphs
from tests.support import assert_rows, table, to_tuples

EDGES_SCHEMA = "source bigint, target bigint"


def test_shortest_path_lengths_in_cycle(spark):
    edges_df = table(
        spark, EDGES_SCHEMA, [(n, (n + 1) % 4) for n in range(4)] + [(0, 1), (0, None)]
    )
    expected = [(a, b, (b - a - 1) % 4 + 1) for a in range(4) for b in range(4)]
    assert_rows(graphs.shortest_path_lengths(edges_df), expected)


def test_connected_components_with_long_chain_star_and_isolated_node(spark):
    chain = random.Random(0).sample(range(-100, 200), 300)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    edges_df = table(
        spark,
        EDGES_SCHEMA,
        [*zip(chain, chain[1:]), *star_edges, (700, 700), (700, None)],
    )
    expected = {node: -100 for node in chain} | {
        node: 500 for edge in star_edges for node in edge
    }
    expected[700] = 700
    nodes_df = table(spark, "node bigint", zip(expected))
    assert_rows(graphs.connected_components(nodes_df, edges_df), list(expected.items()))


def test_connected_components_with_salted_high_degree_nodes(spark, hot):
    star_edges = [
        (hub, leaf)
        for hub, first_leaf in [(0, 100), (999, 199)]
        for leaf in range(first_leaf, 300)
    ]
    nodes_df = table(
        spark, "node bigint", zip({node for edge in star_edges for node in edge})
    )
    components_df = graphs.connected_components(
        nodes_df, table(spark, EDGES_SCHEMA, star_edges)
    )
    assert_rows(components_df, [(node, 0) for (node,) in to_tuples(nodes_df)])


def test_absorption_probabilities_with_slow_convergence_closed_cycle_and_dangling_node(
    spark,
):
    transitions = [
        (1, 2, 1.0),
        (2, 1, 0.996),
        (2, 9, 0.001),
        (2, 8, 0.001),
        (2, 3, 0.001),
        (2, 5, 0.001),
    ]
    transitions += [(3, 4, 1.0), (4, 3, 1.0), (9, 1, 1.0)]
    absorbing_df = table(spark, "node bigint", [(8,), (9,), (9,)])
    result_df = graphs.absorption_probabilities(
        table(spark, f"{EDGES_SCHEMA}, chance double", transitions), absorbing_df
    )
    assert_rows(
        result_df, [(source, target, 0.25) for source in (1, 2) for target in (8, 9)]
    )
