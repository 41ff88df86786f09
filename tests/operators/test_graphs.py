from random import Random

import pytest

from rollbook.operators.graphs import (
    HOPS_PER_PASS,
    find_linked_groups,
    longest_path_lengths,
    find_reachable_nodes,
)
from tests.support import create_df, collect_rows

EDGE_SCHEMA = "node bigint, neighbor bigint"


def make_chain_edges(length: int) -> list[tuple[int, int]]:
    return [(node, node + 1) for node in range(length)]


def test_finds_shortest_distances_in_long_chains_and_cycles(spark):
    edges_df = create_df(
        spark,
        EDGE_SCHEMA,
        [*make_chain_edges(25), (0, 3), (0, 3), (25, 0), (7, 7), (None, 1), (2, None)],
    )
    reachable_df = find_reachable_nodes(
        create_df(spark, "origin bigint", [(0,), (99,)]), edges_df
    )
    assert sorted(collect_rows(reachable_df)) == [
        (0, n, n if n < 3 else n - 2) for n in range(1, 26)
    ]


@pytest.mark.parametrize(
    "length", [HOPS_PER_PASS, HOPS_PER_PASS + 1, 3 * HOPS_PER_PASS + 2]
)
def test_returns_longest_path_length_or_null_when_cycle_is_reachable(spark, length):
    cyclic_graph_edges = [(50, 51), (51, 50), (52, 50), (52, 0), (51, 53)]
    edges_df = create_df(
        spark,
        EDGE_SCHEMA,
        [*make_chain_edges(length), (0, length), *cyclic_graph_edges],
    )
    expected = {node: length - node for node in range(length + 1)}
    expected |= {50: None, 51: None, 52: None, 53: 0, 99: 0}
    nodes_df = create_df(spark, "node bigint", zip(expected))
    assert dict(collect_rows(longest_path_lengths(nodes_df, edges_df))) == expected


def test_long_alternating_chain_forms_one_connected_component(spark):
    keys = Random(1).sample(range(10, 1000), 300)
    chain_rows = [(key, f"e{i // 2}", f"p{(i + 1) // 2}") for i, key in enumerate(keys)]
    other_rows = [
        (1, None, None),
        (2, None, "e0"),
        (2, None, "e0"),
        (3, "x", None),
        (4, "x", None),
    ]
    df = create_df(
        spark, "key bigint, email string, phone string", chain_rows + other_rows
    )
    assert sorted(collect_rows(find_linked_groups(df, "key", ["email", "phone"]))) == [
        *[(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 3, 2)],
        *[(key, min(keys), 300) for key in sorted(keys)],
    ]
