"""Test pointer chain resolution and roll-ups against a sequential reference traversal."""

import random

import pytest

from loglathe.operators.chains import resolve_chains, roll_up_chains
from loglathe.operators.local import create_local_df
from tests.comparing import assert_rows_equal


def tangle(size: int) -> dict[int, int | None]:
    """Build a graph with a long chain, a long cycle with a tail, a star, a dangling pointer and random edges."""
    rng = random.Random(size)
    chain = {node: node - 1 if node else None for node in range(size)}
    cycle = {size + node: size + (node + 1) % size for node in range(size)}
    tail = {-node: -node + 1 if node > 1 else size + 3 for node in range(1, size)}
    star = {node: 2 for node in range(2 * size, 4 * size)}
    random_edges = {
        node: rng.randrange(4 * size, 5 * size + 2)
        for node in range(4 * size, 5 * size)
    }
    return {
        **chain,
        **cycle,
        **tail,
        **star,
        **random_edges,
        9 * size: 9 * size,
        8 * size: 7 * size,
    }


def traverse_chain(pointers: dict, node: int) -> list[int]:
    visited = {}
    while node in pointers and node not in visited:
        visited[node] = None
        node = pointers[node]
    return list(visited)


def assert_matches_traversal(spark, pointers: dict) -> None:
    weights = {node: abs(node) % 7 * 10**15 for node in pointers}
    nodes_df = create_local_df(
        spark,
        zip(pointers, pointers.values(), weights.values()),
        "id long, next long, weight long",
    )
    paths = {node: traverse_chain(pointers, node) for node in pointers}

    def get_expected_outcome(path: list[int]) -> tuple:
        target = pointers[path[-1]]
        if target in pointers:
            return "loop", None, None
        return "closed" if target is None else "dangling", path[-1], len(path) - 1

    assert_rows_equal(
        resolve_chains(nodes_df, "id", "next"),
        [(node, *get_expected_outcome(path)) for node, path in paths.items()],
    )
    sources_by_node = {
        node: [source for source, path in paths.items() if node in path]
        for node in pointers
    }
    expected_rollups = [
        (node, weights[node], len(sources), sum(map(weights.get, sources)))
        for node, sources in sources_by_node.items()
    ]
    assert_rows_equal(
        roll_up_chains(nodes_df, "id", "next", "weight"), expected_rollups
    )


@pytest.mark.parametrize(
    "pointers",
    [tangle(150), {n: (n + 1) % 70 for n in range(70)}],
    ids=["tangle", "ring"],
)
def test_chains_match_reference_traversal(spark, pointers):
    assert_matches_traversal(spark, pointers)


def test_chains_match_reference_traversal_without_broadcast(spark, no_broadcast):
    assert_matches_traversal(spark, tangle(5))
