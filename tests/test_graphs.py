import random
from collections import Counter

import pytest

from playweave.operators.graphs import connected_components, resolve_pointer_chains
from playweave.operators.listening_graph import find_k_core, find_communities
from tests.support import query, rows

EDGES_SCHEMA = "user_id BIGINT, artist_id BIGINT"


def trace_pointer_chain(pointers, node):
    path = [node]
    while (target := pointers.get(path[-1], path[-1])) != path[-1]:
        if target in path:
            return node, min(path[path.index(target) :]), None, True
        path.append(target)
    return node, path[-1], len(path) - 1, False


def brute_force_k_core(edges, min_degree):
    while True:
        user_degrees, artist_degrees = Counter(edge[0] for edge in edges), Counter(
            edge[1] for edge in edges
        )
        remaining_edges = [
            edge
            for edge in edges
            if min(user_degrees[edge[0]], artist_degrees[edge[1]]) >= min_degree
        ]
        if len(remaining_edges) == len(edges):
            return remaining_edges
        edges = remaining_edges


def modularity(edges, assignments):
    degrees = Counter(node for edge in edges for node in zip(("user", "artist"), edge))
    assert sorted(row[:3] for row in assignments) == sorted(
        (*node, n) for node, n in degrees.items()
    )
    labels = {(row.side, row.id): row.community for row in assignments}
    user_volumes = Counter(labels["user", user] for user, _ in edges)
    artist_volumes = Counter(labels["artist", artist] for _, artist in edges)
    n_internal_edges = sum(
        labels["user", user] == labels["artist", artist] for user, artist in edges
    )
    return (
        n_internal_edges / len(edges)
        - sum(user_volumes[c] * artist_volumes[c] for c in user_volumes)
        / len(edges) ** 2
    )


POINTER_CASES = {
    "long chain beside a short loop": {
        **{i: i + 1 for i in range(130)},
        500: 501,
        501: 500,
    },
    "low tail into a long loop": {**{i: i + 1 for i in range(70)}, 70: 33},
    "chain into a self-map": {1: 2, 2: 3, 3: 3, 4: 4},
}


@pytest.mark.parametrize("shape", POINTER_CASES)
def test_resolve_pointer_chains_matches_reference(spark, shape):
    pointers = POINTER_CASES[shape]
    df = spark.createDataFrame(list(pointers.items()), "node BIGINT, target BIGINT")
    assert rows(resolve_pointer_chains(df)) == [
        trace_pointer_chain(pointers, node) for node in sorted(pointers)
    ]


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(4).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one BIGINT, other BIGINT")
    )
    expected = dict.fromkeys(path, 0) | dict.fromkeys([*range(1000, 1200), 2000], 1000)
    assert rows(components_df) == [*sorted(expected.items()), (5000, 5000)]


@pytest.mark.parametrize("minimum", [2, 4])
def test_k_core_iteratively_prunes_low_degree_chain(spark, minimum):
    biclique = [(user, artist) for user in range(3) for artist in range(3)]
    chain = [(user, user + offset) for user in range(3, 7) for offset in (-1, 0)]
    edges = biclique + chain + [(user, user) for user in range(100, 140)]
    core_df = find_k_core(spark.createDataFrame(edges, EDGES_SCHEMA), minimum, minimum)
    assert rows(core_df) == (biclique if minimum == 2 else [])


def test_small_components_form_separate_communities(spark):
    edges = [(user, user // 2 * 2 + offset) for user in range(600) for offset in (0, 1)]
    assignments = find_communities(spark.createDataFrame(edges, EDGES_SCHEMA)).collect()
    assert modularity(edges, assignments) == pytest.approx(1 - 1 / 300)


def test_hub_artist_does_not_merge_communities(spark):
    edges = [
        (user, user // 10 * 10 + offset)
        for user in range(10_000)
        for offset in range(10)
    ]
    edges += [(user, -1) for user in range(10_000)]
    assignments = find_communities(spark.createDataFrame(edges, EDGES_SCHEMA)).collect()
    assert len({row.community for row in assignments}) == 1000
    assert modularity(edges, assignments) > 0.9
