"""Compare co-occurrence and user similarity with Python set operations, using reduced limits."""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from playweave.operators import similar_sets
from playweave.operators.similar_sets import find_similar_users
from playweave.workspace import materialize
from tests.support import query, rows, settings

EDGES_SCHEMA = "user_id BIGINT, artist_id BIGINT"
MIN_SHARED = 4


def group_values_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def similar_pairs(links):
    artist_sets = sorted(
        item for item in group_values_by_key(links).items() if len(item[1]) >= 10
    )
    scored_pairs = (
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(artist_sets, 2)
    )
    return {pair for pair in scored_pairs if pair[3] >= 0.5}


@pytest.fixture(scope="module")
def links():
    """Return skewed edges with one hot artist and more high-degree users than an artist can defer."""
    rng = random.Random(2)
    typical_edges = {
        (user, int(40 * rng.random() ** 2)) for user in range(80) for _ in range(3)
    }
    high_degree_edges = {
        (user, artist)
        for user in range(100, 105)
        for artist in rng.sample(range(40), 30)
    }
    return sorted(typical_edges | high_degree_edges | {(user, 0) for user in range(80)})


@pytest.fixture(scope="module")
def audiences(links):
    return group_values_by_key((artist, user) for user, artist in links)


@pytest.mark.parametrize("band_length", [3, 5])
def test_finds_all_duplicate_and_near_duplicate_pairs(spark, band_length):
    histories = {user: range(12) for user in range(20)}
    histories |= {
        50: range(1, 13),
        51: range(1, 13),
        -5: range(300),
        -6: range(20, 300),
    }
    histories |= {60: range(9), 61: range(9), 70: range(500, 520)}
    links = [
        (user, artist) for user, artists in histories.items() for artist in artists
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        links_df = materialize(spark.createDataFrame(links, EDGES_SCHEMA))
        actual_df = find_similar_users(links_df, 0.5, 10, band_length)
    assert sorted(actual_df.collect()) == sorted(similar_pairs(links))


def test_large_dissimilar_sets_in_same_bucket_are_pruned(spark):
    histories = {user: range(1000 * user, 1000 * user + 400) for user in range(12)}
    histories[12] = range(100, 500)
    links = [
        (user, artist) for user, artists in histories.items() for artist in artists
    ]
    users_df = similar_sets._group_identical_sets(
        spark.createDataFrame(links, EDGES_SCHEMA), 10
    ).drop("leader")
    buckets_df = users_df.selectExpr("user_id", "0L AS bucket")
    assert rows(similar_sets._generate_candidate_pairs(buckets_df, users_df, 0.5)) == [
        (0, 400, 12, 400)
    ]
