"""Test that blockwise results are independent of partitioning, even when an ID spans blocks."""

import random

import pytest

from playweave.operators import metrics
from playweave.operators.factor_model import FactorModel
from playweave.operators.listening_graph import find_communities
from playweave.operators.recommending import score_pairs
from playweave.workspace import materialize
from tests.support import rows


@pytest.fixture(scope="module")
def links():
    """Return edges for typical users, one high-degree user and one hot artist."""
    rng = random.Random(4)
    typical_edges = {
        (user, user % 4 * 15 + rng.randrange(15)) for user in [*range(50)] * 6
    }
    high_degree_edges = {(-1, artist) for artist in range(45)} | {
        (user, 70) for user in range(50)
    }
    return sorted(typical_edges | high_degree_edges)


@pytest.fixture(scope="module")
def stored(spark, links):
    return materialize(spark.createDataFrame(links, "user_id BIGINT, artist_id BIGINT"))


@pytest.fixture(scope="module")
def model(spark):
    """Return a model that is missing factors for some users and artists."""
    features_expr = (
        "array(float(sin(id)), float(cos(id % 7)), float(id / 9)) AS features"
    )
    users_df = spark.range(-1, 45).selectExpr("id AS user_id", features_expr)
    return FactorModel(
        3, users_df, spark.range(3, 71).selectExpr("id AS artist_id", features_expr)
    )


def test_sample_ranges_span_segments_and_wrap_around(spark, monkeypatch):
    monkeypatch.setattr(metrics, "_SEGMENT_SIZE", 4)
    monkeypatch.setattr(metrics, "_DRAWS_AT_ONCE", 2)
    artists_df = spark.range(10).selectExpr(
        "id AS position", "-id AS artist_id", "array(id) AS features"
    )
    sample_ranges = [(0, 0, 10), (1, 7, 10), (2, 9, 2), (3, 3, 1), (4, 4, 4)]
    ranges_df = spark.createDataFrame(
        sample_ranges, "user_id BIGINT, start BIGINT, arc BIGINT"
    )
    ranges_df = ranges_df.selectExpr("*", "array(2D) AS features", "8D AS played_score")
    wins = [1.0] * 4 + [0.5] + [0.0] * 5
    samples = [
        (user, (start + offset) % 10)
        for user, start, length in sample_ranges
        for offset in range(length)
    ]
    expected = sorted((user, -position, wins[position]) for user, position in samples)
    assert (
        sorted(
            metrics._compare_with_sampled_artists(
                ranges_df, artists_df, 10, len(samples), 1
            ).collect()
        )
        == expected
    )


def test_communities_do_not_depend_on_block_size(stored):
    assert rows(find_communities(stored, block_size=80)) == rows(
        find_communities(stored)
    )
