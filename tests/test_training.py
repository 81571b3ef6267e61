"""Test the held-out accuracy of fitted models and the outputs of their training jobs."""

from collections import Counter

import pytest

from playweave.operators.activity import distinct_pairs
from playweave.operators.evaluation import evaluate
from playweave.operators.factor_model import popularity_model
from playweave.operators.recommending import recommend
from playweave.operators.splits import TRAIN, assign_splits, select_split
from playweave.plans.evaluation.overlap import (
    evaluate_stored_model,
    popularity_baseline_score,
)
from playweave.plans.inputs import ListeningData
from playweave.plans.serving.recommendations import recommend_top_five
from playweave.plans.training import fitting
from playweave.plans.training.end_to_end import dump_to_recommendations
from playweave.sources.models import ModelStore
from playweave.streaming.requests import stream_serve_requests
from tests.support import query, rows

# Four user clusters; each user plays every artist in their own cluster and no others.
CLUSTERED_PLAYS = [
    (user, artist, 1 + (user * 7 + artist * 3) % 50)
    for user in range(200)
    for artist in range(user % 4, 200, 4)
]


@pytest.fixture(scope="module")
def baseline(spark, sample_dir):
    return {
        row.split: row.score
        for row in popularity_baseline_score(spark, sample_dir).collect()
    }


@pytest.fixture(scope="module")
def validation_pairs(sample_dir):
    pairs_sql = "SELECT user_id, artist_id FROM split_rows WHERE split = 'validation'"
    return set(query(sample_dir, pairs_sql))


def collect_pairs(recommendations):
    return set(recommendations.select("user_id", "artist_id").collect())


def count_warm_and_cold_users(data_dir, split):
    users_sql = "SELECT DISTINCT user_id FROM split_rows WHERE split = '{}'"
    held_out_users, train_users = (
        set(query(data_dir, users_sql.format(name))) for name in (split, TRAIN)
    )
    return len(held_out_users & train_users), len(held_out_users - train_users)


def test_saved_model_loads_and_outperforms_popularity_baseline(
    spark, sample_dir, out, validation_pairs
):
    factors = fitting.train_implicit_model(spark, sample_dir, out)
    model = ModelStore(spark, f"{out}/model").load()
    assert model.settings == dict(
        rank=10, reg_lambda=0.01, alpha=0.01, iterations=5, seed=345
    )
    assert rows(factors.drop("n_rows")) == rows(model.vectors())

    train = select_split(ListeningData(spark, sample_dir).splits(), TRAIN)
    expected_counts = Counter(
        entity for row in train.collect() for entity in zip(("user", "artist"), row)
    )
    assert {
        (row.side, row.id): row.n_rows for row in factors.collect()
    } == expected_counts
    model_hits, baseline_hits = (
        len(
            collect_pairs(recommend(scorer, 10, distinct_pairs(train)))
            & validation_pairs
        )
        for scorer in (model, popularity_model(train, train))
    )
    assert model_hits > baseline_hits
    assert evaluate_stored_model(spark, sample_dir, f"{out}/model").first().score > 0


def test_recommend_named_artists_outperforms_popularity_baseline(
    spark, sample_dir, out, validation_pairs
):
    model_recs = fitting.recommend_named_artists(spark, sample_dir, out)
    requesting_users_sql = """SELECT DISTINCT user_id FROM split_rows SEMI JOIN rec_requests USING (user_id)
                WHERE split = 'train'"""
    expected = [
        (user, position)
        for (user,) in query(sample_dir, requesting_users_sql)
        for position in range(5)
    ]
    assert rows(model_recs.select("user_id", "position")) == expected
    train = select_split(ListeningData(spark, sample_dir).splits(), TRAIN)
    baseline_recs = recommend(popularity_model(train, model_recs), 5)
    assert len(collect_pairs(model_recs) & validation_pairs) > len(
        collect_pairs(baseline_recs) & validation_pairs
    )


def test_recommend_named_artists_for_specified_users(spark, awkward_dir, out):
    fitting.recommend_named_artists(
        spark, awkward_dir, out, users=[2**63 - 1, 424242], n=2
    )
    saved_recs = spark.read.parquet(f"{out}/recommendations.parquet")
    assert rows(saved_recs.select("user_id", "position")) == [
        (2**63 - 1, 0),
        (2**63 - 1, 1),
    ]
