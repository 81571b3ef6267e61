"""Test evaluation and recommendations with a model small enough to verify by hand."""

import pytest

from playweave.operators.evaluation import (
    Holdout,
    evaluate,
    mark_best_model,
    user_overlap_scores,
)
from playweave.operators.factor_model import FactorModel
from playweave.operators.recommending import format_recommendations, recommend
from playweave.operators.reports import score_report
from tests.support import rows

PAIRS_SCHEMA = "user_id BIGINT, artist_id BIGINT"
ARTIST_FACTORS = {1: 8, 2: 7, 3: 4, 4: 6, 5: 9, 6: 3, 7: 3, 8: 5, 10: 10}
USER_FACTORS = {1: 1, 2: 1, 3: -1, 4: 1}
HISTORY = [(1, 5), (2, 1), (3, 5), (4, 5)]
HELD_OUT = {1: [1, 3, 7, 8], 2: [5, 5], 3: [7], 4: [5, 9, 1], 5: [1]}


@pytest.fixture(scope="module")
def model(spark):
    def make_factors_df(id_col, factors):
        records = [
            (entity_id, [float(factor)]) for entity_id, factor in factors.items()
        ]
        return spark.createDataFrame(records, f"{id_col} BIGINT, features ARRAY<FLOAT>")

    return FactorModel(
        1,
        make_factors_df("user_id", USER_FACTORS),
        make_factors_df("artist_id", ARTIST_FACTORS),
    )


def make_holdout(spark, artists_by_user):
    holdout_pairs = [
        (user, artist)
        for user, artists in artists_by_user.items()
        for artist in artists
    ]
    history_df = spark.createDataFrame(HISTORY, PAIRS_SCHEMA)
    catalog_df = spark.range(1, 10).toDF("artist_id")
    return Holdout.of(
        spark.createDataFrame(holdout_pairs, PAIRS_SCHEMA), history_df, catalog_df
    )


def test_holdout_size_includes_duplicate_seen_and_unscorable_artists(spark, model):
    assert rows(user_overlap_scores(model, make_holdout(spark, HELD_OUT))) == [
        (1, 4, 2, 0.5),
        (2, 2, 1, 0.5),
        (3, 1, 0, 0.0),
        (4, 3, 1, 1 / 3),
        (5, 1, None, None),
    ]


def test_evaluate_weights_users_equally_and_counts_cold_start_separately(spark, model):
    assert evaluate(model, make_holdout(spark, HELD_OUT)).first() == (
        pytest.approx(1 / 3),
        4,
        1,
    )
    assert evaluate(model, make_holdout(spark, {})).first() == (None, 0, 0)


def test_played_artists_are_recommended_unless_excluded(spark, model):
    history_df = spark.createDataFrame(HISTORY, PAIRS_SCHEMA)
    for exclude_df, expected in [(None, [10, 5, 1]), (history_df, [10, 1, 2])]:
        recommendations_df = recommend(model, 3, exclude_df).filter("user_id = 1")
        assert [artist for _, _, artist, _ in rows(recommendations_df)] == expected


def test_name_lookup_resolves_one_alias_hop_and_allows_missing_names(spark, model):
    names_df = spark.createDataFrame(
        [(10, "Ten"), (2, "Two")], "artist_id BIGINT, artist_name STRING"
    )
    aliases_df = spark.createDataFrame(
        [(10, 2), (2, 3)], "bad_id BIGINT, good_id BIGINT"
    )
    formatted_df = format_recommendations(
        recommend(model, 2).filter("user_id = 1"), names_df, aliases_df
    )
    assert dict(formatted_df.select("artist_id", "line").collect()) == {
        10: "Artist 0: Two",
        5: None,
    }


def test_ties_select_lower_rank_and_scores_round_half_up(spark):
    scores_df = spark.createDataFrame(
        [(20, 5e-7), (10, 5e-7), (2, None)], "rank INT, score DOUBLE"
    )
    assert rows(
        score_report(mark_best_model(scores_df, ["rank"]), "rank").drop("score")
    ) == [
        (2, False, None),
        (10, True, "The model score for rank 10 is 0.000001"),
        (20, False, "The model score for rank 20 is 0.000001"),
    ]
