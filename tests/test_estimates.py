"""Compare the output of approximate jobs with exact results."""

from importlib.resources import files
from itertools import product

import numpy as np
import pytest
from playweave.plans.evaluation.diagnostics import approx_mean_auc
from playweave.plans.inputs import ListeningData
from playweave.plans.listening.artists import (
    approx_artist_listeners,
    merge_listener_sketches,
)
from playweave.plans.listening.plays import approx_play_quantiles
from playweave.plans.serving.recommendations import approx_recommendations
from tests.support import query, rows, collect_vectors_by_id

EXACT_AUC_SQL = (
    files("playweave.plans.evaluation").joinpath("exact_mean_auc.sql").read_text()
)


def unit_vectors(df):
    return {
        key: v / np.linalg.norm(v)
        for key, v in collect_vectors_by_id(df).items()
        if v.any()
    }


def nearest(points, n):
    squared_norms = (points**2).sum(axis=1)
    distances = squared_norms - 2 * points @ points.T
    np.fill_diagonal(distances, np.inf)
    return np.argpartition(distances, n, axis=1)[:, :n]


def test_listener_sketches_are_accurate_size_bounded_and_mergeable(
    spark, make_data, out
):
    data_dir = make_data(
        plays=[(user, 11, None) for user in range(60_000)]
        + [(1, 20, 1), (None, 30, 1)],
        later_plays=[(user, 10, 1) for user in range(40_000, 100_000)] + [(1, 20, 1)],
        artist_aliases=[(1, 11, 10)],
    )
    estimates = rows(approx_artist_listeners(spark, data_dir, out))
    assert estimates == [(10, pytest.approx(100_000, rel=0.05)), (20, 1)]
    sketches_df = spark.read.parquet(f"{out}/listener_sketches.parquet")
    assert max(len(row.sketch) for row in sketches_df.collect()) < 9000
    history_only_df = merge_listener_sketches(sketches_df.filter("source = 'plays'"))
    assert rows(history_only_df) == [(10, pytest.approx(60_000, rel=0.05)), (20, 1)]


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir):
    totals_sql = "SELECT sum(play_count)::BIGINT FROM canonical_plays GROUP BY {}_id"
    queries = {"row": "SELECT play_count FROM canonical_plays"}
    queries |= {entity: totals_sql.format(entity) for entity in ("user", "artist")}
    values = {
        name: np.sort(np.ravel(query(sample_dir, sql))) for name, sql in queries.items()
    }
    estimates = approx_play_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 18
    for measure, per_mille, n, estimate in estimates:
        ranks = np.flatnonzero(values[measure] == estimate) + 1
        assert n == len(values[measure])
        assert np.abs(ranks - n * per_mille / 1000).min() <= 0.0005 * n + 1


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_sampled_auc_matches_exact_auc_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = query(data_dir, EXACT_AUC_SQL)
    expected = [
        (rank, n_users, pytest.approx(auc, abs=0.01)) for rank, n_users, auc in exact
    ]
    assert rows(approx_mean_auc(spark, data_dir)) == expected


@pytest.mark.parametrize("data", ["sample_dir", "larger_dir"])
def test_approx_recommendations_have_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model = ListeningData(spark, data_dir).model(20)
    artist_factors = np.array(list(collect_vectors_by_id(model.artists).values()))
    user_factors = sorted(collect_vectors_by_id(model.users).items())
    thresholds = {
        user: np.sort(artist_factors @ vector)[-20] - 1e-12
        for user, vector in user_factors
    }
    actual = sorted(approx_recommendations(spark, data_dir).collect())
    assert [row[:2] for row in actual] == list(product(thresholds, range(20)))
    assert (
        0.9 <= np.mean([score >= thresholds[user] for user, _, _, score in actual]) < 1
    )
