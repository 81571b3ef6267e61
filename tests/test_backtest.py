"""Compare the weekly backtest with a pure Python reference implementation."""

from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from statistics import mean

import pytest

from playweave.plans.evaluation import backtest
from playweave.plans.evaluation.backtest import backtest_weekly_retraining
from tests.support import add_line_numbers, query, rows

MONDAY = datetime(2024, 3, 4, tzinfo=timezone.utc)
SUNDAY_NIGHT = datetime(2024, 3, 3, 23, 59, 59, tzinfo=timezone.utc)
MUCH_LATER = datetime(2024, 3, 27, tzinfo=timezone.utc)


def test_each_week_trains_only_on_prior_data(spark, make_data, monkeypatch):
    training_sets = []
    original_train = backtest.train_implicit

    def spy_train(plays_df, settings):
        training_sets.append(rows(plays_df))
        return original_train(plays_df, settings)

    monkeypatch.setattr(backtest, "train_implicit", spy_train)
    submissions = [
        (1, 1, 99, SUNDAY_NIGHT),
        (1, 1, 99, SUNDAY_NIGHT),
        (2, 1, 10, SUNDAY_NIGHT),
        (3, 3, 10, SUNDAY_NIGHT),
        (4, 3, 11, MONDAY),
        (5, 2, 10, MONDAY),
        (6, None, 10, MONDAY),
        (7, 4, None, MONDAY),
        (8, 1, 10, MUCH_LATER),
    ]
    data_dir = make_data(
        plays=[(1, 10, 2), (1, 10, 3), (2, 11, 1), (2, None, 1)],
        artists=add_line_numbers([(10, "Ten"), (11, "Eleven")]),
        artist_aliases=add_line_numbers([(99, 11)]),
        submissions=[
            (*ids, None, SUNDAY_NIGHT, received_at) for *ids, received_at in submissions
        ],
    )
    assert sorted(
        backtest_weekly_retraining(spark, data_dir, iterations=1).collect()
    ) == [
        (date(2024, 2, 26), 1, 1, 1.0, 1.0, 1.0),
        (date(2024, 3, 4), 2, 0, 1.0, 0.5, 1.0),
        (date(2024, 3, 25), 0, 0, None, None, None),
    ]
    assert sorted(training_sets, key=len)[:2] == [
        [(1, 10, 5), (2, 11, 1)],
        [(1, 10, 6), (1, 11, 1), (2, 11, 1), (3, 10, 1)],
    ]


def test_retraining_outperforms_reference_popularity_baseline(spark, sample_dir):
    weeks = sorted(backtest_weekly_retraining(spark, sample_dir).collect())
    assert mean(week.fresh_score for week in weeks) > mean(
        week.popular_score for week in weeks
    )

    pairs_by_week = defaultdict(set)
    for week_start, *pair in query(
        sample_dir,
        """SELECT date_trunc('week', received_at)::DATE, user_id, coalesce(good_id, artist_id)
           FROM submissions LEFT JOIN alias_map ON bad_id = artist_id
           WHERE user_id IS NOT NULL AND artist_id IS NOT NULL""",
    ):
        pairs_by_week[week_start].add(tuple(pair))
    assert [week.week_start for week in weeks] == sorted(pairs_by_week)

    history = set(query(sample_dir, "FROM links"))
    catalog_ids = {
        artist for (artist,) in query(sample_dir, "SELECT artist_id FROM artists")
    }
    for week in weeks:
        new_pairs = pairs_by_week[week.week_start] - history
        listener_counts = Counter(
            artist for _, artist in history if artist in catalog_ids
        )
        ranked_artists = sorted(
            listener_counts, key=lambda artist: (-listener_counts[artist], artist)
        )
        holdout_sizes, known_users = Counter(user for user, _ in new_pairs), {
            user for user, _ in history
        }
        overlaps = [
            len(
                new_pairs.intersection(
                    [(user, a) for a in ranked_artists if (user, a) not in history][:k]
                )
            )
            / k
            for user, k in holdout_sizes.items()
            if user in known_users
        ]
        assert (week.n_users, week.n_cold_users) == (
            len(overlaps),
            len(holdout_sizes) - len(overlaps),
        )
        assert week.popular_score == pytest.approx(mean(overlaps))
        history |= new_pairs
