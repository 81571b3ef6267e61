"""Backtest a retraining schedule by replaying the play event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, lit, unix_date

from playweave.functions.times import utc_week
from playweave.operators.catalog import apply_aliases
from playweave.operators.evaluation import evaluate
from playweave.operators.factor_model import popularity_model
from playweave.operators.joins import PAIR_KEYS
from playweave.operators.least_squares import AlsSettings
from playweave.operators.timeline import Timeline
from playweave.operators.training import train_implicit
from playweave.plans.inputs import ListeningData
from playweave.session import run_concurrently
from playweave.workspace import materialize, scratch_scope

_MAX_PARALLEL_WEEKS = 3
_WEEK_SCHEMA = (
    "week_start INT, n_users BIGINT, n_cold_users BIGINT, fresh_score DOUBLE, "
    "frozen_score DOUBLE, popular_score DOUBLE"
)


def backtest_weekly_retraining(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Score retrained, frozen and popularity models on each week's newly played artists.

    Weeks start on Monday in UTC and are based on `received_at`, so each model trains only on plays
    received before its week. All three scores are mean overlaps over the same `n_users`: users with
    prior plays and a newly played artist. The frozen model is the first week's model and scores 0
    for unknown users. `settings` accepts any `AlsSettings` field.
    """
    data = ListeningData(spark, data_dir)
    als_settings = AlsSettings(**settings)
    with scratch_scope(spark):
        timeline = Timeline.of(data.plays(), _weekly_plays(data))
        rows = _run_backtest(timeline, materialize(data.catalog()), als_settings)
    scores = spark.createDataFrame(rows, _WEEK_SCHEMA)
    return scores.withColumn("week_start", date_from_unix_date("week_start"))


def _weekly_plays(data: ListeningData) -> DataFrame:
    """Deduplicate submissions into play rows, with the week's Monday in epoch days as `period`."""
    period = unix_date(utc_week("received_at")).alias("period")
    valid_submissions = data.table("submissions").dropna(subset=PAIR_KEYS)
    deduplicated = valid_submissions.select(
        "submission_id", *PAIR_KEYS, period
    ).distinct()
    plays = deduplicated.select(
        *PAIR_KEYS, "period", lit(1).cast("long").alias("play_count")
    )
    return apply_aliases(plays, data.aliases())


def _run_backtest(
    timeline: Timeline, catalog: DataFrame, settings: AlsSettings
) -> list[tuple]:
    spark = catalog.sparkSession
    weeks = timeline.periods()
    if not weeks:
        return []
    frozen_model = train_implicit(timeline.before(weeks[0]), settings)

    def score_week(week: int) -> tuple:
        with scratch_scope(spark):
            history = timeline.before(week)
            holdout = timeline.discoveries(week, catalog)
            fresh = frozen = evaluate(frozen_model, holdout).first()
            if week != weeks[0]:
                fresh = evaluate(train_implicit(history, settings), holdout).first()
            baseline = evaluate(popularity_model(history, history), holdout).first()
        frozen_score = None
        if fresh.n_users:
            frozen_score = (frozen.score or 0.0) * (frozen.n_users / fresh.n_users)
        return (
            week,
            fresh.n_users,
            fresh.n_cold_users,
            fresh.score,
            frozen_score,
            baseline.score,
        )

    return run_concurrently(spark, score_week, weeks, _MAX_PARALLEL_WEEKS)
