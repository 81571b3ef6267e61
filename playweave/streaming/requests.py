"""Streaming jobs that serve recommendation requests and track their conversions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from playweave.functions.times import HOUR, to_microseconds, periods_since_epoch
from playweave.operators.catalog import apply_aliases, attach_canonical_names
from playweave.operators.joins import PAIR_KEYS, lookup_join
from playweave.operators.ranking import with_running_totals
from playweave.operators.recommending import build_artist_index, recommend
from playweave.plans.inputs import SERVING_RANK, ListeningData, ModelChoice
from playweave.streaming.runner import StreamJob, deduplicate_stream
from playweave.streaming.tables import build_period_filter
from playweave.workspace import materialize

CONVERSION_WINDOW = HOUR

_RESPONSE_SCHEMA = (
    "request_id BIGINT, position INT, user_id BIGINT, artist_id BIGINT, score DOUBLE, "
    "artist_name STRING"
)
_REQUEST_SCHEMA = "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP"
_EVENT_SCHEMA = "is_request BOOLEAN, id BIGINT, user_id BIGINT, artist_id BIGINT, at TIMESTAMP, period BIGINT"
_OUTCOME_SCHEMA = (
    "request_id BIGINT, user_id BIGINT, n_plays BIGINT, n_recommended_plays BIGINT, "
    "converted_at TIMESTAMP"
)


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelChoice = SERVING_RANK,
    n: int = 5,
    **pace: int,
) -> DataFrame:
    """Append each request's recommendations, with artist names, to `answers`.

    Requests with no recommendations go to `unanswered_requests`. Recommendations are computed
    once per user per batch, regardless of how many requests the user made.
    """
    job = StreamJob(spark, "stream_serve_requests", data_dir, output_dir, **pace)
    answers = job.table("answers", _RESPONSE_SCHEMA)
    unanswered = job.table("unanswered_requests", _REQUEST_SCHEMA)
    data = ListeningData(spark, data_dir)
    model = data.model(model)
    index = build_artist_index(model)

    def serve_batch(requests: DataFrame, batch_id: int) -> None:
        recs = recommend(model.for_users(requests), n, index=index)
        recs = materialize(attach_canonical_names(recs, data.names(), data.aliases()))
        answers.write(
            lookup_join(requests.drop("requested_at"), recs, "user_id"), batch_id
        )
        served_users = recs.filter("position = 0").select("user_id")
        unanswered.write(
            lookup_join(requests, served_users, "user_id", "left_anti"), batch_id
        )

    job.run(deduplicate_stream(job.feed("rec_requests"), "request_id"), serve_batch)
    return answers.read()


def stream_request_conversions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelChoice = SERVING_RANK,
    n: int = 5,
    **pace: int,
) -> DataFrame:
    """Maintain `conversions`: total and recommended play counts in the hour after each request.

    Requests and plays can arrive out of order, so both are stored in `request_events`. Each batch
    recomputes only the requests of the affected users and hours.
    """
    job = StreamJob(spark, "stream_request_conversions", data_dir, output_dir, **pace)
    events = job.table("request_events", _EVENT_SCHEMA, sort_by="period")
    outcomes = job.table("conversions", _OUTCOME_SCHEMA, key=("request_id",))
    data = ListeningData(spark, data_dir)
    model, aliases = data.model(model), data.aliases()
    index = build_artist_index(model)

    def upsert_conversions(batch: DataFrame, batch_id: int) -> None:
        known_user_events = lookup_join(
            batch, model.users.select("user_id"), "user_id", "left_semi"
        )
        events.write(apply_aliases(known_user_events, aliases), batch_id)
        period_filter = build_period_filter(
            batch.select("period"), "period", "period", margin=1
        )
        is_request = col("is_request")
        requests = materialize(
            events.read(
                matching=_expand_user_periods(batch, -1),
                where=period_filter & is_request,
            )
        )
        plays = events.read(
            matching=_expand_user_periods(requests, +1),
            where=period_filter & ~is_request,
        )
        recs = apply_aliases(
            recommend(model.for_users(requests), n, index=index), aliases
        )
        rec_pairs = recs.select(PAIR_KEYS).distinct().withColumn("is_listed", lit(True))
        outcomes.write(
            _compute_request_outcomes(
                requests, lookup_join(plays, rec_pairs, PAIR_KEYS, "left")
            ),
            batch_id,
        )

    requests = job.feed("rec_requests").selectExpr(
        "TRUE AS is_request", "request_id AS id", "user_id", "requested_at AS at"
    )
    plays = job.feed("submissions").selectExpr(
        "FALSE AS is_request",
        "submission_id AS id",
        "user_id",
        "artist_id",
        "played_at AS at",
    )
    event_stream = requests.dropna().unionByName(
        plays.dropna(), allowMissingColumns=True
    )
    event_stream = event_stream.withColumn(
        "period", periods_since_epoch("at", CONVERSION_WINDOW)
    )
    job.run(deduplicate_stream(event_stream, "is_request", "id"), upsert_conversions)
    return outcomes.read()


def _expand_user_periods(events: DataFrame, offset: int) -> DataFrame:
    """Pair each event's user with `period` and `period + offset`, as a window can span both."""
    period = col("period")
    return events.select(
        "user_id", explode(array(period, period + offset)).alias("period")
    )


def _compute_request_outcomes(requests: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute each request's outcome from running totals, avoiding a range join with plays.

    A window's count is the running total at its end minus the total at its start. The conversion
    is the first play that raises the recommended-play total above its value at the window start.
    """
    play_counts = plays.groupBy("user_id", unix_micros("at").alias("time")).agg(
        count("*").alias("n_plays"), count("is_listed").alias("n_listed")
    )
    start = unix_micros("at")
    window_bounds = requests.select(
        "user_id",
        col("id").alias("request_id"),
        explode(array(start, start + to_microseconds(CONVERSION_WINDOW))).alias("time"),
    )
    timeline = materialize(
        with_running_totals(
            play_counts.unionByName(window_bounds, allowMissingColumns=True).fillna(
                0, ["n_plays", "n_listed"]
            ),
            ["user_id"],
            ["time", asc_nulls_last("request_id")],
            played=col("n_plays"),
            listed=col("n_listed"),
        )
    )
    window_counts = (
        timeline.filter(col("request_id").isNotNull())
        .groupBy("request_id", "user_id")
        .agg(
            (F.max("played") - F.min("played")).alias("n_plays"),
            (F.max("listed") - F.min("listed")).alias("n_recommended_plays"),
            F.min("listed").alias("listed_before"),
        )
    )
    rec_play_times = timeline.filter("n_listed > 0").selectExpr(
        "user_id", "listed - n_listed AS listed_before", "time"
    )
    converted_at = when(col("n_recommended_plays") > 0, timestamp_micros("time"))
    return (
        lookup_join(window_counts, rec_play_times, ["user_id", "listed_before"], "left")
        .withColumn("converted_at", converted_at)
        .drop("listed_before", "time")
    )
