"""Streaming sessionization in which late plays can extend and merge listening sessions.

Spark's session windows require a watermark and process all of a user's plays in one task. Instead,
plays are pre-aggregated into time slots the length of the session gap. A slot cannot contain two
sessions, so only slots and stored sessions are sorted: at most 48 per user per day, regardless of
play volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros, when

from playweave.functions.numbers import coalesce_zero
from playweave.functions.times import to_microseconds, periods_since_epoch
from playweave.operators.catalog import apply_aliases
from playweave.operators.joins import lookup_join
from playweave.plans.inputs import ListeningData
from playweave.streaming.runner import StreamJob, deduplicate_stream
from playweave.streaming.tables import build_period_filter
from playweave.workspace import materialize

SESSION_GAP = timedelta(minutes=30)

_SESSION_KEY = ["user_id", "started_at"]
_SESSION_SCHEMA = (
    "user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, n_plays BIGINT, n_artists BIGINT, "
    "first_slot BIGINT, last_slot BIGINT"
)
_ARTISTS_SCHEMA = (
    "user_id BIGINT, started_at TIMESTAMP, artist_id BIGINT, first_slot BIGINT"
)


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: int
) -> DataFrame:
    """Maintain `sessions`: each user's plays, split at inactivity gaps of more than 30 minutes.

    `session_artists` stores each session's artists, so merged sessions count each artist once.
    """
    job = StreamJob(spark, "stream_listening_sessions", data_dir, output_dir, **pace)
    sessions = job.table(
        "sessions", _SESSION_SCHEMA, key=tuple(_SESSION_KEY), sort_by="last_slot"
    )
    session_artists = job.table(
        "session_artists", _ARTISTS_SCHEMA, sort_by="first_slot"
    )
    aliases = ListeningData(spark, data_dir).aliases()

    def upsert_sessions(plays: DataFrame, batch_id: int) -> None:
        plays = plays.withColumn("slot", _slot_number("played_at"))
        slot_filter = build_period_filter(
            plays.select("slot"), "first_slot", "last_slot", margin=1
        )
        stored_sessions = sessions.read(
            before=batch_id, matching=plays.select("user_id"), where=slot_filter
        )
        fragments = materialize(_merge_session_fragments(stored_sessions, plays))
        affected_sessions = fragments.filter(col("slot").isNull())

        slot_filter = build_period_filter(
            affected_sessions.select("first_slot"), "first_slot", "first_slot", margin=0
        )
        stored_artists = session_artists.read(before=batch_id, where=slot_filter)
        canonical_plays = apply_aliases(plays, aliases)
        artists = materialize(
            _artists_by_session(canonical_plays, stored_artists, fragments)
        )
        new_artists = artists.filter("NOT is_stored").drop("is_stored")
        session_artists.write(
            new_artists.withColumn("first_slot", _slot_number("started_at")), batch_id
        )

        superseded = affected_sessions.filter("started_at != session_start").select(
            stored_sessions.columns
        )
        sessions.write(
            _summarize_sessions(fragments, artists), batch_id, removed=superseded
        )

    plays = job.feed("submissions").select(
        "submission_id", "user_id", "artist_id", "played_at"
    )
    job.run(
        deduplicate_stream(
            plays.dropna(subset=["user_id", "played_at"]), "submission_id"
        ),
        upsert_sessions,
    )
    return sessions.read().drop("first_slot", "last_slot")


def _slot_number(timestamp_col: str) -> Column:
    return periods_since_epoch(timestamp_col, SESSION_GAP)


def _merge_session_fragments(stored_sessions: DataFrame, plays: DataFrame) -> DataFrame:
    """Return new slots and the stored sessions they merge with, tagged with `session_start`."""
    slots = plays.groupBy("user_id", "slot").agg(
        F.min("played_at").alias("started_at"),
        F.max("played_at").alias("ended_at"),
        count("*").alias("n_plays"),
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at", "slot")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        ~_within_gap(previous_end, col("started_at")), col("started_at")
    )
    n_new = count("slot").over(Window.partitionBy("user_id", "session_start"))
    return (
        slots.unionByName(stored_sessions, allowMissingColumns=True)
        .withColumn("session_start", session_start)
        .withColumn("session_start", F.max("session_start").over(user_window))
        .withColumn("n_new", n_new)
        .filter("n_new > 0")
    )


def _within_gap(earlier: Column, later: Column) -> Column:
    gap_micros = unix_micros(later) - unix_micros(earlier)
    return coalesce(gap_micros <= to_microseconds(SESSION_GAP), lit(False))


def _artists_by_session(
    plays: DataFrame, stored_artists: DataFrame, fragments: DataFrame
) -> DataFrame:
    """Return distinct artists per updated session; `is_stored` flags rows already written."""
    affected_sessions = fragments.filter(col("slot").isNull()).select(
        *_SESSION_KEY, "session_start"
    )
    slots = fragments.select("user_id", "slot", "session_start").dropna()
    batch_artists = lookup_join(
        plays.select("user_id", "slot", "artist_id").dropna(),
        slots,
        ["user_id", "slot"],
    )
    is_stored = col("started_at").eqNullSafe(col("session_start"))
    return (
        lookup_join(stored_artists, affected_sessions, _SESSION_KEY)
        .unionByName(batch_artists, allowMissingColumns=True)
        .groupBy("user_id", "session_start", "artist_id")
        .agg(F.max(is_stored).alias("is_stored"))
        .withColumnRenamed("session_start", "started_at")
    )


def _summarize_sessions(fragments: DataFrame, artists: DataFrame) -> DataFrame:
    return (
        fragments.groupBy("user_id", col("session_start").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"), F.sum("n_plays").alias("n_plays"))
        .join(artists.groupBy(_SESSION_KEY).count(), _SESSION_KEY, "left")
        .select(
            *_SESSION_KEY,
            "ended_at",
            "n_plays",
            coalesce_zero("count").alias("n_artists")
        )
        .withColumns(
            {
                "first_slot": _slot_number("started_at"),
                "last_slot": _slot_number("ended_at"),
            }
        )
    )
