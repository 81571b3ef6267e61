"""Running totals over the feeds, held in Spark's state store and upserted when they change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    isnull,
    struct,
    unix_micros,
    when,
)

from playweave.functions.times import HOUR, to_microseconds, utc_hour
from playweave.operators.activity import user_totals
from playweave.operators.joins import PAIR_KEYS
from playweave.sources.dumps import PLAY_LAYOUT, parse_lines, rejected_lines
from playweave.sources.schemas import TABLE_SCHEMAS
from playweave.streaming.runner import StreamJob, deduplicate_stream

COUNTER_SCHEMA = (
    "user_id BIGINT, artist_id BIGINT, play_count BIGINT, last_played_at TIMESTAMP"
)

_TOTALS_SCHEMA = "user_id BIGINT, total_plays BIGINT, n_rows BIGINT, mean_plays BIGINT"
_HEALTH_SCHEMA = (
    "hour_start TIMESTAMP, n_deliveries BIGINT, n_submissions BIGINT, n_late BIGINT, "
    "n_ahead BIGINT, n_incomplete BIGINT"
)
_HAS_IDS = "user_id IS NOT NULL AND artist_id IS NOT NULL"


def count_plays(job: StreamJob, set_aside: bool = False) -> DataFrame:
    """Return the running `play_count` and `last_played_at` per user and canonical artist.

    With `set_aside`, each submission missing either id gets its own row, with the full record in
    the `unattributed` struct. This produces both outputs from a single read of the feed.
    """
    submissions = job.feed("submissions")
    keys = PAIR_KEYS
    if set_aside:
        unattributed = when(~expr(_HAS_IDS), struct("*"))
        submissions = submissions.withColumn("unattributed", unattributed)
        keys = [*PAIR_KEYS, "unattributed"]
    else:
        submissions = submissions.filter(_HAS_IDS)
    deduplicated = deduplicate_stream(
        submissions.select("submission_id", *keys, "played_at"), "submission_id"
    )
    return (
        job.with_aliases(deduplicated)
        .groupBy(keys)
        .agg(count("*").alias("play_count"), F.max("played_at").alias("last_played_at"))
    )


def stream_play_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: int
) -> DataFrame:
    """Maintain `play_counters`, routing rows with a missing id to `unattributed_submissions`."""
    job = StreamJob(spark, "stream_play_counters", data_dir, output_dir, **pace)
    counters = job.table("play_counters", COUNTER_SCHEMA, key=tuple(PAIR_KEYS))
    unattributed = job.table("unattributed_submissions", TABLE_SCHEMAS["submissions"])

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        is_attributed = isnull("unattributed")
        unattributed.write(
            updates.filter(~is_attributed).select("unattributed.*"), batch_id
        )
        counters.write(updates.filter(is_attributed).drop("unattributed"), batch_id)

    job.run(count_plays(job, set_aside=True), write_batch)
    return counters.read()


def stream_user_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: int
) -> DataFrame:
    """Maintain `user_totals` from new play files, routing rejected lines to `quarantined_lines`."""
    job = StreamJob(spark, "stream_user_totals", data_dir, output_dir, **pace)
    totals = job.table("user_totals", _TOTALS_SCHEMA, key=("user_id",))
    parsed = parse_lines(job.line_feed(PLAY_LAYOUT), PLAY_LAYOUT)
    job.run(
        user_totals(parsed.filter("is_accepted")),
        totals.write,
        quarantined_lines=rejected_lines(parsed, PLAY_LAYOUT),
    )
    return totals.read()


def stream_intake_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: int
) -> DataFrame:
    """Maintain `intake_health`: duplicate, late, future-dated and incomplete plays per UTC hour."""
    job = StreamJob(spark, "stream_intake_health", data_dir, output_dir, **pace)
    health = job.table("intake_health", _HEALTH_SCHEMA, key=("hour_start",))
    delay = unix_micros("received_at") - unix_micros("played_at")
    deliveries = job.feed("submissions").select(
        "submission_id",
        utc_hour("received_at").alias("hour_start"),
        (delay > to_microseconds(HOUR)).alias("is_late"),
        (delay < 0).alias("is_ahead"),
        expr(f"NOT ({_HAS_IDS}) OR played_at IS NULL").alias("is_incomplete"),
    )
    # Union deduplicated submissions (with ids) and all deliveries (with null ids) to count both.
    combined = deduplicate_stream(deliveries, "submission_id").unionByName(
        deliveries.select("hour_start"), allowMissingColumns=True
    )
    metrics = combined.groupBy("hour_start").agg(
        count_if(isnull("submission_id")).alias("n_deliveries"),
        count("submission_id").alias("n_submissions"),
        count_if("is_late").alias("n_late"),
        count_if("is_ahead").alias("n_ahead"),
        count_if("is_incomplete").alias("n_incomplete"),
    )
    job.run(metrics, health.write)
    return health.read()
