"""Streaming daily chart of top artists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from playweave.functions.times import utc_date
from playweave.operators.catalog import attach_names
from playweave.operators.ranking import top_n_per_group
from playweave.plans.inputs import ListeningData
from playweave.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    deduplicate_within_batches,
)

_CHART_SCHEMA = (
    "play_date DATE, position INT, artist_id BIGINT, artist_name STRING, n_listeners BIGINT, "
    "n_plays BIGINT"
)


def stream_daily_chart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 10,
    **pace: int
) -> DataFrame:
    """Maintain `daily_chart`: the top `n` artists by listeners per UTC day, including late plays.

    Counts only increase, so only a day's previous top `n` and its updated artists need re-ranking.
    `n` must not change between runs that share an `output_dir`.
    """
    job = StreamJob(spark, "stream_daily_chart", data_dir, output_dir, **pace)
    chart = job.table("daily_chart", _CHART_SCHEMA, key=("play_date", "position"))
    data = ListeningData(spark, data_dir)

    def upsert_chart(updates: DataFrame, batch_id: int) -> None:
        previous_chart = chart.read(
            before=batch_id, matching=updates.select("play_date")
        )
        candidates = (
            updates.unionByName(previous_chart.select(updates.columns))
            .groupBy("play_date", "artist_id")
            .agg(
                F.max("n_listeners").alias("n_listeners"),
                F.max("n_plays").alias("n_plays"),
            )
        )
        order = [desc("n_listeners"), desc("n_plays"), "artist_id"]
        top_artists = top_n_per_group(candidates, ["play_date"], order, n)
        chart.write(attach_names(top_artists, data.names()), batch_id)

    job.run(_daily_counts(job), upsert_chart)
    return chart.read()


def _daily_counts(job: StreamJob) -> DataFrame:
    """Count distinct listeners and plays per day and artist.

    Streaming does not support distinct aggregations, so both are deduplicated before counting.
    """
    submissions = job.feed("submissions").select(
        "submission_id",
        "user_id",
        "artist_id",
        utc_date("played_at").alias("play_date"),
    )
    plays = job.with_aliases(submissions.dropna())
    # Unpivot each play into a listener row, keyed by user and artist, and a submission row.
    stacked = plays.selectExpr(
        "play_date",
        "artist_id",
        "stack(2, TRUE, user_id, artist_id, FALSE, submission_id, 0L) AS (is_listener, id, scope)",
    )
    dedup_key = ("play_date", "is_listener", "id", "scope")
    return (
        deduplicate_stream(deduplicate_within_batches(stacked, *dedup_key), *dedup_key)
        .groupBy("play_date", "artist_id")
        .agg(
            count_if("is_listener").alias("n_listeners"),
            count_if(~col("is_listener")).alias("n_plays"),
        )
    )
