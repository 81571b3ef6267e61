"""Streaming jobs that enrich submitted plays using the catalogue and the play history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from playweave.functions.names import name_key
from playweave.functions.numbers import coalesce_zero
from playweave.operators.activity import distinct_pairs, listener_counts
from playweave.operators.catalog import apply_aliases, name_keys
from playweave.operators.joins import PAIR_KEYS, join_pairs, lookup_join
from playweave.plans.inputs import ListeningData
from playweave.streaming.runner import StreamJob, deduplicate_stream
from playweave.workspace import materialize

_RESOLVED_SCHEMA = "submission_id BIGINT, artist_id BIGINT, n_matches BIGINT"
_UNMATCHED_SCHEMA = "submission_id BIGINT, artist_name STRING"
_DISCOVERY_SCHEMA = (
    "user_id BIGINT, artist_id BIGINT, first_played_at TIMESTAMP, submission_id BIGINT"
)


def stream_resolve_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: int
) -> DataFrame:
    """Resolve name-only submissions to canonical artists and append to `resolved_submissions`.

    If several artists share a name key, the one with the most listeners is chosen. Names with no
    match are also written to `unmatched_names`.
    """
    job = StreamJob(spark, "stream_resolve_names", data_dir, output_dir, **pace)
    resolved = job.table("resolved_submissions", _RESOLVED_SCHEMA)
    unmatched = job.table("unmatched_names", _UNMATCHED_SCHEMA)
    name_lookup = materialize(_build_name_lookup(ListeningData(spark, data_dir)))

    def resolve_batch(submissions: DataFrame, batch_id: int) -> None:
        keyed = submissions.withColumn("name_key", name_key(col("artist_name")))
        joined = materialize(
            lookup_join(keyed, name_lookup, "name_key", "left").fillna(0, "n_matches")
        )
        resolved.write(
            joined.select("submission_id", "artist_id", "n_matches"), batch_id
        )
        unmatched_rows = joined.filter("n_matches = 0").select(
            "submission_id", "artist_name"
        )
        unmatched.write(unmatched_rows, batch_id)

    name_only = job.feed("submissions").filter(col("artist_id").isNull())
    job.run(
        deduplicate_stream(
            name_only.select("submission_id", "artist_name"), "submission_id"
        ),
        resolve_batch,
    )
    return resolved.read()


def stream_discoveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace: int
) -> DataFrame:
    """Maintain `discoveries`: each user's first play of an artist not in their play history.

    Duplicate deliveries do not change the earliest play, so no deduplication is needed.
    """
    job = StreamJob(spark, "stream_discoveries", data_dir, output_dir, **pace)
    discoveries = job.table("discoveries", _DISCOVERY_SCHEMA, key=tuple(PAIR_KEYS))
    history = job.history(
        distinct_pairs(ListeningData(spark, data_dir).plays()), "user_id"
    )

    def upsert_discoveries(first_plays: DataFrame, batch_id: int) -> None:
        discoveries.write(
            join_pairs(first_plays, history.of(first_plays), "left_anti"), batch_id
        )

    plays = (
        job.feed("submissions")
        .select("submission_id", *PAIR_KEYS, "played_at")
        .dropna()
    )
    play = struct(col("played_at").alias("first_played_at"), "submission_id")
    first_plays = (
        job.with_aliases(plays).groupBy(PAIR_KEYS).agg(F.min(play).alias("first"))
    )
    job.run(first_plays.select(*PAIR_KEYS, "first.*"), upsert_discoveries)
    return discoveries.read()


def _build_name_lookup(data: ListeningData) -> DataFrame:
    """Map each name key to its match count and the canonical artist with the most listeners."""
    candidates = apply_aliases(name_keys(data.names()), data.aliases()).distinct()
    sort_key = struct(-coalesce_zero("n_listeners"), "artist_id")
    return (
        lookup_join(
            candidates, listener_counts(data.submitted_plays()), "artist_id", "left"
        )
        .groupBy("name_key")
        .agg(
            min_by("artist_id", sort_key).alias("artist_id"),
            count("*").alias("n_matches"),
        )
    )
