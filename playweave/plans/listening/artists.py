"""Artist listener counts, popularity and trends."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sqrt,
    try_divide,
)

from playweave.operators.activity import listener_counts
from playweave.operators.catalog import apply_aliases, attach_names
from playweave.operators.joins import PAIR_KEYS
from playweave.operators.ranking import with_running_totals
from playweave.plans.inputs import ListeningData
from playweave.sources.tables import write_table
from playweave.workspace import job_dir, materialize

LISTENER_SOURCES = ("plays", "later_plays", "submissions")

# 2^13 registers: at most about 8 KB per sketch, with a standard error of about 1.2%.
_SKETCH_BITS = 13


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by listener count, with the cumulative listener share at each position."""
    data = ListeningData(spark, data_dir)
    artists = materialize(
        data.plays()
        .groupBy("artist_id")
        .agg(
            count_distinct("user_id").alias("n_listeners"),
            F.sum("play_count").alias("total_plays"),
        )
    )
    (total_listeners,) = artists.agg(F.sum("n_listeners")).first()
    order_by = [desc("n_listeners"), desc("total_plays"), "artist_id"]
    ranked = with_running_totals(
        artists, [], order_by, place=lit(1), so_far=col("n_listeners")
    )
    return attach_names(ranked, data.names()).select(
        "artist_id",
        "artist_name",
        "n_listeners",
        "total_plays",
        (col("place") - 1).alias("position"),
        (col("so_far") / lit(total_listeners)).alias("cumulative_share"),
    )


def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the change in each artist's listener share from the history to the later period.

    `trend` is the z-score of the later listener count under the null hypothesis of an unchanged
    share. Absolute values above 3 indicate artists that a model trained on the history overestimates
    or underestimates.
    """
    data = ListeningData(spark, data_dir)
    later = listener_counts(data.later_plays()).toDF("artist_id", "n_later_listeners")
    artists = materialize(
        listener_counts(data.plays()).join(later, "artist_id", "full").fillna(0)
    )
    n_later = col("n_later_listeners")
    n_total = col("n_listeners") + col("n_later_listeners")
    later_share = lit(artists.agg(F.sum(n_later) / F.sum(n_total)).first()[0])
    expected = n_total * later_share
    trend = try_divide(n_later - expected, sqrt(expected * (1 - later_share)))
    return attach_names(artists.withColumn("trend", trend), data.names())


def approx_artist_listeners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each artist's distinct listeners across the play history and the event feed.

    One HyperLogLog sketch per source and artist is saved in `listener_sketches`. The estimate uses
    only the sketches, so a new source can be added without rescanning the others.
    """
    data = ListeningData(spark, data_dir)
    pairs = reduce(
        DataFrame.union,
        (
            data.table(name).select(*PAIR_KEYS, lit(name).alias("source"))
            for name in LISTENER_SOURCES
        ),
    ).filter("user_id IS NOT NULL AND artist_id IS NOT NULL")
    sketches = (
        apply_aliases(pairs, data.aliases())
        .groupBy("source", "artist_id")
        .agg(hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"))
    )
    output_dir = job_dir(spark, output_dir, "approx_artist_listeners")
    saved = write_table(
        sketches, f"{output_dir}/listener_sketches.parquet", partition_by="source"
    )
    return merge_listener_sketches(saved)


def merge_listener_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of the saved sketches to estimate `n_listeners` per artist."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("artist_id").agg(estimate.alias("n_listeners"))
