"""Canonicalization, data quality checks and profiling for the plays table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    median,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from playweave.functions.numbers import coalesce_zero
from playweave.operators import activity, catalog
from playweave.operators.joins import PAIR_KEYS, with_membership_flag
from playweave.plans.inputs import ListeningData

QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)


def canonicalize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize the artist id of every play row, including duplicates and rows with nulls."""
    data = ListeningData(spark, data_dir)
    return catalog.canonicalize_plays(data.table("plays"), data.aliases())


def interaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and canonical artist of every play row without nulls."""
    return activity.interaction_pairs(ListeningData(spark, data_dir).plays())


def newly_played_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-artist pairs that first appear in the later period."""
    data = ListeningData(spark, data_dir)
    return activity.exclude_seen_pairs(
        activity.distinct_pairs(data.later_plays()), data.plays()
    )


def audit_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the plays table that would distort training and evaluation.

    A single scan is rolled up from distinct rows to submitted pairs to canonical pairs; the
    difference between two levels is the duplicate count. Rows with nulls are counted separately
    and excluded from the other checks.
    """
    data = ListeningData(spark, data_dir)
    plays = data.table("plays")
    n_rows = col("n_rows")
    has_no_nulls = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in plays.columns))
    submitted_pairs = (
        plays.groupBy(plays.columns)
        .agg(count("*").alias("n_rows"))
        .groupBy(*PAIR_KEYS, has_no_nulls.alias("is_complete"))
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(col("play_count") <= 0, n_rows)).alias("n_nonpositive"),
            F.sum(n_rows - 1).alias("n_repeated_rows"),
        )
    )
    resolved_pairs = catalog.apply_aliases(
        submitted_pairs, data.aliases(), into="canonical_id"
    )
    checks = {
        "n_nonpositive": F.sum("n_nonpositive"),
        "n_repeated_rows": F.sum("n_repeated_rows"),
        "n_repeated_pairs": F.sum(n_rows - 1),
        "n_aliased": F.sum(when(col("artist_id") != col("canonical_id"), n_rows)),
        "n_collapsed_pairs": count("*") - 1,
        "n_unlisted": F.sum(when(~col("is_listed"), n_rows)),
    }
    is_complete = col("is_complete")
    return (
        with_membership_flag(
            resolved_pairs, data.catalog(), "canonical_id", "is_listed"
        )
        .groupBy("user_id", "canonical_id", is_complete)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            *(expr.alias(name) for name, expr in checks.items()),
        )
        .agg(
            coalesce_zero(F.sum(n_rows)).alias("n_rows"),
            coalesce_zero(F.sum(when(~is_complete, n_rows))).alias("n_null_rows"),
            *(
                coalesce_zero(F.sum(when(is_complete, col(name)))).alias(name)
                for name in checks
            ),
        )
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and sparsity of the user-artist matrix in one row.

    The median is exact. Spark keeps one counter per distinct value to compute it, and there are at
    most sqrt(2 * n_pairs) distinct per-user artist counts.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "play_count")]
    plays = ListeningData(spark, data_dir).plays().withColumn("n_rows", lit(1))
    entity_stats = (
        activity.explode_by_side(
            plays.groupBy(PAIR_KEYS).agg(*sum_exprs), "n_rows", "play_count"
        )
        .groupBy("side", "id")
        .agg(*sum_exprs, count("*").alias("n_partners"))
    )
    is_user = col("side") == "user"
    n_partners = col("n_partners")
    n_users = count_if(is_user)
    n_artists = count_if(~is_user)
    n_pairs = coalesce_zero(F.sum(when(is_user, n_partners)))
    return entity_stats.agg(
        coalesce_zero(F.sum(when(is_user, col("n_rows")))).alias("n_rows"),
        coalesce_zero(F.sum(when(is_user, col("play_count")))).alias("total_plays"),
        n_users.alias("n_users"),
        n_artists.alias("n_artists"),
        n_pairs.alias("n_pairs"),
        try_divide(n_pairs, n_users.cast("double") * n_artists).alias("density"),
        count_if(~is_user & (n_partners == 1)).alias("n_single_listener_artists"),
        median(when(is_user, n_partners)).alias("median_artists"),
        F.max(when(is_user, n_partners)).alias("max_artists"),
    )


def approx_play_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 20_000
) -> DataFrame:
    """Estimate quantiles of the play counts per row, per user and per artist.

    Each estimate is an observed value with a rank error of at most `n` / `accuracy`.
    """
    plays = ListeningData(spark, data_dir).plays()
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]

    def estimate_quantiles(measure: str, df: DataFrame) -> DataFrame:
        estimates = percentile_approx("play_count", probabilities, accuracy).alias(
            "estimates"
        )
        return (
            df.agg(count("*").alias("n"), estimates)
            .select(
                "*",
                posexplode(lit(list(QUANTILES_PER_MILLE))).alias("place", "per_mille"),
            )
            .withColumns(
                {"measure": lit(measure), "estimate": get("estimates", "place")}
            )
            .select("measure", "per_mille", "n", "estimate")
        )

    result = estimate_quantiles("row", plays)
    for side, key in activity.SIDES.items():
        totals = plays.groupBy(key).agg(F.sum("play_count").alias("play_count"))
        result = result.union(estimate_quantiles(side, totals))
    return result
