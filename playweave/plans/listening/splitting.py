"""Training, validation and test splits of the canonical plays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from playweave.operators import reports, splits
from playweave.operators.activity import explode_by_side
from playweave.operators.catalog import apply_aliases
from playweave.operators.joins import with_membership_flag
from playweave.operators.splits import (
    DEFAULT_SPLIT_SEED,
    DEFAULT_WEIGHTS,
    TEST,
    TRAIN,
    VALIDATION,
)
from playweave.plans.inputs import ListeningData
from playweave.sources.tables import write_table
from playweave.workspace import job_dir


def split_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
) -> DataFrame:
    """Split the plays by a hash of user and artist, and write `splits` partitioned by split."""
    assigned = splits.assign_splits(
        ListeningData(spark, data_dir).plays(), weights, seed
    )
    path = f"{job_dir(spark, output_dir, 'split_plays')}/splits.parquet"
    return write_table(assigned, path, partition_by="split")


def random_split_plays(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
) -> DataFrame:
    """Assign each play row to a split using a seeded random number.

    Splits are assigned during the scan, before any shuffle can reorder the rows, so the result is
    deterministic across reruns and task retries.
    """
    data = ListeningData(spark, data_dir)
    assigned = splits.assign_splits(
        data.submitted_plays(), weights, seed, method="random"
    )
    return apply_aliases(assigned, data.aliases())


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each split."""
    return splits.split_sizes(
        splits.assign_splits(ListeningData(spark, data_dir).plays())
    )


def split_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first `n` rows of each split."""
    return splits.split_preview(
        splits.assign_splits(ListeningData(spark, data_dir).plays()), n
    )


def split_report(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Report each split's row count and first `n` rows on one line."""
    return reports.split_report(
        splits.assign_splits(ListeningData(spark, data_dir).plays()), n
    )


def split_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold-start users, cold-start artists and unreachable rows in each held-out split.

    A user or artist is cold if it has no training rows. A row is unreachable (no model fit on the
    training split could predict it) if either is cold or the artist is missing from the catalog.
    """
    data = ListeningData(spark, data_dir)
    assigned = data.splits()
    train = splits.select_split(assigned, TRAIN)
    heldout = assigned.filter(col("split") != TRAIN)
    heldout = with_membership_flag(
        heldout, train.select("user_id").distinct(), "user_id", "user_known"
    )
    heldout = with_membership_flag(
        heldout, train.select("artist_id").distinct(), "artist_id", "artist_known"
    )
    heldout = with_membership_flag(heldout, data.catalog(), "artist_id", "is_listed")
    is_user = col("side") == "user"
    is_cold = ~when(is_user, col("user_known")).otherwise(col("artist_known"))
    is_unreachable = expr("NOT (user_known AND artist_known AND is_listed)")
    entity_stats = (
        explode_by_side(heldout, "split", "user_known", "artist_known", "is_listed")
        .groupBy("split", "side", "id", is_cold.alias("is_cold"))
        .agg(
            count_if(is_user).alias("n_rows"),
            count_if(is_user & is_unreachable).alias("n_lost"),
        )
    )
    split_stats = entity_stats.groupBy("split").agg(
        F.sum("n_rows").alias("n_rows"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_artists"),
        count_if(is_user & col("is_cold")).alias("n_cold_users"),
        count_if(~is_user & col("is_cold")).alias("n_cold_artists"),
        F.sum("n_lost").alias("n_unreachable_rows"),
    )
    return splits.fill_missing_splits(split_stats, [VALIDATION, TEST]).fillna(0)
