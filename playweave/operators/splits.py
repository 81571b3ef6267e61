"""Split plays into training, validation and test sets."""

from collections.abc import Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, explode, lit, rand, when

from playweave.functions.numbers import md5_to_long, coalesce_zero
from playweave.operators.ranking import top_n_per_group

SplitMethod = Literal["hash", "random"]

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
DEFAULT_WEIGHTS = (40, 40, 20)
DEFAULT_SPLIT_SEED = 13

_NUM_BUCKETS = 100
_PLAY_COLUMNS = ["user_id", "artist_id", "play_count"]


def assign_splits(
    plays: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
    method: SplitMethod = "hash",
) -> DataFrame:
    """Assign each row a `split` in proportion to the three `weights`, without a shuffle.

    'hash' maps each user-artist pair to one of 100 buckets, so the result does not depend on row
    order and a pair never appears in two splits. 'random' assigns each row independently.
    """
    if len(weights) != len(SPLITS) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Expected three non-negative weights with a positive sum: {weights}"
        )
    if method == "hash":
        bucket = (
            md5_to_long(concat_ws(":", lit(seed), "user_id", "artist_id"), 8)
            % _NUM_BUCKETS
        )
    elif method == "random":
        bucket = rand(seed) * _NUM_BUCKETS
    else:
        raise ValueError(f"Unknown split method: {method}")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    train_end, validation_end = (
        float(_NUM_BUCKETS * sum(exact_weights[:n]) / sum(exact_weights))
        for n in (1, 2)
    )
    split = (
        when(col("_draw") < train_end, TRAIN)
        .when(col("_draw") < validation_end, VALIDATION)
        .otherwise(TEST)
    )
    return plays.withColumn("_draw", bucket).withColumn("split", split).drop("_draw")


def select_split(split_plays: DataFrame, split: str) -> DataFrame:
    """Return the rows of one split, without the `split` column."""
    return split_plays.filter(col("split") == split).drop("split")


def fill_missing_splits(
    split_stats: DataFrame, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return the statistics for each of `splits`, with a row of nulls for any missing split."""
    split_names = split_stats.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(splits))).alias("split")
    )
    return split_names.join(split_stats, "split", "left")


def split_sizes(split_plays: DataFrame) -> DataFrame:
    """Return `n_rows` for each of the three splits, with 0 for an empty split."""
    sizes = fill_missing_splits(split_plays.groupBy("split").count())
    return sizes.select("split", coalesce_zero("count").alias("n_rows"))


def split_preview(split_plays: DataFrame, n: int = 3) -> DataFrame:
    """Return each split's first `n` rows by user, artist and play count, with their `position`."""
    return top_n_per_group(split_plays, ["split"], _PLAY_COLUMNS, n).select(
        "split", "position", *_PLAY_COLUMNS
    )
