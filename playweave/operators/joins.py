"""Joins that handle data skew, where one user or artist holds a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, broadcast, coalesce, col, floor, lit
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import IntegralType

from playweave.functions.numbers import explode_salts, hash_salt, num_salt_buckets
from playweave.session import get_shuffle_partitions
from playweave.workspace import materialize

PAIR_KEYS = ["user_id", "artist_id"]

_SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed, to a `lookup` table with few rows per key and no null keys.

    Spark broadcasts a side only if it is small enough, and otherwise shuffles both and splits
    skewed partitions. It skips that split when an adjacent aggregate or window reuses the join's
    partitioning. This join compares derived key expressions, whose partitioning no other
    operator shares, so any partition above Spark's skew thresholds is split.
    """
    on = [on] if isinstance(on, str) else on
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        (
            bitwise_not(name) == bitwise_not(alias)
            if isinstance(lookup.schema[name].dataType, IntegralType)
            else col(name).eqNullSafe(col(alias))
        )
        for name, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, on: str, sample: DataFrame
) -> DataFrame:
    """Left join to a lookup table in a stateful stream, where Spark does not handle skew itself.

    A key with more than one task's share of the representative `sample` is salted proportionally,
    with several salts per task it could fill. Only lookup rows for these hot keys are replicated.
    """
    n_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    share = col("count") / max(sample.count(), 1)
    bucket_counts = (
        sample.groupBy(on).count().select(on, floor(share * n_salts).alias("_width"))
    )
    # Safe to broadcast: there cannot be more hot keys than shuffle partitions.
    hot_keys = broadcast(
        materialize(bucket_counts.where(col("_width") >= _SALTS_PER_TASK))
    )
    n_buckets = coalesce("_width", lit(1))
    replicated = (
        lookup.join(hot_keys, on, "left")
        .withColumn("_salt", explode_salts(n_buckets))
        .drop("_width")
    )
    salted = df.join(hot_keys, on, "left").withColumn(
        "_salt", hash_salt(n_buckets, *df.columns)
    )
    joined = salted.join(materialize(replicated), [on, "_salt"], "left")
    return joined.select(*dict.fromkeys(df.columns + lookup.columns))


def with_membership_flag(
    df: DataFrame, ids: DataFrame, column: str, flag: str
) -> DataFrame:
    """Add a boolean `flag` for whether `column` occurs in a one-column table of distinct `ids`."""
    marked = lookup_join(
        df, ids.toDF(column).withColumn(flag, lit(True)), column, "left"
    )
    return marked.withColumn(flag, col(flag).isNotNull())


def join_pairs(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two tables of distinct user-artist pairs.

    Both grow with the play data and compress so well that their on-disk size understates their
    in-memory size, so neither should be broadcast.
    """
    return left.join(right.hint("merge"), PAIR_KEYS, how)


def cogroup(
    left: DataFrame, right: DataFrame, on: list[str], n_partitions: int
) -> PandasCogroupedOps:
    """Cogroup over a fixed number of partitions, for groups that are compute-heavy for their size.

    The sides may share lineage, so every column is re-aliased to avoid ambiguous references.
    """
    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, *on).groupBy(on)
        for df in (left, right)
    )
    return left.cogroup(right)


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, part_size: int = 1024
) -> DataFrame:
    """Inner join on a key that may have many rows on both sides.

    Such a key produces far more rows than Spark expects from the input size. Its rows on each side
    are therefore salted into buckets of about `part_size`, and each pair of buckets is joined
    separately. Both sides are read twice, so they should be cheap to compute.
    """
    bucket_counts = (
        left.select(on, lit(1).alias("_left"))
        .union(right.select(on, lit(0)))
        .groupBy(on)
        .agg(
            num_salt_buckets(F.sum("_left"), part_size).alias("_left_parts"),
            num_salt_buckets(F.sum(1 - col("_left")), part_size).alias("_right_parts"),
        )
    )
    hot_keys = materialize(bucket_counts.where("_left_parts > 1 OR _right_parts > 1"))

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_buckets, n_other_buckets = (
            coalesce(f"{side}_parts", lit(1)) for side in (this_side, other_side)
        )
        salted = lookup_join(df, hot_keys, on, "left").select(
            *df.columns,
            hash_salt(n_buckets, *df.columns).alias(this_side),
            explode_salts(n_other_buckets).alias(other_side),
        )
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), on, "_left", "_right"
        )

    left = salt_and_replicate(left, "_left", "_right")
    right = salt_and_replicate(right, "_right", "_left")
    return left.join(right.hint("merge"), [on, "_left", "_right"]).drop(
        "_left", "_right"
    )
