"""Counts and totals over play rows. Each uses partial aggregation before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from playweave.functions.numbers import floor_div
from playweave.operators.joins import PAIR_KEYS, join_pairs
from playweave.operators.ranking import with_positions, with_running_totals

SIDES = {"user": "user_id", "artist": "artist_id"}


def interaction_pairs(plays: DataFrame) -> DataFrame:
    """Return the user-artist pair of every row, including duplicates."""
    return plays.select(PAIR_KEYS)


def distinct_pairs(plays: DataFrame) -> DataFrame:
    """Return the distinct user-artist pairs."""
    return interaction_pairs(plays).distinct()


def exclude_seen_pairs(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Return the `pairs` that do not occur in `history`. `pairs` must be distinct."""
    return join_pairs(pairs, distinct_pairs(history), "left_anti")


def sum_plays_by_pair(plays: DataFrame) -> DataFrame:
    """Sum `play_count` for each user-artist pair."""
    return plays.groupBy(PAIR_KEYS).agg(F.sum("play_count").alias("play_count"))


def listener_counts(plays: DataFrame) -> DataFrame:
    """Count the distinct users of each played artist as `n_listeners`."""
    return plays.groupBy("artist_id").agg(
        count_distinct("user_id").alias("n_listeners")
    )


def user_totals(plays: DataFrame, count_artists: bool = False) -> DataFrame:
    """Compute each user's `total_plays`, `n_rows`, `mean_plays` and, optionally, `n_artists`.

    The mean is per row, not per artist, and is floored to an integer.
    """
    artist_aggs = (
        [count_distinct("artist_id").alias("n_artists")] if count_artists else []
    )
    return (
        plays.groupBy("user_id")
        .agg(
            F.sum("play_count").alias("total_plays"),
            count("*").alias("n_rows"),
            *artist_aggs
        )
        .withColumn("mean_plays", floor_div(col("total_plays"), col("n_rows")))
    )


def top_users(plays: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` users by plays, with `position`, total and mean. Lower ids win ties."""
    order = [desc("total_plays"), "user_id"]
    position = row_number().over(Window.orderBy(*order)) - 1
    top_totals = user_totals(plays).orderBy(*order).limit(n)
    return top_totals.select(
        position.alias("position"), "user_id", "total_plays", "mean_plays"
    )


def user_histories(plays: DataFrame) -> DataFrame:
    """Return each user's sorted `artist_ids`, one entry per play row, and the array's length.

    Duplicates are shuffled as counts and expanded only in the output row, so a task collects at
    most one entry per artist for a user, however many rows the user has.
    """
    return _expand_runs(plays.groupBy(PAIR_KEYS).count(), "user_id")


def paginate_user_histories(plays: DataFrame, page_size: int) -> DataFrame:
    """Split the `user_histories` arrays into rows of `page_size`, with a zero-based `page`.

    No group collects more than one page, however many rows a user has.
    """
    runs = plays.groupBy(PAIR_KEYS).count()
    runs = with_running_totals(runs, ["user_id"], ["artist_id"], end=col("count"))
    start = col("end") - col("count")
    end = col("end")
    page = col("page")
    pages = sequence(floor_div(start, page_size), floor_div(end - 1, page_size))
    count_on_page = least(end, (page + 1) * page_size) - greatest(
        start, page * page_size
    )
    paged_runs = runs.withColumn("page", explode(pages)).withColumn(
        "count", count_on_page
    )
    return _expand_runs(paged_runs, "user_id", "page")


def _expand_runs(runs: DataFrame, *keys: str) -> DataFrame:
    sorted_runs = sort_array(collect_list(struct("artist_id", "count")))
    repeated = transform(
        sorted_runs,
        lambda run: array_repeat(run["artist_id"], run["count"].cast("int")),
    )
    return runs.groupBy(*keys).agg(
        flatten(repeated).alias("artist_ids"), F.sum("count").alias("n_rows")
    )


def explode_by_side(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each row into two (`side`, `id`) rows: one for its user and one for its artist."""
    side_and_id = expr("stack(2, 'user', user_id, 'artist', artist_id) AS (side, id)")
    return df.select(side_and_id, *extra_columns)


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Filter to one `side` and rename `id` back to `user_id` or `artist_id`."""
    return (
        df.filter(col("side") == side).drop("side").withColumnRenamed("id", SIDES[side])
    )


def union_sides(users: DataFrame, artists: DataFrame) -> DataFrame:
    """Union user and artist tables that have the same value columns, keyed by `side` and `id`."""
    value_columns = [name for name in users.columns if name != "user_id"]
    user_rows, artist_rows = (
        df.select(lit(side).alias("side"), col(SIDES[side]).alias("id"), *value_columns)
        for side, df in (("user", users), ("artist", artists))
    )
    return user_rows.unionByName(artist_rows)


def count_rows_per_id(plays: DataFrame) -> DataFrame:
    """Count the rows for each `side` and `id` as `n_rows`."""
    return explode_by_side(plays).groupBy("side", "id").agg(count("*").alias("n_rows"))


def with_dense_ids(ids: DataFrame) -> DataFrame:
    """Number the distinct ids of each side from 0 in ascending order, as a 32-bit `dense_id`."""
    numbered = with_positions(ids, ["side"], ["id"])
    return numbered.withColumn("dense_id", col("position").cast("int")).drop("position")
