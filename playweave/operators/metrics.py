"""Additional model evaluation metrics: ranking metrics, AUC, loss and exposure."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    least,
    lit,
    log2,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from playweave.functions import vectors
from playweave.functions.numbers import explode_salts, hash_salt, coalesce_zero
from playweave.operators.block_scoring import score_blocks
from playweave.operators.evaluation import Holdout, candidate_counts
from playweave.operators.factor_model import FactorModel
from playweave.operators.joins import cogroup, join_pairs, lookup_join
from playweave.operators.least_squares import AlsSettings
from playweave.operators.linear_algebra import gram_matrix
from playweave.operators.pair_blocks import PairBlocks
from playweave.operators.ranking import with_positions
from playweave.operators.recommending import recommend
from playweave.session import get_shuffle_partitions
from playweave.workspace import materialize

_MIN_SAMPLES_PER_USER = 32
_SEGMENT_SIZE = 4096
_DRAWS_AT_ONCE = 250_000


def ranking_metrics(
    model: FactorModel, holdout: Holdout, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute mean precision, recall, NDCG and reciprocal rank at each `k` in `cutoffs`.

    Relevant artists are those new to the user in the held-out plays, whether or not the model
    can recommend them. Users with no relevant artists or no factor vector are excluded.
    """
    max_k = max(cutoffs)
    relevant = materialize(holdout.new_truth.join(model.users, "user_id", "left_semi"))
    recs = recommend(
        model.for_users(relevant).for_artists(holdout.catalog), max_k, holdout.seen
    )
    hit_ranks = (
        join_pairs(recs, relevant, "left_semi")
        .groupBy("user_id")
        .agg(sort_array(collect_list(col("position") + 1)).alias("ranks"))
    )
    cutoff_col = explode(lit(sorted(set(cutoffs)))).alias("k")
    ideal_dcgs = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, max_k + 1))
    )
    k = col("k")
    n_relevant = col("count")
    hits = col("hits")
    dcg = aggregate(hits, lit(0.0), lambda acc, rank: acc + 1 / log2(rank + 1))
    ideal_dcg = element_at(lit(ideal_dcgs), least(k, n_relevant).cast("int"))
    mean_metrics = (
        relevant.groupBy("user_id")
        .count()
        .join(hit_ranks, "user_id", "left")
        .select("*", cutoff_col)
        .withColumn(
            "hits", F.filter(coalesce("ranks", array()), lambda rank: rank <= k)
        )
        .groupBy("k")
        .agg(
            count("*").alias("n_users"),
            avg(F.size(hits) / k).alias("mean_precision"),
            avg(F.size(hits) / n_relevant).alias("mean_recall"),
            avg(dcg / ideal_dcg).alias("mean_ndcg"),
            avg(coalesce_zero(1 / array_min(hits))).alias("mean_reciprocal_rank"),
        )
    )
    cutoffs_df = model.users.sparkSession.range(1, numPartitions=1).select(cutoff_col)
    return cutoffs_df.join(mean_metrics, "k", "left").withColumn(
        "n_users", coalesce_zero("n_users")
    )


def sampled_mean_auc(
    model: FactorModel, holdout: Holdout, standard_error: float = 0.001
) -> DataFrame:
    """Estimate mean per-user AUC: the probability that a played candidate outscores an unplayed one.

    Artists are ordered on a hash ring. Each positive (played) candidate is compared with the
    negatives in a contiguous range (`arc`) starting at a hashed offset. Ranges are sized to meet
    `standard_error`, so the cost is linear in the number of held-out pairs. The result is exact
    when the ranges cover the whole ring.
    """
    model = model.for_artists(holdout.catalog)
    order_by = [xxhash64("artist_id"), "artist_id"]
    ring = materialize(
        with_positions(model.artists.select("artist_id", "features"), [], order_by)
    )
    users = materialize(
        candidate_counts(model.artists, holdout)
        .join(model.users, "user_id", "left_semi")
        .selectExpr(
            "user_id",
            "n_reachable AS n_played",
            "n_scorable - n_reachable AS n_unplayed",
        )
        .filter("n_played > 0 AND n_unplayed > 0")
    )
    ring_size = max(ring.count(), 1)
    n_users = users.count()
    samples_per_user = max(
        _MIN_SAMPLES_PER_USER, (0.5 / standard_error) ** 2 / max(n_users, 1)
    )
    range_size = (
        lit(float(samples_per_user * ring_size)) / col("n_unplayed") / col("n_played")
    )
    users = users.withColumn("arc", least(ceil(range_size), lit(ring_size)))
    (n_samples,) = users.agg(coalesce_zero(F.sum(col("arc") * col("n_played")))).first()

    user_factors = users.join(model.users, "user_id").select(
        "user_id", "arc", "features"
    )
    positives = lookup_join(holdout.new_truth, user_factors, "user_id")
    sample_ranges = lookup_join(
        positives, ring.selectExpr("artist_id", "features AS played"), "artist_id"
    ).select(
        *user_factors.columns,
        vectors.dot("features", "played", model.rank).alias("played_score"),
        hash_salt(ring_size, "user_id", "artist_id").alias("start"),
    )
    samples = _compare_with_sampled_artists(
        sample_ranges, ring, ring_size, n_samples, model.rank
    )
    known_pairs = holdout.seen.unionByName(holdout.truth)
    aucs = (
        join_pairs(samples, known_pairs, "left_anti")
        .groupBy("user_id")
        .agg(avg("win").alias("auc"))
    )
    return aucs.agg(
        lit(n_users).cast("bigint").alias("n_users"), avg("auc").alias("mean_auc")
    )


def _compare_with_sampled_artists(
    sample_ranges: DataFrame, ring: DataFrame, ring_size: int, n_samples: int, rank: int
) -> DataFrame:
    """Compare each played artist's score with that of every artist in its sample range.

    `win` is 1 if the played artist scores higher, 0.5 for a tie and 0 otherwise. Each range is
    shuffled as one row per ring segment it overlaps, to avoid copying the user vector for every
    sample. Segments with many samples are salted (`shift`) into smaller groups.
    """
    n_salts = max(
        1, math.ceil(n_samples / math.ceil(ring_size / _SEGMENT_SIZE) / _DRAWS_AT_ONCE)
    )
    bounds_sql = f"stack(2, start, least(start + arc, {ring_size}), 0L, start + arc - {ring_size})"
    segment_ids_sql = (
        f"sequence(low DIV {_SEGMENT_SIZE}, (high - 1) DIV {_SEGMENT_SIZE})"
    )
    segment_ranges = (
        sample_ranges.withColumn("shift", hash_salt(n_salts, "user_id", "start"))
        .selectExpr(
            "user_id",
            "features",
            "played_score",
            "shift",
            f"{bounds_sql} AS (low, high)",
        )
        .filter("low < high")
        .withColumn("segment", explode(expr(segment_ids_sql)))
    )
    segments = ring.withColumn("segment", expr(f"position DIV {_SEGMENT_SIZE}"))
    segments = segments.withColumn("shift", explode_salts(n_salts))

    def compare_scores(ranges: pa.Table, artists: pa.Table) -> pa.Table:
        artists = artists.sort_by("position")
        offset = artists["position"][0].as_py()
        low, high = (
            (ranges[bound].to_numpy() - offset).clip(0, len(artists))
            for bound in ("low", "high")
        )
        range_idx = np.repeat(np.arange(len(ranges)), high - low)
        artist_idx = (high - np.cumsum(high - low))[range_idx] + np.arange(
            len(range_idx)
        )
        scores = np.zeros(len(range_idx))
        for x, y in zip(
            *(
                vectors.to_matrix(table["features"], rank).T
                for table in (ranges, artists)
            )
        ):
            scores += x[range_idx] * y[artist_idx]
        wins = (np.sign(ranges["played_score"].to_numpy()[range_idx] - scores) + 1) / 2
        values = [
            ranges["user_id"].take(range_idx),
            artists["artist_id"].take(artist_idx),
            wins,
        ]
        return pa.table(values, names=["user_id", "artist_id", "win"])

    id_fields = (
        sample_ranges.select("user_id").schema.toDDL(),
        ring.select("artist_id").schema.toDDL(),
    )
    cogrouped = cogroup(
        segment_ranges,
        segments,
        ["segment", "shift"],
        get_shuffle_partitions(sample_ranges.sparkSession),
    )
    return cogrouped.applyInArrow(compare_scores, ", ".join([*id_fields, "win DOUBLE"]))


def implicit_loss(
    model: FactorModel, play_totals: PairBlocks, settings: AlsSettings
) -> DataFrame:
    """Compute the implicit-feedback loss over the full user-artist matrix from per-pair play totals.

    With no plays, the loss is the sum of all squared scores, which equals the inner product of the
    user and artist Gram matrices. Only observed pairs then need scoring, to correct their terms.
    """
    n_cells = model.users.count() * model.artists.count()
    sum_of_squares = np.vdot(
        *(gram_matrix(factors, model.rank) for factors in (model.users, model.artists))
    )
    is_positive = col("play_count") > 0
    score = col("score")
    confidence = 1 + settings.alpha * F.abs(col("play_count").cast("double"))
    correction = confidence * (is_positive.cast("double") - score) ** 2 - score**2
    squared_norms = when(is_positive, col("squared_lengths"))
    return score_blocks(model, play_totals, "play_count").agg(
        lit(n_cells).cast("bigint").alias("n_cells"),
        count_if(is_positive).alias("n_positive"),
        (float(sum_of_squares) + coalesce_zero(F.sum(correction))).alias("fit_loss"),
        (settings.reg_lambda * coalesce_zero(F.sum(squared_norms))).alias("penalty"),
    )


def exposure_summary(model: FactorModel, n: int) -> DataFrame:
    """Compute artist coverage and the Gini index of exposure across all users' top `n` lists.

    Artists with equal exposure are ranked as a group, which keeps the unpartitioned window small.
    Exposures sum to the total number of recommendations, so there are at most about
    sqrt(2 * total) distinct values to sort.
    """
    exposure_counts = recommend(model, n).groupBy("artist_id").count()
    histogram = (
        model.artists.join(exposure_counts, "artist_id", "left")
        .groupBy(coalesce_zero("count").alias("exposure"))
        .agg(count("*").alias("size"))
        .withColumn("up_to", F.sum("size").over(Window.orderBy("exposure")))
    )
    exposure, size = col("exposure"), col("size")
    n_artists = F.sum(size)
    total_exposure = F.sum(exposure * size).cast("double")
    n_recommended = coalesce_zero(F.sum(when(exposure > 0, size)))
    rank_weighted_sum = F.sum(
        (exposure * size).cast("double") * (2 * col("up_to") - size)
    )
    return histogram.agg(
        lit(model.users.count()).cast("bigint").alias("n_users"),
        n_artists.alias("n_artists"),
        n_recommended.alias("n_recommended"),
        (n_recommended / n_artists).alias("coverage"),
        F.max(exposure).alias("max_exposure"),
        (try_divide(rank_weighted_sum, n_artists * total_exposure) - 1).alias("gini"),
    )
