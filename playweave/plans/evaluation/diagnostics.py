"""Diagnostics for stored models: ranking metrics, AUC, loss, exposure and recommendation churn."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    coalesce,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from playweave.operators import metrics
from playweave.operators.activity import sum_plays_by_pair
from playweave.operators.factor_model import FactorModel
from playweave.operators.least_squares import AlsSettings
from playweave.operators.pair_blocks import PairBlocks
from playweave.operators.recommending import recommend
from playweave.plans.inputs import SERVING_RANK, ListeningData
from playweave.workspace import materialize


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    rank: int = SERVING_RANK,
    cutoffs: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Compute a model's precision, recall, NDCG and reciprocal rank at each cutoff."""
    data = ListeningData(spark, data_dir)
    return metrics.ranking_metrics(
        data.model(rank), data.later_holdout(reused=True), cutoffs
    )


def approx_mean_auc(
    spark: SparkSession, data_dir: str, standard_error: float = 0.0015
) -> DataFrame:
    """Estimate each model's mean AUC: how often a held-out artist outranks an unplayed one."""
    data = ListeningData(spark, data_dir)
    holdout = data.later_holdout(reused=True)
    holdout = replace(holdout, new_truth=materialize(holdout.new_truth))
    return data.for_each_model(
        data.model_ranks(),
        lambda model: metrics.sampled_mean_auc(model, holdout, standard_error),
    )


def stored_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's implicit-feedback loss over the full matrix of current plays."""
    data = ListeningData(spark, data_dir)
    totals = PairBlocks(materialize(sum_plays_by_pair(data.plays())))
    return data.for_each_model(
        _get_complete_model_ranks(data),
        lambda model: metrics.implicit_loss(model, totals, AlsSettings()),
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Measure each model's artist coverage and how concentrated its recommendations are."""
    data = ListeningData(spark, data_dir)
    return data.for_each_model(
        _get_complete_model_ranks(data),
        lambda model: metrics.exposure_summary(model, n),
    )


def model_list_churn(
    spark: SparkSession,
    data_dir: str,
    old_rank: int = SERVING_RANK,
    new_rank: int = 20,
    n: int = 5,
) -> DataFrame:
    """Compare two models' top-n recommendations for each user present in both."""
    data = ListeningData(spark, data_dir)
    users = (
        data.model(old_rank)
        .for_users(data.model(new_rank).users)
        .users.select("user_id")
    )

    def get_top_n(model: FactorModel, col_name: str) -> DataFrame:
        return recommend(model.for_users(users), n).select(
            "user_id", struct("position", "artist_id").alias(col_name)
        )

    def collect_ranked_ids(col_name: str) -> Column:
        return sort_array(collect_list(col_name))["artist_id"].alias(col_name)

    recs = users
    for rank, col_name in ((old_rank, "old"), (new_rank, "new")):
        recs = recs.unionByName(
            get_top_n(data.model(rank), col_name), allowMissingColumns=True
        )
    ranked_lists = recs.groupBy("user_id").agg(
        collect_ranked_ids("old"), collect_ranked_ids("new")
    )
    return ranked_lists.select(
        "user_id",
        size(array_intersect("old", "new")).alias("n_kept"),
        array_except("new", "old").alias("added_ids"),
        array_except("old", "new").alias("dropped_ids"),
        coalesce(get("old", 0) == get("new", 0), lit(False)).alias("same_first"),
    )


def _get_complete_model_ranks(data: ListeningData) -> set[int]:
    return data.model_ranks("user_factors") & data.model_ranks("artist_factors")
