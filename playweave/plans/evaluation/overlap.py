"""Top-X overlap of the stored models with the later plays, as defined in `operators.evaluation`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
)

from playweave.functions.numbers import size_bucket
from playweave.operators import evaluation
from playweave.operators.factor_model import popularity_model
from playweave.operators.joins import join_pairs, lookup_join
from playweave.operators.reports import score_report
from playweave.operators.splits import TEST, TRAIN, VALIDATION, select_split
from playweave.plans.inputs import (
    SERVING_RANK,
    ListeningData,
    ModelChoice,
    split_holdout,
)
from playweave.session import run_concurrently


def candidate_counts(
    spark: SparkSession, data_dir: str, rank: int = SERVING_RANK
) -> DataFrame:
    """Compute each held-out user's candidate count and maximum achievable overlap."""
    data = ListeningData(spark, data_dir)
    return evaluation.candidate_counts(
        data.vectors("artist", rank), data.later_holdout()
    )


def top_x_predictions(
    spark: SparkSession, data_dir: str, rank: int = SERVING_RANK
) -> DataFrame:
    """Return each held-out user's top X unseen artists, flagging those played later as hits."""
    data = ListeningData(spark, data_dir)
    holdout = data.later_holdout()
    labeled = evaluation.mark_hits(
        evaluation.top_x_per_user(data.model(rank), holdout), holdout
    )
    return labeled.select("user_id", "position", "artist_id", "score", "is_hit")


def prediction_hits(
    spark: SparkSession, data_dir: str, rank: int = SERVING_RANK
) -> DataFrame:
    """Return a stored model's predicted user-artist pairs that appear in the later plays."""
    data = ListeningData(spark, data_dir)
    holdout = data.later_holdout()
    predictions = evaluation.top_x_per_user(data.model(rank), holdout)
    return evaluation.prediction_hits(predictions, holdout).select(
        "user_id", "artist_id"
    )


def user_overlap_scores(
    spark: SparkSession, data_dir: str, rank: int = SERVING_RANK
) -> DataFrame:
    """Compute overlap per held-out user to identify where a stored model performs poorly."""
    data = ListeningData(spark, data_dir)
    return evaluation.user_overlap_scores(data.model(rank), data.later_holdout())


def evaluate_stored_model(
    spark: SparkSession,
    data_dir: str,
    model: ModelChoice = SERVING_RANK,
    heldout: DataFrame | None = None,
) -> DataFrame:
    """Score a model by its mean overlap with held-out plays (the later plays by default).

    `model` is the rank of a stored model, a saved model's directory, or a `FactorModel`.
    """
    data = ListeningData(spark, data_dir)
    model = data.model(model)
    heldout = data.later_plays() if heldout is None else heldout
    return evaluation.evaluate(
        model, evaluation.Holdout.of(heldout, data.plays(), data.catalog())
    )


def select_best_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every stored model's score on the later plays and flag the best model."""
    data = ListeningData(spark, data_dir)
    holdout = data.later_holdout(reused=True)
    scores = data.for_each_model(
        data.model_ranks(),
        lambda model: evaluation.evaluate(model, holdout).drop("n_cold_users"),
    )
    return score_report(
        evaluation.mark_best_model(scores, ["model_rank"]), "model_rank"
    )


def overlap_by_activity(
    spark: SparkSession, data_dir: str, rank: int = SERVING_RANK
) -> DataFrame:
    """Aggregate a model's overlap by `band`: a user's row count rounded down to a power of two."""
    data = ListeningData(spark, data_dir)
    scores = evaluation.user_overlap_scores(data.model(rank), data.later_holdout())
    return (
        scores.filter(col("overlap").isNotNull())
        .join(data.submitted_plays().groupBy("user_id").count(), "user_id", "left")
        .groupBy(size_bucket("count").alias("band"))
        .agg(
            count("*").alias("n_users"),
            count_if(col("n_hits") > 0).alias("n_users_hit"),
            avg("overlap").alias("mean_overlap"),
            (F.sum("n_hits") / F.sum("x")).alias("pooled_overlap"),
        )
    )


def overlap_by_popularity(
    spark: SparkSession, data_dir: str, rank: int = SERVING_RANK
) -> DataFrame:
    """Measure a model's popularity bias by comparing its predictions with newly played artists.

    Returns one row per `band`: an artist's listener count rounded down to a power of two.
    """
    data = ListeningData(spark, data_dir)
    holdout = data.later_holdout(reused=True)
    predictions = evaluation.top_x_per_user(data.model(rank), holdout)
    pairs = join_pairs(
        predictions, holdout.new_truth.withColumn("is_played", lit(True)), "full"
    )
    return (
        lookup_join(
            pairs, holdout.seen.groupBy("artist_id").count(), "artist_id", "left"
        )
        .groupBy(size_bucket("count").alias("band"))
        .agg(
            count("score").alias("n_predicted"),
            count("is_played").alias("n_played"),
            count_if(col("is_played") & isnotnull("score")).alias("n_hits"),
        )
        .withColumn("precision", try_divide("n_hits", "n_predicted"))
        .withColumn("recall", try_divide("n_hits", "n_played"))
    )


def compare_stored_models(
    spark: SparkSession, data_dir: str, old_rank: int = SERVING_RANK, new_rank: int = 20
) -> DataFrame:
    """Compute the mean per-user overlap gain between two models, with its standard error."""
    data = ListeningData(spark, data_dir)
    holdout = data.later_holdout(reused=True)

    def get_overlaps(rank: int, col_name: str) -> DataFrame:
        scores = evaluation.user_overlap_scores(data.model(rank), holdout)
        return scores.select("user_id", col("overlap").alias(col_name)).dropna()

    paired_scores = get_overlaps(old_rank, "old").join(
        get_overlaps(new_rank, "new"), "user_id"
    )
    gain = col("new") - col("old")
    return paired_scores.agg(
        count("*").alias("n_users"),
        count_if(gain > 0).alias("n_better"),
        count_if(gain < 0).alias("n_worse"),
        avg(gain).alias("mean_gain"),
        try_divide(stddev_samp(gain), sqrt(count("*"))).alias("standard_error"),
    )


def popularity_baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the popularity baseline on the validation and test splits."""
    data = ListeningData(spark, data_dir)
    splits = data.splits()
    train = select_split(splits, TRAIN)
    model = popularity_model(train, users=train)

    def score_split(split: str) -> DataFrame:
        metrics = evaluation.evaluate(
            model, split_holdout(splits, split, data.catalog())
        )
        return metrics.select(lit(split).alias("split"), "*")

    validation, test = run_concurrently(
        spark, score_split, [VALIDATION, TEST], parallelism=2
    )
    return validation.union(test)
