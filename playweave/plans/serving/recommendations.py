"""Jobs that recommend artists to users and find audiences for artists.

Each job's `model` is either the rank of a model in the data directory, or the path where a training
job saved one. Given a path, the job uses the current version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playweave.functions.names import is_valid_name
from playweave.operators import recommending
from playweave.operators.activity import distinct_pairs
from playweave.operators.approximate_search import ApproximateIndex
from playweave.operators.catalog import attach_names
from playweave.operators.factor_model import popularity_model
from playweave.operators.joins import lookup_join
from playweave.operators.recommending import recommend
from playweave.plans.inputs import SERVING_RANK, ListeningData, ModelChoice
from playweave.sources.tables import write_table
from playweave.workspace import job_dir, materialize


def score_pairs(
    spark: SparkSession, data_dir: str, model: ModelChoice = SERVING_RANK
) -> DataFrame:
    """Score the user-artist pairs in `later_plays` with a stored model and rank them per user."""
    data = ListeningData(spark, data_dir)
    scored = recommending.score_pairs(
        data.model(model), distinct_pairs(data.later_plays())
    )
    return recommending.rank_predictions(scored)


def recommend_top_five(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelChoice = SERVING_RANK,
    n: int = 5,
) -> DataFrame:
    """Write `recommendations` with artist names for all model users, including played artists."""
    data = ListeningData(spark, data_dir)
    recs = recommend(data.model(model), n)
    formatted = recommending.format_recommendations(recs, data.names(), data.aliases())
    output_dir = job_dir(spark, output_dir, "recommend_top_five")
    return write_table(formatted, f"{output_dir}/recommendations.parquet")


def recommend_new_artists(
    spark: SparkSession, data_dir: str, model: ModelChoice = SERVING_RANK, n: int = 5
) -> DataFrame:
    """Recommend the top `n` unplayed artists to each user in the model."""
    data = ListeningData(spark, data_dir)
    return recommend(data.model(model), n, exclude=distinct_pairs(data.plays()))


def recommend_distinct_artists(
    spark: SparkSession, data_dir: str, model: ModelChoice = SERVING_RANK, n: int = 5
) -> DataFrame:
    """Recommend unplayed, deduplicated artists with valid names to each user in the model.

    A model may contain vectors for alias IDs, so its raw recommendations can repeat an artist or
    include one the user has already played under another ID.
    """
    data = ListeningData(spark, data_dir)
    names = data.names().filter(is_valid_name(col("artist_name")))
    model = data.model(model).with_canonical_artists(data.aliases()).for_artists(names)
    return attach_names(
        recommend(model, n, exclude=distinct_pairs(data.plays())), names
    )


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, model: ModelChoice = SERVING_RANK, n: int = 5
) -> DataFrame:
    """Recommend unplayed artists to requesting users, using listener counts for cold starts."""
    data = ListeningData(spark, data_dir)
    # Hint a sort-merge join. The IDs are small enough on disk to be broadcast, but would take many
    # times that size in driver memory for each of the three joins below.
    users = materialize(_get_requesting_users(data)).hint("merge")
    model, history = data.model(model).for_users(users), _get_user_history(data, users)
    fallback = popularity_model(
        data.plays(), users.join(model.users, "user_id", "left_anti")
    )
    model_recs, fallback_recs = (
        recommend(scorer, n, exclude=history).withColumn("source", lit(source))
        for source, scorer in (("model", model), ("popular", fallback))
    )
    return model_recs.union(fallback_recs)


def explain_recommendations(
    spark: SparkSession, data_dir: str, model: ModelChoice = SERVING_RANK, n: int = 5
) -> DataFrame:
    """Explain each requesting user's recommendations with a 'because you played' artist."""
    data = ListeningData(spark, data_dir)
    model = data.model(model).for_users(_get_requesting_users(data))
    history = _get_user_history(data, model.users)
    recs = materialize(recommend(model, n, exclude=history).drop("score"))
    return recommending.explain(recs, history, model)


def artist_audiences(
    spark: SparkSession, data_dir: str, model: ModelChoice = SERVING_RANK, n: int = 5
) -> DataFrame:
    """For each artist in the model, return the top `n` users who have not played that artist."""
    data = ListeningData(spark, data_dir)
    return recommending.find_audiences(
        data.model(model), n, exclude=distinct_pairs(data.plays())
    )


def approx_recommendations(
    spark: SparkSession, data_dir: str, model: ModelChoice = 20, n: int = 20
) -> DataFrame:
    """Return each user's approximate top `n` artists, scanning only a fraction of a large model."""
    model = ListeningData(spark, data_dir).model(model)
    return recommend(
        model, n, index=recommending.build_artist_index(model, ApproximateIndex)
    )


def _get_requesting_users(data: ListeningData) -> DataFrame:
    return data.table("rec_requests").select("user_id").dropna().distinct()


def _get_user_history(data: ListeningData, users: DataFrame) -> DataFrame:
    plays = lookup_join(data.plays(), users.select("user_id"), "user_id", "left_semi")
    return materialize(distinct_pairs(plays))
