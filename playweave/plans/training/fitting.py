"""Jobs that fit models on the training split and generate recommendations from them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from playweave.operators.activity import count_rows_per_id, with_dense_ids
from playweave.operators.least_squares import AlsSettings
from playweave.operators.recommending import format_recommendations, recommend
from playweave.operators.splits import TRAIN, assign_splits, select_split
from playweave.operators.training import train_implicit
from playweave.plans.inputs import SERVING_RANK, ListeningData
from playweave.sources.models import ModelStore
from playweave.sources.tables import write_table
from playweave.workspace import job_dir


def dense_id_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `id_index` with dense, zero-based user and artist IDs for tools needing 32-bit IDs."""
    index = with_dense_ids(count_rows_per_id(ListeningData(spark, data_dir).plays()))
    path = f"{job_dir(spark, output_dir, 'dense_id_index')}/id_index.parquet"
    return write_table(index.select("side", "id", "dense_id", "n_rows"), path)


def train_implicit_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: float
) -> DataFrame:
    """Fit implicit ALS on the training split, save it in `model` and return its factor vectors.

    Any `AlsSettings` field may be passed as a keyword argument.
    """
    train = _training_rows(ListeningData(spark, data_dir))
    store = ModelStore(
        spark, f"{job_dir(spark, output_dir, 'train_implicit_model')}/model"
    )
    saved_model = store.load(store.save(train_implicit(train, AlsSettings(**settings))))
    return count_rows_per_id(train).join(saved_model.vectors(), ["side", "id"])


def recommend_named_artists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    users: DataFrame | Iterable[int] | None = None,
    n: int = 5,
    rank: int = SERVING_RANK,
) -> DataFrame:
    """Fit on the training split and write `n` `recommendations` per user, with artist names.

    `users` is a DataFrame with a `user_id` column or an iterable of IDs, and defaults to all
    requesting users. Users with no training rows get no recommendations.
    """
    data = ListeningData(spark, data_dir)
    if users is None:
        users = data.table("rec_requests")
    elif not isinstance(users, DataFrame):
        users = spark.createDataFrame(
            [(user_id,) for user_id in users], "user_id BIGINT"
        )
    model = train_implicit(_training_rows(data), AlsSettings(rank))
    recs = format_recommendations(
        recommend(model.for_users(users), n), data.names(), data.aliases()
    )
    output_dir = job_dir(spark, output_dir, "recommend_named_artists")
    return write_table(recs, f"{output_dir}/recommendations.parquet")


def _training_rows(data: ListeningData) -> DataFrame:
    return select_split(assign_splits(data.plays()), TRAIN)
