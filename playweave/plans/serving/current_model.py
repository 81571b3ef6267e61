"""Jobs that promote a model and serve recommendations from the current version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playweave.operators.recommending import format_recommendations, recommend
from playweave.plans.evaluation.overlap import select_best_stored_model
from playweave.plans.inputs import ListeningData
from playweave.sources.models import ModelStore
from playweave.sources.tables import table_path, write_table
from playweave.workspace import job_dir

_SERVED_SCHEMA = (
    "user_id BIGINT, position INT, artist_id BIGINT, score DOUBLE, artist_name STRING, "
    "line STRING, model_rank INT, model_score DOUBLE, model_version INT"
)

# Manifest keys under which the selection, promotion and tuning jobs record a version's score.
_SCORE_METADATA_KEYS = ("score", "fresh_score", "validation_score")


def serve_chosen_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    choose_again: bool = False,
    n: int = 5,
) -> DataFrame:
    """Promote the best stored model and recommend `n` artists, with names, per requesting user.

    The selected model is saved in `<output_dir>/model`. Unless `choose_again` is set, selection is
    skipped when that store has a current version, so reruns do not revert promotions. Pass another
    job's `model_dir` to serve from that store instead. The result is empty if no model could be
    scored.
    """
    output_dir = job_dir(spark, output_dir, "serve_chosen_model")
    if model_dir is None:
        store = ModelStore(spark, model_dir := f"{output_dir}/model")
        if choose_again or store.current_version() is None:
            promote_best_stored_model(ListeningData(spark, data_dir), store)
        if store.current_version() is None:
            empty_df = spark.createDataFrame([], _SERVED_SCHEMA)
            return _write_recommendations(empty_df, output_dir).drop("model_version")
    return serve_saved_model(spark, data_dir, model_dir, output_dir, n).drop(
        "model_version"
    )


def promote_best_stored_model(data: ListeningData, store: ModelStore) -> None:
    """Save and promote the model in the data directory that scores best on `later_plays`."""
    best = select_best_stored_model(data.spark, data.data_dir).filter("is_best").first()
    if best:
        store.save(data.model(best.model_rank), origin="chosen", score=best.score)


def serve_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str, n: int = 5
) -> DataFrame:
    """Write `recommendations` for the requesting users present in the store's current model.

    Each row includes the `model_version`, the model's rank and its recorded score, if any.
    The version is resolved once, so a concurrent promotion cannot mix results from two models.
    """
    data = ListeningData(spark, data_dir)
    store = ModelStore(spark, model_dir)
    version = store.current_version()
    if version is None:
        raise FileNotFoundError(f"No model is in service in {model_dir}")
    model = store.load(version)
    metadata = store.versions.manifest(version)
    score = next(
        (metadata[key] for key in _SCORE_METADATA_KEYS if key in metadata), None
    )
    recs = recommend(model.for_users(data.table("rec_requests")), n)
    formatted = format_recommendations(recs, data.names(), data.aliases()).withColumns(
        {
            "model_rank": lit(model.rank),
            "model_score": lit(score).cast("double"),
            "model_version": lit(version),
        }
    )
    return _write_recommendations(formatted, output_dir)


def _write_recommendations(recs: DataFrame, output_dir: str) -> DataFrame:
    return write_table(recs, table_path(output_dir, "recommendations"))
