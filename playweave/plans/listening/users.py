"""Per-user play statistics and listening histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from playweave.operators import activity
from playweave.operators.catalog import attach_names
from playweave.operators.ranking import top_n_per_group
from playweave.operators.reports import user_report
from playweave.plans.inputs import ListeningData
from playweave.sources.tables import write_report
from playweave.workspace import job_dir, materialize


def top_listeners_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 3
) -> DataFrame:
    """Report the top `n` users by total plays, and write the report to `top_listeners.txt`."""
    plays = ListeningData(spark, data_dir).submitted_plays()
    report = materialize(user_report(activity.top_users(plays, n)))
    output_dir = job_dir(spark, output_dir, "top_listeners_report")
    write_report(report, f"{output_dir}/top_listeners.txt", "position")
    return report


def user_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total plays, row count and mean play count; aliases are not needed."""
    return activity.user_totals(ListeningData(spark, data_dir).submitted_plays())


def user_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total plays, row count, distinct canonical artists and mean play count per user."""
    return activity.user_totals(
        ListeningData(spark, data_dir).plays(), count_artists=True
    )


def user_artist_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's full history into an array of canonical artist ids, sorted ascending."""
    return activity.user_histories(ListeningData(spark, data_dir).plays())


def user_history_pages(
    spark: SparkSession, data_dir: str, page_size: int = 500
) -> DataFrame:
    """Paginate each user's full history to keep row sizes bounded."""
    return activity.paginate_user_histories(
        ListeningData(spark, data_dir).plays(), page_size
    )


def user_favorite_artists(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each user's top `n` artists by play count, with their share of the user's plays."""
    data = ListeningData(spark, data_dir)
    pair_totals = activity.sum_plays_by_pair(data.plays()).filter("play_count > 0")
    user_totals = pair_totals.groupBy("user_id").agg(
        F.sum("play_count").alias("all_plays")
    )
    favorites = top_n_per_group(
        pair_totals, ["user_id"], [desc("play_count"), "artist_id"], n
    )
    return attach_names(
        favorites.join(user_totals, "user_id"), data.names()
    ).selectExpr(
        "user_id",
        "position",
        "artist_id",
        "artist_name",
        "play_count AS total_plays",
        "play_count / all_plays AS play_share",
    )
