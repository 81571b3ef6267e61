"""Export a subset of the dataset as text dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playweave.operators.activity import top_users
from playweave.operators.catalog import apply_aliases, attach_names
from playweave.operators.joins import lookup_join
from playweave.plans.inputs import ListeningData
from playweave.sources.dumps import ALIAS_LAYOUT, ARTIST_LAYOUT, PLAY_LAYOUT, write_dump
from playweave.workspace import job_dir, materialize


def reduce_to_top_listeners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_users: int = 50
) -> DataFrame:
    """Export all plays of the top listeners as dumps, with the aliases and names they reference.

    `output_dir` can then be used as the data directory of any job that reads dumps.
    """
    output_dir = job_dir(spark, output_dir, "reduce_to_top_listeners")
    data = ListeningData(spark, data_dir)
    plays = data.submitted_plays()
    aliases = data.aliases()
    names = data.names()
    top_listeners = top_users(plays, n_users).select("user_id", "position")
    subset = materialize(
        apply_aliases(
            lookup_join(plays, top_listeners, "user_id"), aliases, into="canonical_id"
        )
    )
    submitted_ids = subset.select(col("artist_id").alias("bad_id")).distinct()
    all_ids = subset.selectExpr(
        "explode(array(artist_id, canonical_id)) AS artist_id"
    ).distinct()
    write_dump(subset, output_dir, PLAY_LAYOUT)
    write_dump(
        aliases.join(submitted_ids, "bad_id", "left_semi"), output_dir, ALIAS_LAYOUT
    )
    write_dump(names.join(all_ids, "artist_id", "left_semi"), output_dir, ARTIST_LAYOUT)
    return attach_names(subset, names, "canonical_id").select(
        "position", "user_id", "artist_id", "play_count", "canonical_id", "artist_name"
    )
