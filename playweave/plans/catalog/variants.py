"""Jobs that find alias candidates in the artist catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, min_by, struct

from playweave.functions.numbers import md5_to_long, coalesce_zero
from playweave.operators.activity import listener_counts
from playweave.operators.alias_matching import propose_aliases
from playweave.operators.catalog import mark_known_variants, name_keys
from playweave.operators.joins import lookup_join, salted_many_to_many_join
from playweave.operators.spelling import find_single_edit_pairs
from playweave.plans.inputs import ListeningData
from playweave.sources.tables import write_table
from playweave.workspace import job_dir, materialize


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose aliases for names that differ only in case, spacing or the position of 'The'.

    Each artist is mapped to the artist with the most listeners among those sharing its name key.
    """
    data = ListeningData(spark, data_dir)
    keys = name_keys(data.names())
    sort_key = struct(-coalesce_zero("n_listeners"), "artist_id")
    groups = (
        keys.join(listener_counts(data.submitted_plays()), "artist_id", "left")
        .groupBy("name_key")
        .agg(
            min_by("artist_id", sort_key).alias("proposed_id"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    variants = lookup_join(keys, groups, "name_key").filter("artist_id != proposed_id")
    return mark_known_variants(variants, data.aliases(), "artist_id", "proposed_id")


def misspelled_artist_pairs(
    spark: SparkSession, data_dir: str, min_length: int = 5
) -> DataFrame:
    """Find all pairs of artists whose name keys differ by a single edit.

    Matching runs on distinct keys, and the matched pairs are then joined back to their artists.
    """
    data = ListeningData(spark, data_dir)
    keys = name_keys(data.names()).filter(length("name_key") >= min_length)
    distinct_keys = materialize(
        keys.groupBy("name_key").agg(F.min("artist_id").alias("key_id"))
    )
    key_artists = lookup_join(keys, distinct_keys, "name_key").select(
        "key_id", "artist_id"
    )
    pairs = find_single_edit_pairs(distinct_keys)
    for key, id_col in (("key_id", "one"), ("other_key_id", "other")):
        pairs = salted_many_to_many_join(
            materialize(pairs), key_artists.toDF(key, id_col), key
        )
    ordered_pairs = pairs.selectExpr(
        "least(one, other) AS artist_id",
        "greatest(one, other) AS other_id",
        "edit_kind",
    )
    return mark_known_variants(ordered_pairs, data.aliases(), "artist_id", "other_id")


def learn_alias_matcher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden_sixteenths: int = 4,
) -> DataFrame:
    """Train an alias matcher and write `alias_proposals` for artists without an alias.

    Known aliases are hashed by id into 16 buckets, of which `hidden_sixteenths` are held out so
    that the matcher's recall can be measured on them. Set it to 0 to train on all aliases.
    """
    data = ListeningData(spark, data_dir)
    hash_bucket = md5_to_long(col("bad_id").cast("string"), 1)
    train_aliases = data.aliases().filter(hash_bucket >= hidden_sixteenths)
    proposals = propose_aliases(data.names(), train_aliases, data.submitted_plays())
    output_dir = job_dir(spark, output_dir, "learn_alias_matcher")
    return write_table(proposals, f"{output_dir}/alias_proposals.parquet")
