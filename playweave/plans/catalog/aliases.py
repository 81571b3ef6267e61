"""Jobs that resolve and audit known artist aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from playweave.functions.numbers import coalesce_zero
from playweave.operators.catalog import apply_aliases, attach_names, name_keys
from playweave.operators.graphs import connected_components, resolve_pointer_chains
from playweave.operators.joins import lookup_join, with_membership_flag
from playweave.plans.inputs import ListeningData
from playweave.sources.tables import write_table
from playweave.workspace import job_dir, materialize


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct catalogued ids, the only artists that evaluation may predict."""
    return ListeningData(spark, data_dir).catalog()


def resolve_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from every catalogued or aliased id to its canonical id and display name."""
    data = ListeningData(spark, data_dir)
    names = data.names()
    listed = names.selectExpr(
        "artist_id", "TRUE AS is_listed", "artist_name AS own_name"
    )
    joined = listed.join(
        data.aliases().withColumnRenamed("bad_id", "artist_id"), "artist_id", "full"
    )
    resolved = joined.selectExpr(
        "artist_id",
        "is_listed IS NOT NULL AS is_listed",
        "own_name",
        "coalesce(good_id, artist_id) AS canonical_id",
    )
    return attach_names(resolved, names, "canonical_id")


def audit_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts, chains, uncatalogued targets and affected play rows for each alias."""
    data = ListeningData(spark, data_dir)
    alias_counts = (
        data.table("artist_aliases")
        .dropna()
        .groupBy("bad_id")
        .agg(
            count("*").alias("n_entries"), count_distinct("good_id").alias("n_targets")
        )
    )
    play_row_counts = (
        data.submitted_plays().groupBy(col("artist_id").alias("bad_id")).count()
    )
    audited = (
        data.aliases()
        .join(alias_counts, "bad_id")
        .join(play_row_counts, "bad_id", "left")
    )
    audited = apply_aliases(audited, data.aliases(), "good_id", into="next_id")
    kind = (
        when(col("good_id") == col("bad_id"), "self")
        .when(col("next_id") != col("good_id"), "chained")
        .otherwise("direct")
    )
    return with_membership_flag(
        audited, data.catalog(), "good_id", "target_listed"
    ).select(
        "bad_id",
        "good_id",
        "n_entries",
        "n_targets",
        kind.alias("kind"),
        "target_listed",
        coalesce_zero("count").alias("n_play_rows"),
    )


def resolve_alias_chains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each alias chain to its final id, flag cycles, and write `flattened_aliases`."""
    resolved = resolve_pointer_chains(
        ListeningData(spark, data_dir).aliases().toDF("node", "target")
    )
    flattened = resolved.selectExpr(
        "node AS bad_id", "end AS final_id", "int(hops)", "is_looped"
    )
    output_dir = job_dir(spark, output_dir, "resolve_alias_chains")
    return write_table(flattened, f"{output_dir}/flattened_aliases.parquet")


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids into connected components linked by aliases or matching name keys."""
    data = ListeningData(spark, data_dir)
    keys = name_keys(data.names())
    # Link artists that share a name key to the group's minimum id rather than pairwise.
    min_ids = keys.groupBy("name_key").agg(F.min("artist_id").alias("other"))
    name_edges = lookup_join(keys, min_ids, "name_key").selectExpr(
        "artist_id AS one", "other"
    )
    edges = materialize(name_edges.filter("one != other").union(data.aliases()))
    components = connected_components(edges).withColumnRenamed("node", "artist_id")
    clusters = materialize(
        data.catalog()
        .join(components, "artist_id", "full")
        .select("artist_id", coalesce("component", "artist_id").alias("cluster_id"))
    )
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(clusters, sizes, "cluster_id")
