"""Upsert jobs that merge new data into stored tables.

Each job stores its table in a `VersionedFolder`. The first run initializes the table from the data
directory. Each merge then publishes a full snapshot atomically, so an interrupted job leaves either
the old table or the new one. Each version also includes columns describing what the merge changed.

After merging plays, artists or aliases, any job can use `output_dir` as its data directory. It then
reads the latest merged tables and falls back to the original directory for the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from playweave.functions.numbers import coalesce_zero
from playweave.operators.activity import sum_plays_by_pair
from playweave.operators.catalog import (
    canonicalize_plays,
    get_latest_aliases,
    get_latest_names,
)
from playweave.operators.joins import PAIR_KEYS, join_pairs, lookup_join
from playweave.plans.inputs import DumpPaths, ListeningData
from playweave.sources.dumps import ALIAS_LAYOUT, ARTIST_LAYOUT, PLAY_LAYOUT
from playweave.sources.tables import content_fingerprint, link_table
from playweave.sources.versions import VersionedFolder
from playweave.workspace import job_dir, materialize


def upsert_play_dump(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dump_paths: DumpPaths = None,
) -> DataFrame:
    """Upsert the play dump, replacing stored counts with the dump's cumulative totals."""
    output_dir = job_dir(spark, output_dir, "upsert_play_dump")
    data = ListeningData(spark, data_dir, dump_paths)
    initial_plays = sum_plays_by_pair(data.submitted_plays())
    store = _open_store(spark, f"{output_dir}/play_table", plays=initial_plays)
    link_table(spark, output_dir, "plays", "play_table", "plays", data_dir)
    existing = store.read("plays").select(
        *PAIR_KEYS, col("play_count").alias("old_count")
    )
    updates = sum_plays_by_pair(data.dump(PLAY_LAYOUT, output_dir))
    old, new = col("old_count"), col("play_count")
    merged = join_pairs(existing, updates, "full").select(
        *PAIR_KEYS,
        old,
        coalesce(new, old).alias("play_count"),
        _classify_change(old.isNotNull(), old, new, "updated"),
    )
    return store.read("plays", store.publish({"plays": merged}))


def upsert_artist_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dump_paths: DumpPaths = None,
) -> DataFrame:
    """Upsert the artist dump into the stored catalog, inserting new artists and updating names."""
    output_dir = job_dir(spark, output_dir, "upsert_artist_catalog")
    data = ListeningData(spark, data_dir, dump_paths)
    store = _open_store(
        spark, f"{output_dir}/catalog", artists=_add_line_no(data.names())
    )
    link_table(spark, output_dir, "artists", "catalog", "artists", data_dir)
    existing = store.read("artists").selectExpr(
        "artist_id", "artist_name AS old_name", "1 AS stored"
    )
    updates = get_latest_names(data.dump(ARTIST_LAYOUT, output_dir))
    old, new = col("old_name"), col("artist_name")
    merged = existing.join(updates, "artist_id", "full").select(
        "artist_id",
        old,
        coalesce(new, old).alias("artist_name"),
        _classify_change(col("stored").isNotNull(), old, new, "renamed"),
    )
    return store.read("artists", store.publish({"artists": _add_line_no(merged)})).drop(
        "line_no"
    )


def apply_new_aliases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dump_paths: DumpPaths = None,
) -> DataFrame:
    """Upsert the alias dump, remap the affected plays and return a summary of the remapping.

    The aliases, canonical plays and `moves` summary are published in one version to keep them
    consistent. Rerunning with the same dump writes nothing and returns that version's summary.
    """
    output_dir = job_dir(spark, output_dir, "apply_new_aliases")
    data = ListeningData(spark, data_dir, dump_paths)
    store = _open_store(
        spark,
        f"{output_dir}/aliased_plays",
        aliases=_add_line_no(data.aliases()),
        canonical_plays=canonicalize_plays(data.submitted_plays(), data.aliases()),
    )
    updates = get_latest_aliases(data.dump(ALIAS_LAYOUT, output_dir))
    link_table(
        spark, output_dir, "artist_aliases", "aliased_plays", "aliases", data_dir
    )
    fingerprint = content_fingerprint(updates)
    if store.manifest().get("dump") != fingerprint:
        store.publish(_apply_alias_updates(store, updates), dump=fingerprint)
    return store.read("moves")


def _apply_alias_updates(
    store: VersionedFolder, updates: DataFrame
) -> dict[str, DataFrame]:
    joined = store.read("aliases").join(
        updates.withColumnRenamed("good_id", "new_id"), "bad_id", "full"
    )
    changes = materialize(
        joined.select(
            "bad_id", coalesce("good_id", "bad_id").alias("old_id"), "new_id"
        ).filter("old_id != new_id")
    )
    plays = lookup_join(
        store.read("canonical_plays"),
        changes.selectExpr("bad_id AS raw_artist_id", "new_id"),
        "raw_artist_id",
        "left",
    )
    remapped_plays = plays.withColumn(
        "artist_id", coalesce("new_id", "artist_id")
    ).drop("new_id")
    aliases = joined.select("bad_id", coalesce("new_id", "good_id").alias("good_id"))
    remap_stats = (
        plays.filter(col("new_id").isNotNull())
        .groupBy(col("raw_artist_id").alias("bad_id"))
        .agg(count("*").alias("n_rows"), F.sum("play_count").alias("moved_plays"))
    )
    return {
        "aliases": _add_line_no(aliases),
        "canonical_plays": remapped_plays,
        "moves": changes.join(remap_stats, "bad_id", "left").fillna(
            0, ["n_rows", "moved_plays"]
        ),
    }


def accumulate_play_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Add `later_plays` to the stored counts per user and canonical artist, exactly once.

    A period is identified by its name, or by a content fingerprint if no name is given. If it has
    already been processed, nothing is written and the result of that earlier run is returned.
    """
    output_dir = job_dir(spark, output_dir, "accumulate_play_counts")
    data = ListeningData(spark, data_dir)
    store = _open_store(
        spark, f"{output_dir}/play_counts", counters=sum_plays_by_pair(data.plays())
    )
    period = str(period or content_fingerprint(data.submitted_plays("later_plays")))
    version_by_period = store.manifest().get("periods", {})
    if period not in version_by_period:
        existing = store.read("counters").select(
            *PAIR_KEYS, col("play_count").alias("old_count")
        )
        deltas = sum_plays_by_pair(data.later_plays()).withColumnRenamed(
            "play_count", "added_count"
        )
        total = coalesce_zero("old_count") + coalesce_zero("added_count")
        merged = join_pairs(existing, deltas, "full").withColumn("play_count", total)
        version_by_period[period] = store.count()
        store.publish({"counters": merged}, periods=version_by_period)
    return store.read("counters", version_by_period[period])


def _open_store(
    spark: SparkSession, root: str, **initial_tables: DataFrame
) -> VersionedFolder:
    store = VersionedFolder(spark, root)
    if not store.count():
        store.publish(initial_tables)
    return store


def _add_line_no(df: DataFrame) -> DataFrame:
    """Add `line_no` as a copy of the ID (first) column, which suffices because IDs are unique."""
    return df.withColumn("line_no", col(df.columns[0]))


def _classify_change(
    row_exists: Column, old: Column, new: Column, update_label: str
) -> Column:
    return (
        when(~row_exists, "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise(update_label)
        .alias("change_kind")
    )
