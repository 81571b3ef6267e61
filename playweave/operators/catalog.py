"""Alias resolution and name lookups for the artist catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, max_by

from playweave.functions.names import name_key
from playweave.operators.joins import lookup_join
from playweave.workspace import materialize


def get_latest_aliases(alias_entries: DataFrame) -> DataFrame:
    """Return the latest `good_id` for each `bad_id`, ignoring entries where either is null."""
    complete = alias_entries.dropna(subset=["bad_id", "good_id"])
    return complete.groupBy("bad_id").agg(max_by("good_id", "line_no").alias("good_id"))


def get_latest_names(artist_entries: DataFrame) -> DataFrame:
    """Return the latest `artist_name` for each `artist_id`, even if it is null."""
    latest = max_by("artist_name", "line_no").alias("artist_name")
    return artist_entries.groupBy("artist_id").agg(latest)


def catalog_ids(artist_entries: DataFrame) -> DataFrame:
    """Return the distinct ids in the catalogue. Evaluation considers only these artists."""
    return artist_entries.select("artist_id").distinct()


def apply_aliases(
    df: DataFrame,
    aliases: DataFrame,
    column: str = "artist_id",
    into: str | None = None,
) -> DataFrame:
    """Map the ids in `column` through the deduplicated aliases, in place or to the `into` column.

    Only one hop is applied, so chains are not followed. No row is added, merged or dropped.
    """
    targets = aliases.select(
        col("bad_id").alias(column), col("good_id").alias("_target")
    )
    joined = lookup_join(df, targets, column, "left")
    return joined.withColumn(into or column, coalesce("_target", column)).drop(
        "_target"
    )


def canonicalize_plays(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply aliases to each play's `artist_id`, keeping the original as `raw_artist_id`."""
    raw = plays.withColumnRenamed("artist_id", "raw_artist_id")
    leading_columns = [name for name in raw.columns if name != "play_count"]
    resolved = apply_aliases(raw, aliases, "raw_artist_id", into="artist_id")
    return resolved.select(*leading_columns, "artist_id", "play_count")


def attach_names(
    df: DataFrame, names: DataFrame, column: str = "artist_id"
) -> DataFrame:
    """Add the `artist_name` for the id in `column`, or null if it is not in the catalogue."""
    return lookup_join(df, names.withColumnRenamed("artist_id", column), column, "left")


def attach_canonical_names(
    df: DataFrame, names: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the name of each `artist_id`'s alias target, leaving the id unchanged."""
    resolved = apply_aliases(df, aliases, into="_canonical_id")
    return attach_names(resolved, names, "_canonical_id").drop("_canonical_id")


def mark_known_variants(
    df: DataFrame, aliases: DataFrame, left: str, right: str
) -> DataFrame:
    """Add `is_known`: whether both ids resolve to the same artist after one alias hop."""
    resolved = apply_aliases(df, aliases, left, into="_left")
    resolved = apply_aliases(resolved, aliases, right, into="_right")
    return resolved.withColumn("is_known", col("_left") == col("_right")).drop(
        "_left", "_right"
    )


def name_keys(names: DataFrame) -> DataFrame:
    """Return `artist_id` and `name_key` for every artist with a non-null matching key."""
    keyed = materialize(
        names.select("artist_id", name_key(col("artist_name")).alias("name_key"))
    )
    return keyed.filter(col("name_key").isNotNull())
