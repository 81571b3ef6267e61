"""A factor model: one vector per user and per artist, scored by their dot product."""

from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, min_by, struct

from playweave.operators.activity import listener_counts, union_sides
from playweave.operators.catalog import apply_aliases


@dataclass(frozen=True)
class FactorModel:
    """Factor tables for `users` (`user_id`, `features`) and `artists` (`artist_id`, `features`).

    Each has one row per id. They fully define the model, so fitted, refreshed and imported models
    are all served and evaluated by the same operators. `settings` records how it was built.
    """

    rank: int
    users: DataFrame
    artists: DataFrame
    settings: dict[str, Any] = field(default_factory=dict)

    def for_users(self, df: DataFrame) -> "FactorModel":
        """Return a copy restricted to the users in `df`."""
        ids = df.select("user_id").distinct()
        return replace(self, users=self.users.join(ids, "user_id", "left_semi"))

    def for_artists(self, df: DataFrame) -> "FactorModel":
        """Return a copy restricted to the artists in `df`."""
        ids = df.select("artist_id").distinct()
        return replace(self, artists=self.artists.join(ids, "artist_id", "left_semi"))

    def with_canonical_artists(self, aliases: DataFrame) -> "FactorModel":
        """Return a copy with one vector per canonical artist.

        Use the artist's own vector, falling back to that of the variant with the lowest id.
        """
        preference = struct(col("artist_id") != col("canonical_id"), "artist_id")
        merged = (
            apply_aliases(self.artists, aliases, into="canonical_id")
            .groupBy("canonical_id")
            .agg(min_by("features", preference))
        )
        return replace(self, artists=merged.toDF("artist_id", "features"))

    def vectors(self) -> DataFrame:
        """Return the union of both factor tables as `side`, `id` and `features`."""
        return union_sides(self.users, self.artists)


def popularity_model(plays: DataFrame, users: DataFrame) -> FactorModel:
    """Build a rank-1 model that scores each artist by its listener count for all `users`."""
    artist_factors = listener_counts(plays).select(
        "artist_id", array(col("n_listeners").cast("double")).alias("features")
    )
    user_factors = (
        users.select("user_id").distinct().withColumn("features", array(lit(1.0)))
    )
    return FactorModel(1, user_factors, artist_factors)
