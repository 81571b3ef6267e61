"""Factor model scoring and top-N recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from playweave.functions import vectors
from playweave.operators.catalog import attach_canonical_names
from playweave.operators.factor_model import FactorModel
from playweave.operators.joins import PAIR_KEYS, lookup_join
from playweave.operators.linear_algebra import directions
from playweave.operators.ranking import with_positions
from playweave.operators.reports import recommendation_report
from playweave.operators.vector_search import VectorIndex

# Scores computed from sums or quotients are rounded to this many decimals before comparison, so
# that floating-point summation order cannot affect tie-breaking.
SCORE_COMPARISON_DECIMALS = 9


def score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add each pair's `score`. Pairs whose user or artist has no vector are dropped."""
    scored = lookup_join(
        pairs, model.users.withColumnRenamed("features", "_user"), "user_id"
    )
    scored = lookup_join(
        scored, model.artists.withColumnRenamed("features", "_artist"), "artist_id"
    )
    return scored.select(
        *pairs.columns, vectors.dot("_user", "_artist", model.rank).alias("score")
    )


def rank_predictions(predictions: DataFrame) -> DataFrame:
    """Add a per-user `position` by descending score, breaking ties by ascending artist ID."""
    ranked = with_positions(predictions, ["user_id"], [desc("score"), "artist_id"])
    return ranked.withColumn("position", col("position").cast("int"))


def build_artist_index(
    model: FactorModel, index_cls: type[VectorIndex] = VectorIndex
) -> VectorIndex:
    """Build a vector search index over the model's artists."""
    return index_cls(
        model.artists.withColumnRenamed("artist_id", "item_id"), model.rank
    )


def recommend(
    model: FactorModel,
    n: int | Column = 5,
    exclude: DataFrame | None = None,
    index: VectorIndex | None = None,
) -> DataFrame:
    """Return the top `n` artists per model user: `user_id`, `position`, `artist_id` and `score`.

    `n` may be a column of `model.users`. `exclude` holds distinct user-artist pairs to filter out.
    Pass the result of `build_artist_index` as `index` to reuse it between calls.
    """
    return _find_top_matches(
        index or build_artist_index(model), model.users, *PAIR_KEYS, n, exclude
    )


def find_audiences(
    model: FactorModel, n: int = 5, exclude: DataFrame | None = None
) -> DataFrame:
    """Return the top `n` users per model artist: `artist_id`, `position`, `user_id` and `score`."""
    index = VectorIndex(model.users.withColumnRenamed("user_id", "item_id"), model.rank)
    return _find_top_matches(index, model.artists, "artist_id", "user_id", n, exclude)


def format_recommendations(
    recs: DataFrame, names: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the canonical `artist_name` and a report `line` to each recommendation."""
    return recommendation_report(attach_canonical_names(recs, names, aliases))


def explain(recs: DataFrame, history: DataFrame, model: FactorModel) -> DataFrame:
    """Add the most cosine-similar artist in the user's history to each recommendation.

    `because_id` and `similarity` are null when either side has no nonzero vector to compare.
    """
    unit_vectors = directions(model.artists, model.rank)
    recommended = lookup_join(recs, unit_vectors, "artist_id").select(
        "user_id", "position", col("features").alias("recommended")
    )
    played = lookup_join(history, unit_vectors, "artist_id")
    sort_key = struct(
        -F.round("similarity", SCORE_COMPARISON_DECIMALS),
        col("artist_id").alias("because_id"),
        "similarity",
    )
    explanations = (
        lookup_join(played, recommended, "user_id")
        .withColumn("similarity", vectors.dot("recommended", "features", model.rank))
        .groupBy("user_id", "position")
        .agg(F.min(sort_key).alias("nearest"))
        .select("user_id", "position", "nearest.because_id", "nearest.similarity")
    )
    return recs.join(explanations, ["user_id", "position"], "left")


def _find_top_matches(
    index: VectorIndex,
    queries: DataFrame,
    query_col: str,
    item_col: str,
    n: int | Column,
    exclude: DataFrame | None,
) -> DataFrame:
    renames = {query_col: "query_id", item_col: "item_id"}
    excluded = (
        None
        if exclude is None
        else exclude.select(query_col, item_col).withColumnsRenamed(renames)
    )
    matches = index.search(queries.withColumnsRenamed(renames), n, excluded)
    return matches.toDF(query_col, "position", item_col, "score")
