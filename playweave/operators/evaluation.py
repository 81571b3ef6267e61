"""Evaluate a model by its top-X overlap, also known as R-precision, with held-out plays.

A user's X is their number of held-out rows. Their candidates are the model's catalogued artists
that are not in their history. Their overlap is the number of their distinct held-out artists among
the top X candidates, divided by X. A model's score is the mean overlap of the users with a vector.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
    try_divide,
)

from playweave.functions.numbers import coalesce_zero
from playweave.operators.activity import distinct_pairs
from playweave.operators.catalog import catalog_ids
from playweave.operators.factor_model import FactorModel
from playweave.operators.joins import (
    PAIR_KEYS,
    join_pairs,
    lookup_join,
    with_membership_flag,
)
from playweave.operators.recommending import recommend
from playweave.workspace import materialize


@dataclass(frozen=True)
class Holdout:
    """Held-out plays and the preceding history, aggregated for evaluation.

    `users` has each held-out user's `x`. `truth` and `seen` are the distinct pairs of the held-out
    plays and of the history. `new_truth` has the pairs in `truth` that are not in `seen`.
    """

    users: DataFrame
    truth: DataFrame
    seen: DataFrame
    new_truth: DataFrame
    catalog: DataFrame

    @classmethod
    def of(
        cls,
        heldout: DataFrame,
        history: DataFrame,
        catalog: DataFrame,
        reused: bool = False,
    ) -> "Holdout":
        """Build a holdout from play rows. Set `reused` to materialize `users` and `seen` once."""
        pairs = materialize(heldout.groupBy(PAIR_KEYS).count())
        users = pairs.groupBy("user_id").agg(F.sum("count").alias("x"))
        truth = pairs.select(PAIR_KEYS)
        seen = distinct_pairs(history)
        if reused:
            users = materialize(users)
            seen = materialize(seen)
        return cls(
            users,
            truth,
            seen,
            join_pairs(truth, seen, "left_anti"),
            catalog_ids(catalog),
        )


def top_x_per_user(model: FactorModel, holdout: Holdout) -> DataFrame:
    """Return the top X candidates for each held-out user with a vector. X is not capped."""
    users = model.users.join(holdout.users, "user_id")
    catalog_model = FactorModel(model.rank, users, model.artists).for_artists(
        holdout.catalog
    )
    return recommend(catalog_model, col("x"), exclude=holdout.seen)


def prediction_hits(predictions: DataFrame, holdout: Holdout) -> DataFrame:
    """Return the predictions that appear in the held-out plays."""
    return join_pairs(predictions, holdout.truth, "left_semi")


def mark_hits(predictions: DataFrame, holdout: Holdout) -> DataFrame:
    """Add `is_hit`: whether the predicted pair appears in the held-out plays."""
    marked = join_pairs(
        predictions, holdout.truth.withColumn("is_hit", lit(True)), "left"
    )
    return marked.withColumn("is_hit", col("is_hit").isNotNull())


def user_overlap_scores(model: FactorModel, holdout: Holdout) -> DataFrame:
    """Return `x`, `n_hits` and `overlap` for every held-out user.

    `n_hits` and `overlap` are null for users without a vector.
    """
    hits = (
        prediction_hits(top_x_per_user(model, holdout), holdout)
        .groupBy("user_id")
        .count()
    )
    known_user_hits = model.users.join(hits, "user_id", "left").select(
        "user_id", coalesce_zero("count").alias("n_hits")
    )
    scores = holdout.users.join(known_user_hits, "user_id", "left")
    return scores.withColumn("overlap", col("n_hits") / col("x"))


def mean_overlap_score(user_scores: DataFrame) -> DataFrame:
    """Return one row: the mean overlap (`score`) over `n_users`, and the excluded `n_cold_users`.

    Overlaps are summed as decimals, so models with the same overlaps tie exactly.
    """
    total = F.sum(col("overlap").cast("decimal(28, 20)")).cast("double")
    return user_scores.agg(
        try_divide(total, count("overlap")).alias("score"),
        count("overlap").alias("n_users"),
        count_if(isnull("overlap")).alias("n_cold_users"),
    )


def evaluate(model: FactorModel, holdout: Holdout) -> DataFrame:
    """Compute a model's `score`, `n_users` and `n_cold_users` on a held-out set."""
    return mean_overlap_score(user_overlap_scores(model, holdout))


def mark_best_model(scores: DataFrame, tie_breakers: list[str]) -> DataFrame:
    """Add `is_best` to a table of one row per model: true only for the highest `score`."""
    position = row_number().over(
        Window.orderBy(desc_nulls_last("score"), *tie_breakers)
    )
    return scores.withColumn("is_best", (position == 1) & col("score").isNotNull())


def candidate_counts(artist_vectors: DataFrame, holdout: Holdout) -> DataFrame:
    """Count each held-out user's candidates by subtraction, without enumerating them.

    `n_scorable` counts candidates with a vector and `n_reachable` counts the scorable ones in the
    user's held-out plays, so `best_overlap` is an upper bound for any ranking.
    """
    scorable = artist_vectors.select("artist_id")
    catalog = materialize(
        with_membership_flag(holdout.catalog, scorable, "artist_id", "is_scorable")
    )
    catalog_size, n_scorable = catalog.agg(count("*"), count_if("is_scorable")).first()
    seen_counts = (
        lookup_join(holdout.seen, catalog, "artist_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("seen_listed"),
            count_if("is_scorable").alias("seen_scorable"),
        )
    )
    reachable = lookup_join(
        holdout.new_truth, catalog.filter("is_scorable"), "artist_id", "left_semi"
    )
    return (
        holdout.users.join(seen_counts, "user_id", "left")
        .join(reachable.groupBy("user_id").count(), "user_id", "left")
        .select(
            "user_id",
            "x",
            (catalog_size - coalesce_zero("seen_listed")).alias("n_candidates"),
            (n_scorable - coalesce_zero("seen_scorable")).alias("n_scorable"),
            coalesce_zero("count").alias("n_reachable"),
            (coalesce_zero("count") / col("x")).alias("best_overlap"),
        )
    )
