"""Entity resolution for the artist catalogue, using known aliases as training labels.

Candidate pairs are generated from similar names, and a logistic regression separates known
aliases from unlabelled pairs. The latter include undiscovered variants, so its output is
corrected as in Elkan and Noto, "Learning Classifiers from Only Positive and Unlabeled Data", 2008.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    desc,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_replace,
    struct,
    substr,
    substring_index,
    try_divide,
    when,
)

from playweave.functions.names import is_valid_name, accent_insensitive_name_key
from playweave.functions.numbers import coalesce_zero
from playweave.operators.activity import listener_counts
from playweave.operators.joins import lookup_join, salted_many_to_many_join
from playweave.operators.ranking import top_n_per_group
from playweave.operators.spelling import EDIT_KINDS, find_single_edit_pairs
from playweave.workspace import materialize

PROPOSAL_SCHEMA = "artist_id BIGINT, proposed_id BIGINT, confidence DOUBLE"

_CONFIDENCE_DECIMALS = 4


def propose_aliases(
    names: DataFrame, aliases: DataFrame, plays: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return `proposed_id` and `confidence`, or nulls, for every named artist without an alias."""
    artists = materialize(_build_artist_features(names, aliases, plays))
    pairs = materialize(_with_evidence(_generate_candidate_pairs(artists)))
    unaliased = artists.filter(col("good_id").isNull()).select("artist_id")
    proposals = _select_best_proposals(pairs).filter(
        col("confidence") >= min_confidence
    )
    return unaliased.join(proposals, "artist_id", "left")


def _build_artist_features(
    names: DataFrame, aliases: DataFrame, plays: DataFrame
) -> DataFrame:
    variants = aliases.filter("bad_id != good_id").groupBy(
        col("good_id").alias("artist_id")
    )
    return (
        names.filter(is_valid_name(col("artist_name")))
        .withColumn("name_key", accent_insensitive_name_key(col("artist_name")))
        .join(listener_counts(plays), "artist_id", "left")
        .join(variants.agg(count("*").alias("n_variants")), "artist_id", "left")
        .join(aliases.withColumnRenamed("bad_id", "artist_id"), "artist_id", "left")
        .fillna(0, ["n_listeners", "n_variants"])
        .withColumn("is_untidy", _has_formatting_issues(col("artist_name")))
    )


def _has_formatting_issues(name: Column) -> Column:
    """Check for extra spaces, a trailing article, combining marks, or all upper or lower case."""
    is_single_case = name.rlike(r"\p{Lu}") != name.rlike(r"\p{Ll}")
    return is_single_case | name.rlike(r"\A | \z|  |(?i:, the)\z|\p{M}")


def _generate_candidate_pairs(artists: DataFrame) -> DataFrame:
    """Pair each artist with the representative (`target`) of its name key and each related key.

    A key's representative is the artist with the most listeners, with ties favouring a
    well-formatted name. Other artists that share the key are never paired with one another.
    """
    keyed = artists.filter(col("name_key").isNotNull())
    order = [desc("n_listeners"), "is_untidy", desc("n_variants"), "artist_id"]
    targets = materialize(
        top_n_per_group(keyed, ["name_key"], order, 1).select(
            "name_key",
            col("artist_id").alias("key_id"),
            struct(*keyed.columns).alias("target"),
        )
    )
    edits = find_single_edit_pairs(targets, EDIT_KINDS)
    relations = materialize(
        edits.selectExpr(
            "stack(2, key_id, other_key_id, edit_kind, other_key_id, key_id, "
            "nullif(edit_kind, 'suffix')) AS (key_id, target_key_id, relation)"
        )
        .dropna()
        .union(targets.selectExpr("key_id", "key_id", "'same'"))
    )
    members = lookup_join(keyed, targets.select("name_key", "key_id"), "name_key")
    pairs = salted_many_to_many_join(members, relations, "key_id")
    pairs = lookup_join(
        pairs, targets.selectExpr("key_id AS target_key_id", "target"), "target_key_id"
    )
    return pairs.filter("artist_id != target.artist_id")


def _with_evidence(pairs: DataFrame) -> DataFrame:
    """Compute each pair's `label` and `evidence` features, using leave-one-out counts."""
    is_alias = col("good_id").eqNullSafe(col("target.artist_id"))
    pairs = materialize(
        pairs.withColumns(
            {"pattern": _name_difference_pattern(), "label": is_alias.cast("int")}
        )
    )
    label = col("label")
    pattern_counts = pairs.groupBy("pattern").agg(
        F.sum(label).alias("n_aliases"), F.sum(1 - label).alias("n_others")
    )
    alias_odds = (col("n_aliases") - label + 0.5) / (
        col("n_others") - (1 - label) + 1.5
    )
    features = [
        log(alias_odds),
        log1p("n_listeners"),
        log1p("target.n_listeners"),
        col("target.n_listeners") > col("n_listeners"),
        col("n_variants") > 0,
        col("target.n_variants") - label > 0,
        coalesce_zero((col("target.good_id") != col("target.artist_id")).cast("int")),
        col("is_untidy"),
        col("target.is_untidy"),
        1 / length("target.name_key"),
    ]
    return lookup_join(pairs, pattern_counts, "pattern").select(
        "artist_id",
        col("target.artist_id").alias("proposed_id"),
        "label",
        array(*(feature.cast("double") for feature in features)).alias("evidence"),
    )


def _name_difference_pattern() -> Column:
    """Classify how two names differ. Suffixes are keyed by first word so its effect is learnt."""
    name = col("artist_name")
    target_name = col("target.artist_name")
    suffix = substr("name_key", length("target.name_key") + 2)
    suffix_pattern = concat(lit("+"), substring_index(suffix, " ", 1))
    return (
        when(col("relation") == "suffix", suffix_pattern)
        .when(name == target_name, "identical")
        .when(_extract_digits(name) != _extract_digits(target_name), "renumbered")
        .otherwise(col("relation"))
    )


def _extract_digits(name: Column) -> Column:
    return regexp_replace(name, "[^0-9]+", "")


def _select_best_proposals(pairs: DataFrame) -> DataFrame:
    if pairs.select("label").distinct().count() < 2:
        return pairs.sparkSession.createDataFrame([], PROPOSAL_SCHEMA)
    examples = pairs.withColumn("features", array_to_vector("evidence"))
    classifier = LogisticRegression(regParam=0.01, maxIter=25).fit(examples)
    probability = col("chance")
    scored = classifier.transform(examples).withColumn(
        "chance", vector_to_array("probability")[1]
    )
    (label_frequency,) = scored.filter("label = 1").agg(avg(probability)).first()
    odds = try_divide(
        probability * (1 - label_frequency), (1 - probability) * label_frequency
    )
    confidence = F.round(least(odds, lit(1.0)), _CONFIDENCE_DECIMALS).alias(
        "confidence"
    )
    best = top_n_per_group(scored, ["artist_id"], [desc("chance"), "proposed_id"], 1)
    return best.select("artist_id", "proposed_id", confidence)
