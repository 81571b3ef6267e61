"""Find users with similar artist sets using MinHash LSH and exact verification."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from playweave.functions.numbers import hash_salt
from playweave.functions.vectors import from_matrix
from playweave.operators.joins import (
    PAIR_KEYS,
    join_pairs,
    lookup_join,
    salted_many_to_many_join,
)
from playweave.operators.neighborhoods import jaccard
from playweave.workspace import materialize

_BITMAP_WORDS = 4
# Around this set size, the coarse bitmap stops separating unrelated sets, so a finer one is added.
_LARGE_SET_THRESHOLD = 80
_FINE_BITMAP_WORDS = 16


def find_similar_users(
    play_pairs: DataFrame,
    min_similarity: float,
    min_artists: int,
    band_length: int = 3,
    false_negative_rate: float = 0.005,
) -> DataFrame:
    """Return pairs `user_id` < `other_id` with a Jaccard `similarity` of at least `min_similarity`.

    `play_pairs` is a materialized table of distinct user-artist pairs. Users with identical sets
    are deduplicated before the search and always matched. Other users become candidates when a
    MinHash band matches. A pair at the threshold is missed with probability `false_negative_rate`,
    and more similar pairs less often. A larger `band_length` requires more bands, but keeps buckets
    small when there are many users.
    """
    members = materialize(_group_identical_sets(play_pairs, min_artists))
    representatives = members.filter("user_id = leader").drop("leader")
    buckets = materialize(
        _assign_lsh_buckets(
            play_pairs,
            representatives,
            min_similarity,
            band_length,
            false_negative_rate,
        )
    )
    candidates = materialize(
        _generate_candidate_pairs(buckets, representatives, min_similarity)
    )
    verified = (
        _count_shared_artists(candidates, play_pairs)
        .withColumn("similarity", jaccard(col("n_shared"), "size", "other_size"))
        .filter(col("similarity") >= min_similarity)
        .select("leader", "other", "n_shared", "similarity")
    )
    duplicate_sets = (
        members.filter("user_id != leader").selectExpr("leader", "size").distinct()
    )
    matches = verified.union(
        duplicate_sets.selectExpr("leader", "leader", "size", "1.0D")
    )
    return _expand_to_user_pairs(matches, members.select("leader", "user_id"))


def _expand_to_user_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matches between group representatives, including self-matches, into user pairs."""
    for join_key, member_col in (("leader", "one_id"), ("other", "two_id")):
        matches = salted_many_to_many_join(
            materialize(matches), members.toDF(join_key, member_col), join_key
        )
    return matches.filter("leader != other OR one_id < two_id").select(
        least("one_id", "two_id").alias("user_id"),
        greatest("one_id", "two_id").alias("other_id"),
        "n_shared",
        "similarity",
    )


def _group_identical_sets(play_pairs: DataFrame, min_artists: int) -> DataFrame:
    """Return each user's artist set `size` and group representative (`leader`).

    The representative is the lowest user ID with the same 128-bit set digest. Each artist toggles
    one bit in the set's `bitmap` and, for large sets, one in `fine_map`.
    """
    digest = [
        bit_xor(xxhash64(lit(half), "artist_id")).alias(half)
        for half in ("high", "low")
    ]
    fine_words = [
        expr(f"bit_xor(if(bit DIV 64 = {word}, shiftleft(1L, int(bit % 64)), 0))")
        for word in range(_FINE_BITMAP_WORDS)
    ]
    coarse_words = (
        expr(
            " ^ ".join(
                f"fine_map[{i}]" for i in range(word, _FINE_BITMAP_WORDS, _BITMAP_WORDS)
            )
        )
        for word in range(_BITMAP_WORDS)
    )
    artist_sets = materialize(
        play_pairs.withColumn("bit", hash_salt(64 * _FINE_BITMAP_WORDS, "artist_id"))
        .groupBy("user_id")
        .agg(count("*").alias("size"), array(*fine_words).alias("fine_map"), *digest)
        .filter(col("size") >= min_artists)
        .withColumn("bitmap", array(*coarse_words))
        .withColumn(
            "fine_map", when(col("size") >= _LARGE_SET_THRESHOLD, col("fine_map"))
        )
    )
    representatives = artist_sets.groupBy("size", "high", "low").agg(
        F.min("user_id").alias("leader")
    )
    return lookup_join(artist_sets, representatives, ["size", "high", "low"]).drop(
        "high", "low"
    )


def _assign_lsh_buckets(
    play_pairs: DataFrame,
    users: DataFrame,
    min_similarity: float,
    band_length: int,
    false_negative_rate: float,
) -> DataFrame:
    """Assign each user one LSH `bucket` per band."""
    collision_prob = min(min_similarity**band_length, 1 - false_negative_rate)
    n_bands = math.ceil(math.log(false_negative_rate) / math.log(1 - collision_prob))
    band_values = F.slice("signature", col("band") * band_length + 1, band_length)
    return (
        _compute_minhash_signatures(
            lookup_join(play_pairs, users, "user_id", "left_semi"),
            n_bands * band_length,
        )
        .withColumn("band", explode(sequence(lit(0), lit(n_bands - 1))))
        .select("user_id", xxhash64("band", band_values).alias("bucket"))
    )


def _generate_candidate_pairs(
    buckets: DataFrame, users: DataFrame, min_similarity: float
) -> DataFrame:
    """Return user pairs, smaller set first, that share a bucket and could reach `min_similarity`.

    Pairs are pruned using two lower bounds on the size of their symmetric difference: the
    difference in set sizes and the Hamming distance between their bitmaps.
    """
    shared_buckets = (
        buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    bucket_users = materialize(
        lookup_join(
            lookup_join(buckets, shared_buckets, "bucket", "left_semi"),
            users,
            "user_id",
        )
    )
    coarse_hamming_sql = "+".join(
        f"bit_count(bitmap[{i}] ^ other_map[{i}])" for i in range(_BITMAP_WORDS)
    )
    # Evaluated after the join, whose generated code would otherwise be too large for the JVM to
    # compile.
    fine_counts_sql = "zip_with(fine_map, other_fine_map, (x, y) -> bit_count(x ^ y))"

    def can_reach_threshold(hamming_sql: str) -> Column:
        # If either bitmap is null, `least` falls back to the smaller set size as the bound.
        max_overlap = expr(f"least(size, (size + other_size - ({hamming_sql})) DIV 2)")
        return jaccard(max_overlap, "size", "other_size") >= min_similarity

    passes_fine_filter = can_reach_threshold(
        f"aggregate({fine_counts_sql}, 0, (total, n) -> total + n)"
    )
    pair = struct(col("user_id").alias("leader"), "size", "other", "other_size")
    right_cols = [
        "user_id AS other",
        "size AS other_size",
        "bitmap AS other_map",
        "fine_map AS other_fine_map",
    ]
    return (
        salted_many_to_many_join(
            bucket_users, bucket_users.selectExpr("bucket", *right_cols), "bucket"
        )
        .filter("size < other_size OR (size = other_size AND user_id < other)")
        .filter(can_reach_threshold(coarse_hamming_sql))
        .select(inline(when(passes_fine_filter, array(pair))))
        .distinct()
    )


def _compute_minhash_signatures(play_pairs: DataFrame, n_hashes: int) -> DataFrame:
    """Compute each user's MinHash `signature`, merging partial results across tasks and batches."""
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=n_hashes, dtype=np.uint32) | 1
    )

    def compute_partial_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(batch["user_id"].to_numpy(), return_index=True)
            hashes = batch["hash"].to_numpy().astype(np.uint32)
            min_hashes = [
                np.minimum.reduceat(hashes * factor, starts) for factor in multipliers
            ]
            signatures = from_matrix(np.column_stack(min_hashes).astype(np.int64))
            yield batch.drop_columns("hash").take(starts).append_column(
                "signature", signatures
            )

    def merge_signatures(left: Column, right: Column) -> Column:
        return zip_with(left, right, lambda x, y: least(x, y))

    merged = aggregate(
        F.slice("parts", 2, size("parts")), get("parts", 0), merge_signatures
    )
    return (
        play_pairs.repartitionByRange(*PAIR_KEYS)
        .sortWithinPartitions("user_id")
        .select("user_id", xxhash64("artist_id").alias("hash"))
        .mapInArrow(
            compute_partial_signatures, "user_id BIGINT, signature ARRAY<BIGINT>"
        )
        .groupBy("user_id")
        .agg(collect_list("signature").alias("parts"))
        .select("user_id", merged.alias("signature"))
    )


def _count_shared_artists(candidates: DataFrame, play_pairs: DataFrame) -> DataFrame:
    """Count each pair's shared artists by probing the larger set with the smaller one."""
    left_artists = play_pairs.withColumnRenamed("user_id", "leader")
    candidate_artists = lookup_join(
        left_artists, candidates.select("leader").distinct(), "leader", "left_semi"
    )
    probes = salted_many_to_many_join(candidates, candidate_artists, "leader")
    shared_artists = join_pairs(
        probes.withColumn("user_id", col("other")), play_pairs, "left_semi"
    )
    return shared_artists.groupBy(candidates.columns).agg(count("*").alias("n_shared"))
