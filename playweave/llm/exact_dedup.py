"""Exact deduplication, aggregated in three stages so no task processes an entire large group.

1. Each input partition pre-aggregates its duplicates into one row per text.
2. Those rows are merged by digest and salt. Hot keys (texts with many duplicates) are salted by
   partition id, which spreads them across the shuffle partitions. Other texts are not salted.
3. The partial aggregates of each salted text are merged. Unsalted texts skip this shuffle.

Every stage groups by both the digest and the full text, so hash collisions never merge distinct
texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    monotonically_increasing_id,
    sha2,
    size,
    spark_partition_id,
    struct,
    when,
)

from playweave.llm.corpus import lower_ascii, select_representative_rows, text_or_empty
from playweave.session import get_shuffle_partitions
from playweave.workspace import materialize, release

# A digest is a hot key if it occurs at least this many times in a sample. This only affects
# partitioning, never which rows count as duplicates.
_HOT_KEY_SAMPLE_HITS = 4
_MAX_HOT_DIGESTS = 1 << 16


def _sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    documents: DataFrame,
    hash_fn: Callable[[Column], Column] = _sha256,
    hot_threshold: int = 128,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's `digest` for every row.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The
    largest id in each group is kept, and a null id only if the group has no other. Repeated input
    rows are each counted and returned, with the same result. Texts that occur roughly
    `hot_threshold` times or more are salted.
    """
    hot_digests = materialize(_find_hot_digests(documents, hash_fn, hot_threshold))
    salt = when(
        col("is_hot"),
        spark_partition_id() % get_shuffle_partitions(documents.sparkSession),
    )
    # The map side of this aggregation is stage 1, and the reduce side is stage 2.
    partials = materialize(
        _compute_digests(documents, hash_fn)
        .join(broadcast(hot_digests), "digest", "left")
        .withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(collect_list(struct("doc_id")).alias("members"))
        .select(
            monotonically_increasing_id().alias("winner"),
            "digest",
            when(col("salt").isNotNull(), col("content")).alias("content"),
            "members",
            array_max("members.doc_id").alias("keep_id"),
            size("members").cast("long").alias("group_size"),
        )
    )
    release(hot_digests)

    salted = partials.dropna(subset="content")
    text_window = Window.partitionBy("digest", "content")
    group_stats = salted.select(
        "winner",
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
    )
    # Join the group results back so that the member lists stay split by salt.
    merged = salted.select("winner", "digest", "members").join(group_stats, "winner")
    groups = partials.filter("content IS NULL").select(merged.columns).union(merged)
    return groups.select("*", inline("members")).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each group from `find_exact_duplicates`.

    If several rows share a group's largest id, keep the one whose text sorts first.
    """
    keys_to_keep = (
        find_exact_duplicates(documents).filter("kept").select("doc_id", "digest")
    )
    return select_representative_rows(
        documents, keys_to_keep, _sha256(lower_ascii(text_or_empty()))
    )


def _compute_digests(
    documents: DataFrame, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    normalized = documents.select(
        "doc_id", lower_ascii(text_or_empty()).alias("content")
    )
    return normalized.withColumn("digest", hash_fn(col("content")))


def _find_hot_digests(
    documents: DataFrame, hash_fn: Callable[[Column], Column], hot_threshold: int
) -> DataFrame:
    sample = documents.sample(min(1.0, _HOT_KEY_SAMPLE_HITS / hot_threshold), seed=0)
    counts = _compute_digests(sample, hash_fn).groupBy("digest").count()
    hot_digests = counts.filter(col("count") >= _HOT_KEY_SAMPLE_HITS).orderBy(
        desc("count")
    )
    return hot_digests.limit(_MAX_HOT_DIGESTS).selectExpr("digest", "TRUE AS is_hot")
