"""Exact top-k search by dot product, without a cross join of queries and items.

Items are sorted by descending norm and split into blocks of bounded size. The first block is
broadcast and searched for all queries, which gives each a score threshold (`floor`) that later
matches must meet. When norms are long-tailed, as in a factor model, most queries finish there. The
rest are routed by an equi-join to only the blocks that could beat their threshold. When norms prune
too little, as with unit vectors, the remaining items are partitioned by direction instead.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pandas_udf,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playweave.functions import vectors
from playweave.functions.memory import release_unused_memory
from playweave.functions.numbers import (
    explode_salts,
    floor_div,
    hash_salt,
    num_salt_buckets,
)
from playweave.operators.cones import row_norms
from playweave.operators.joins import cogroup, lookup_join
from playweave.operators.ranking import top_n_per_group, with_positions
from playweave.operators.sectors import route_by_direction
from playweave.operators.vector_block import MATCH_SCHEMA, TOLERANCE, VectorBlock
from playweave.session import get_shuffle_partitions
from playweave.workspace import materialize, release

# Maximum memory for one block of vectors in a task, which also bounds the broadcast size.
BLOCK_BYTES = 48_000_000
# Sorting and searching need working memory per item, regardless of the vector dimension.
MAX_BLOCK_ITEMS = 1 << 18

# Each task handles one block and queries totalling this load. A query's load is a fixed
# cost plus one for each requested match and each excluded item.
_TASK_LOAD = 2_000_000
_QUERY_LOAD = 32

_LOWEST_IDS = 4096

_SPARK_MATCH_SCHEMA = from_arrow_schema(MATCH_SCHEMA)
_HEAD_MATCH_SCHEMA = from_arrow_schema(
    MATCH_SCHEMA.append(pa.field("is_final", pa.bool_()))
)
_RESULT_COLUMNS = ["query_id", "position", "item_id", "score"]


def max_vectors_per_block(rank: int) -> int:
    """Return the maximum number of vectors of dimension `rank` that fit in one block."""
    return min(BLOCK_BYTES // (8 * (rank + 4)), MAX_BLOCK_ITEMS)


class VectorIndex:
    """Exact search over `items`, a table of unique `item_id` and `features` of dimension `rank`."""

    def __init__(self, items: DataFrame, rank: int, block_size: int | None = None):
        block_size = block_size or max_vectors_per_block(rank)
        self.rank, self.block_size = rank, block_size
        self._head = materialize(items.select("item_id", "features"))
        self._tail = None
        if self._head.count() > block_size:
            blocks = self._cut_by_length(self._head)
            release(self._head)
            self._head = blocks.where("block = 0")
            self._tail = blocks.where("block > 0")
        arrays = vars(
            VectorBlock.of(self._head.select("item_id", "features").toArrow(), rank)
        )
        self._head_arrays = items.sparkSession.sparkContext.broadcast(arrays)

    def search(
        self, queries: DataFrame, top_k: int | Column, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return the top items for `queries`, a table of unique `query_id` and `features`.

        `top_k` is a constant or a column of `queries`, and has no upper limit. `excluded` holds
        distinct (`query_id`, `item_id`) pairs to skip. The result has `query_id`, `position`,
        `item_id` and `score`, ranked by descending score with ties broken by lower `item_id`.
        """
        queries = queries.select(
            "query_id", "features", lit(top_k).cast("bigint").alias("wanted")
        ).where("wanted > 0")
        if self._tail is None:
            return self._search_head(queries, excluded).select(_RESULT_COLUMNS)

        queries = materialize(queries)
        (max_tail_norm,) = self._tail.agg(F.max("length")).first()
        head_matches = materialize(self._search_head(queries, excluded, max_tail_norm))
        pending = materialize(self._unsettled(queries, head_matches))
        if pending.isEmpty():
            return head_matches.select(_RESULT_COLUMNS)

        pending_ids = pending.select("query_id")
        if excluded is not None:
            excluded = lookup_join(excluded, pending_ids, "query_id", "left_semi")
        probes, blocks = self._route(pending, excluded)
        candidates = head_matches.where("NOT is_final").drop("is_final")
        candidates = candidates.unionByName(
            self._search_blocks(probes, blocks, excluded)
        )
        final_matches = head_matches.where("is_final").drop("is_final")
        return final_matches.unionByName(merge_matches(candidates, top_k)).select(
            _RESULT_COLUMNS
        )

    def _cut_by_length(self, items: DataFrame) -> DataFrame:
        """Add each item's norm (`length`) and assign its `block` by descending norm.

        All items tie for a zero query vector, so the first block also includes the lowest ids.
        """
        n_lowest = min(_LOWEST_IDS, self.block_size // 4)
        lowest_ids = items.select("item_id").orderBy("item_id").limit(n_lowest)
        is_low_id = col("item_id") <= lowest_ids.agg(F.max("item_id")).first()[0]
        with_norms = items.withColumn("length", vectors.length("features", self.rank))
        ranked = with_positions(
            with_norms, [], [is_low_id.desc(), desc("length"), "item_id"]
        )
        block = floor_div(col("position"), self.block_size)
        return materialize(ranked.withColumn("block", block).drop("position"))

    def _search_head(
        self, queries: DataFrame, excluded: DataFrame | None, max_tail_norm: float = 0.0
    ) -> DataFrame:
        """Search the first block, setting `is_final` where no other item can enter the top-k."""
        # Search costs far more than the input size suggests, so use all shuffle partitions.
        queries = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "query_id"
        )
        if excluded is not None:
            excluded = excluded.join(broadcast(self._head.select("item_id")), "item_id")
        queries = _attach_excluded(queries, excluded, ["query_id"])
        arrays, rank = self._head_arrays, self.rank

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                release_unused_memory()
                norms = row_norms(vectors.to_matrix(batch["features"], rank))
                ids, first_rows = np.unique(
                    batch["query_id"].to_numpy(), return_index=True
                )
                upper_bounds = norms[first_rows] * max_tail_norm * (1 + TOLERANCE)
                for matches in VectorBlock(**arrays.value).search(batch):
                    yield _mark_final(
                        matches, upper_bounds[ids.searchsorted(matches["query_id"])]
                    )

        return queries.withColumn("floor", lit(-math.inf)).mapInArrow(
            search, _HEAD_MATCH_SCHEMA
        )

    def _unsettled(self, queries: DataFrame, head_matches: DataFrame) -> DataFrame:
        """Return the queries that must search more blocks, with their `floor` and `last_block`."""
        block_stats = (
            self._tail.groupBy("block").agg(F.max("length"), F.min("item_id")).toArrow()
        )
        _, max_norms, lowest_ids = (column.to_numpy() for column in block_stats.columns)
        norm_bounds = np.sort(max_norms) * (1 + TOLERANCE)

        @pandas_udf("bigint")
        def count_candidate_blocks(min_norms: pd.Series) -> pd.Series:
            return pd.Series(len(norm_bounds) - np.searchsorted(norm_bounds, min_norms))

        kth_matches = head_matches.where("position = wanted - 1").drop(
            "wanted", "position"
        )
        required_norm = (
            when(col("is_final"), math.inf)
            .when(col("length") > 0, col("floor") / col("length"))
            .when(col("item_id") < int(lowest_ids.min()), math.inf)
            .otherwise(0.0)
        )
        # If the UDF is deterministic, Spark copies the call into the filter, and each task
        # uses two Python workers.
        last_block = count_candidate_blocks.asNondeterministic()(required_norm)
        return (
            queries.join(kth_matches, "query_id", "left")
            .withColumn("floor", coalesce("score", lit(-math.inf)))
            .withColumn("length", vectors.length("features", self.rank))
            .select(*queries.columns, "floor", last_block.alias("last_block"))
            .where("last_block > 0")
        )

    def _route(
        self, pending: DataFrame, excluded: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return one row per query and `block` to probe, and the items with their `block`."""
        n_queries, n_probes = pending.agg(count("*"), F.sum("last_block")).first()
        # Repartitioning by direction costs about one probe per query plus one per item.
        if n_probes > n_queries + self._tail.count():
            sample = self._head_arrays.value["vectors"]
            probes, blocks = route_by_direction(
                pending, self._tail, sample, self.block_size
            )
            if probes.count() < n_probes:
                return probes, blocks
            release(blocks)
        block = explode(sequence(lit(1), "last_block"))
        return pending.withColumn("block", block), self._tail

    def _search_blocks(
        self, probes: DataFrame, blocks: DataFrame, excluded: DataFrame | None
    ) -> DataFrame:
        """Search each block for its routed queries, salting blocks by load to mitigate skew."""
        if excluded is not None:
            excluded = lookup_join(
                excluded, blocks.select("item_id", "block"), "item_id"
            )
        probes = materialize(_attach_excluded(probes, excluded, ["query_id", "block"]))
        load = _QUERY_LOAD + least("wanted", lit(self.block_size)) + size("excluded")
        salt_counts = materialize(
            probes.groupBy("block").agg(
                num_salt_buckets(F.sum(load), _TASK_LOAD).alias("n_shifts")
            )
        )
        n_salts, rank = col("n_shifts"), self.rank
        blocks = blocks.select("item_id", "features", "block")
        probes = lookup_join(probes, salt_counts, "block")
        blocks = lookup_join(blocks, salt_counts, "block")
        cogrouped = cogroup(
            probes.withColumn("shift", hash_salt(n_salts, "query_id")),
            blocks.withColumn("shift", explode_salts(n_salts)).drop("n_shifts"),
            ["block", "shift"],
            get_shuffle_partitions(probes.sparkSession),
        )

        def search(queries: pa.Table, items: pa.Table) -> pa.Table:
            release_unused_memory()
            block = VectorBlock.of(items, rank)
            results = [
                matches
                for batch in queries.to_batches()
                for matches in block.search(batch)
            ]
            return pa.Table.from_batches(results, MATCH_SCHEMA)

        return cogrouped.applyInArrow(search, _SPARK_MATCH_SCHEMA)


def _mark_final(matches: pa.RecordBatch, upper_bounds: np.ndarray) -> pa.RecordBatch:
    """Add `is_final`: whether a query has k matches and the k-th score exceeds its upper bound.

    `upper_bounds` has one value per row. A query's matches must not be split across batches.
    """
    positions, top_k, scores = (
        matches[name].to_numpy() for name in ("position", "wanted", "score")
    )
    is_final_kth = (positions == top_k - 1) & (scores > upper_bounds)
    group_ids = np.cumsum(positions == 0)
    return matches.append_column(
        "is_final", pa.array(np.isin(group_ids, group_ids[is_final_kth]))
    )


def _attach_excluded(
    queries: DataFrame, excluded: DataFrame | None, keys: list[str]
) -> DataFrame:
    """Add an array of each query's `excluded` items in one block, bounded by the block size."""
    empty_array = array().cast("array<bigint>")
    if excluded is None:
        return queries.withColumn("excluded", empty_array)
    exclusion_lists = excluded.groupBy(keys).agg(
        collect_list("item_id").alias("excluded")
    )
    joined = queries.join(exclusion_lists.hint("merge"), keys, "left")
    return joined.withColumn("excluded", coalesce("excluded", empty_array))


def merge_matches(matches: DataFrame, top_k: int | Column) -> DataFrame:
    """Merge the matches from several blocks into one top-k list per query."""
    matches = matches.drop("position")
    order = [desc("score"), "item_id"]
    if isinstance(top_k, int):
        return top_n_per_group(matches, ["query_id"], order, top_k)
    ranked = with_positions(materialize(matches), ["query_id"], order).where(
        "position < wanted"
    )
    return ranked.withColumn("position", col("position").cast("int"))
