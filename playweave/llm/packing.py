"""Packing tokenized documents into few training sequences, cutting only those that cannot fit.

Pieces that fill a sequence need no packing. The others are dealt at random into pools of bounded
size, which all have the corpus's mix of lengths. Several islands, each its own group, evolve
packings of one pool, and after each epoch a shuffle hands every island's best to the next.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from playweave.llm.batches import unique_column_name
from playweave.llm.bin_genetics import Island
from playweave.llm.corpus import select_id_and_text
from playweave.llm.ragged import Ragged, concat_ranges
from playweave.llm.tokenizing import Vocabulary
from playweave.session import get_shuffle_partitions
from playweave.workspace import materialize

_ISLAND_SCHEMA = (
    "pool BIGINT, island INT, lengths ARRAY<INT>, packings ARRAY<ARRAY<INT>>, n_bins INT, "
    "is_migrant BOOLEAN"
)


@dataclass(frozen=True)
class EvolutionSettings:
    """How hard to search. `children` counts per island and epoch, and `pool_size` pieces."""

    pool_size: int = 16384
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 40
    seed: int = 0


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenize every row, and cut it into as few pieces of at most `capacity` tokens as possible.

    Only the first piece may be short. Returns `doc_id`, the `piece` from 0, its `start` in the
    document, its `length`, and its `ids` as little-endian 32-bit integers. A null or empty text is
    one piece, the end id. Null and repeated ids pass through.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in vocabulary.encode(batches):
            n_pieces = -(-ids.lengths // capacity)
            owners = np.repeat(np.arange(len(ids)), n_pieces)
            pieces = concat_ranges(0, n_pieces)
            ends = ids.lengths[owners] - capacity * (n_pieces[owners] - 1 - pieces)
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(owners),
                    "piece": pieces.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": Ragged.of_lengths(ids.values, lengths).to_binary(),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return select_id_and_text(documents).mapInArrow(cut, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    evolution: EvolutionSettings = EvolutionSettings(),
) -> DataFrame:
    """Add to every row a `sequence_id`, and its `offset` there, from its `length` alone.

    A sequence's pieces lie end to end from 0, longest first, and hold at most `capacity` tokens.
    Repeated rows are each placed. No pool takes more sequences than best fit decreasing would.
    A length that is null or outside 1 to `capacity` raises `ValueError`.
    """
    key = unique_column_name(pieces, "item")
    stored = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key, monotonically_increasing_id()
        )
    )
    items = stored.select(col(key).alias("item"), col("length").cast("int"))
    is_short = col("length") < capacity
    fits = col("length").between(1, capacity)
    n_short, n_unfit = items.agg(
        count_if(is_short), count("*") - count_if(fits)
    ).first()
    if n_unfit:
        raise ValueError(f"{n_unfit} pieces have no length from 1 to {capacity}")

    earlier = (
        Window.partitionBy("pool", "bin")
        .orderBy(desc("length"), "item")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    places = _assign_bins(items.filter(is_short), n_short, capacity, evolution).select(
        col("item").alias(key),
        first("item").over(earlier).alias("sequence_id"),
        (F.sum("length").over(earlier) - col("length")).alias("offset"),
    )
    alone = {"sequence_id": col(key), "offset": lit(0)}
    placed = stored.join(places.hint("merge"), key, "left")
    return placed.withColumns(
        {c: coalesce(c, value) for c, value in alone.items()}
    ).drop(key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Per `sequence_id`, its joined `ids`, with the `doc_ids` and `offsets` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda a, b: concat(a, b)).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_bins(
    items: DataFrame, n_items: int, capacity: int, evolution: EvolutionSettings
) -> DataFrame:
    """Every `item` and `length` with its `pool` and its `bin` in the pool's best packing."""
    n_pools = max(1, -(-n_items // evolution.pool_size))
    pools = materialize(
        items.groupBy(pmod(xxhash64("item"), lit(n_pools)).alias("pool")).agg(
            sort_array(collect_list(struct("length", "item"))).alias("members")
        )
    )
    islands = pools.select(
        "pool",
        explode(sequence(lit(0), lit(evolution.islands - 1))).alias("island"),
        col("members.length").alias("lengths"),
        array().cast("ARRAY<ARRAY<INT>>").alias("packings"),
        lit(False).alias("is_migrant"),
    )
    n_tasks = min(
        2 * n_pools * evolution.islands, get_shuffle_partitions(items.sparkSession)
    )
    for epoch in range(evolution.epochs):
        dealt = islands.repartition(n_tasks, "pool", "island")
        islands = _run_epoch(dealt, epoch, capacity, evolution)

    best = min_by(col("packings")[0], struct("n_bins", "island")).alias("bin")
    winners = islands.filter("is_migrant").groupBy("pool").agg(best)
    zipped = inline(arrays_zip("members", "bin"))
    return (
        pools.join(winners.hint("merge"), "pool")
        .select("pool", zipped)
        .select("*", "members.*")
    )


def _run_epoch(
    islands: DataFrame, epoch: int, capacity: int, evolution: EvolutionSettings
) -> DataFrame:
    """Evolve each island. Its population stays, and a copy of its best moves round the ring."""

    def evolve(arrivals: pa.Table) -> pa.Table:
        pool = arrivals["pool"][0].as_py()
        number = arrivals["island"][0].as_py()
        lengths = arrivals["lengths"][0].values.to_numpy()
        # A task that is run again must breed the same packings, whichever row it is given first.
        random = np.random.default_rng([evolution.seed, pool, number, epoch])
        packings = arrivals.sort_by("is_migrant")["packings"].combine_chunks().flatten()
        population = Island(lengths, capacity, random).evolve(
            list(Ragged.of_lists(packings)), evolution.population, evolution.children
        )
        return pa.table(
            {
                "pool": [pool, pool],
                "island": np.int32([number, (number + 1) % evolution.islands]),
                "lengths": [lengths, lengths],
                "packings": [population, population[:1]],
                "n_bins": np.full(2, population[0].max() + 1, np.int32),
                "is_migrant": [False, True],
            }
        )

    return islands.groupBy("pool", "island").applyInArrow(evolve, _ISLAND_SCHEMA)
