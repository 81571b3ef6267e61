"""K-core extraction and community detection on the bipartite user-artist graph."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from playweave.functions.numbers import coalesce_zero
from playweave.operators.activity import (
    SIDES,
    select_side,
    count_rows_per_id,
    union_sides,
)
from playweave.operators.joins import lookup_join
from playweave.operators.pair_blocks import PairBlocks
from playweave.workspace import materialize, release, rematerialize

LINKS_PER_BLOCK = 1_000_000


def find_k_core(edges: DataFrame, min_artists: int, min_listeners: int) -> DataFrame:
    """Return the largest subset of `edges` in which every user and artist has its minimum degree.

    Nodes below the minimum are removed iteratively until none remain. Each iteration materializes
    only the remaining nodes' degrees; edges are rematerialized only after half have been removed.
    """
    min_degree = when(col("side") == "user", min_artists).otherwise(min_listeners)
    has_min_degree = col("n_rows") >= min_degree
    n_stored_edges, remaining = edges.count(), edges
    degrees = materialized_edges = None
    while True:
        prev_degrees = degrees
        degrees = materialize(count_rows_per_id(remaining))
        degree_sum, n_pruned = degrees.agg(
            coalesce_zero(F.sum("n_rows")), count_if(~has_min_degree)
        ).first()
        if not n_pruned:
            return remaining
        release(prev_degrees)
        remaining = edges
        for side, key in SIDES.items():
            retained_ids = select_side(degrees.where(has_min_degree), side).select(key)
            remaining = lookup_join(remaining, retained_ids, key, "left_semi")
        if degree_sum < n_stored_edges:
            edges = remaining = materialized_edges = rematerialize(
                materialized_edges, remaining
            )
            n_stored_edges = degree_sum // 2


def find_communities(
    edges: DataFrame, min_gain: float = 0.01, block_size: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return `community` and `n_links` for each `side` and `id`, optimizing bipartite modularity.

    Users and artists are alternately assigned to their best community given the other side (Barber,
    "Modularity and community detection in bipartite networks", 2007). No step can lower the
    modularity or leave it negative. Every artist starts in its own community, and iteration stops
    when updating both sides gives a relative modularity gain of at most `min_gain`.
    """
    n_edges = max(edges.count(), 1)
    degrees = materialize(
        count_rows_per_id(edges).withColumnRenamed("n_rows", "n_links")
    )
    artists = select_side(degrees, "artist").withColumn("community", col("artist_id"))
    user_blocks, artist_blocks = (
        _BlockedLinks(edges, degrees, side, block_size) for side in SIDES
    )
    users, modularity = None, 0.0
    while True:
        users = rematerialize(users, user_blocks.choose(artists, n_edges))
        artists = rematerialize(artists, artist_blocks.choose(users, n_edges))
        prev_modularity, (modularity,) = (
            modularity,
            artists.agg(coalesce_zero(F.sum("gain"))).first(),
        )
        if modularity - prev_modularity <= min_gain * abs(prev_modularity):
            release(degrees, *user_blocks.scratch, *artist_blocks.scratch)
            return union_sides(users.drop("gain"), artists)


class _BlockedLinks:
    """Edges partitioned by one side into size-bounded blocks, for counting edges per community."""

    def __init__(
        self, edges: DataFrame, degrees: DataFrame, side: str, block_size: int
    ):
        self._key = SIDES[side]
        self._degrees = select_side(degrees, side)
        (self._partner_key,) = set(SIDES.values()) - {self._key}
        self._blocks = PairBlocks(edges, block_size, by=self._key)
        self._routes = materialize(self._blocks.members(self._partner_key))
        split_ids = self._blocks.split_ids
        self._split_links = None
        if not split_ids.isEmpty():
            self._split_links = materialize(
                lookup_join(edges, split_ids, self._key, "left_semi")
            )
        self.scratch = [self._blocks.rows, split_ids, self._routes, self._split_links]

    def choose(self, neighbors: DataFrame, n_edges: int) -> DataFrame:
        """Select each node's community with the highest `gain`: observed minus expected edges."""
        key, neighbor_key = self._key, self._partner_key
        shares = neighbors.groupBy("community").agg(
            (F.sum("n_links") / n_edges).alias("share")
        )
        labels = lookup_join(
            neighbors.select(neighbor_key, "community"), shares, "community"
        )
        best = self._blocks.apply(
            lambda edges, block_labels: _best_communities_in_block(
                edges, block_labels, key, neighbor_key
            ),
            lookup_join(self._routes, labels, neighbor_key),
            f"{key} BIGINT, n_links BIGINT, community BIGINT, gain DOUBLE",
        )
        if self._split_links is None:
            return best
        unsplit = lookup_join(best, self._blocks.split_ids, key, "left_anti")
        return unsplit.union(
            _best_communities_across_blocks(
                self._split_links, self._degrees, neighbors, shares
            )
        )


def _best_communities_in_block(
    edges: pa.Table, labels: pa.Table, key: str, neighbor_key: str
) -> pa.Table:
    rows, ids = pd.factorize(edges[key].to_numpy().astype(np.int64))
    communities, first_indices, columns = np.unique(
        labels["community"].to_numpy().astype(np.int64),
        return_index=True,
        return_inverse=True,
    )
    positions = pd.Index(labels[neighbor_key].to_numpy()).get_indexer(
        edges[neighbor_key].to_numpy()
    )
    degrees = np.bincount(rows)
    shares = labels["share"].to_numpy()[first_indices]
    flat_indices, counts = np.unique(
        rows * len(communities) + columns[positions], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(communities))
    gains = counts - degrees[rows] * shares[columns]
    offsets = rows.searchsorted(np.arange(len(ids)))
    max_gains = np.maximum.reduceat(gains, offsets)
    best_columns = np.maximum.reduceat(
        np.where(gains == max_gains[rows], columns, 0), offsets
    )
    names = [key, "n_links", "community", "gain"]
    return pa.table([ids, degrees, communities[best_columns], max_gains], names=names)


def _best_communities_across_blocks(
    edges: DataFrame, degrees: DataFrame, neighbors: DataFrame, shares: DataFrame
) -> DataFrame:
    key = degrees.columns[0]
    neighbor_key = neighbors.columns[0]
    edge_counts = (
        lookup_join(edges, neighbors.select(neighbor_key, "community"), neighbor_key)
        .groupBy(key, "community")
        .count()
    )
    edge_counts = lookup_join(
        lookup_join(edge_counts, shares, "community"), degrees, key
    )
    gain = (col("count") - col("n_links") * col("share")).alias("gain")
    best = edge_counts.groupBy(key, "n_links").agg(
        F.max(struct(gain, "community")).alias("best")
    )
    return best.select(key, "n_links", "best.community", "best.gain")
