"""Partition items into blocks by vector direction so that queries can prune distant blocks.

Each item is assigned to the sector whose axis has the highest dot product with it. All items in a
sector therefore lie on one side of the hyperplane bisecting its axis and any other, so the distance
to that hyperplane is a lower bound for queries on the opposite side. The axes are computed from a
sample, which affects pruning efficiency but never the results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playweave.functions.numbers import floor_div
from playweave.functions.vectors import to_matrix
from playweave.operators.cones import build_cones, row_norms, normalize_rows
from playweave.operators.ranking import with_positions
from playweave.workspace import materialize, rematerialize

_MAX_SAMPLE_SIZE = 1 << 16
_ROWS_PER_BATCH = 512
# Tolerance for cosine rounding error. Also prevents identical axes from pruning each other.
_MARGIN = 1e-5


def route_by_direction(
    queries: DataFrame, items: DataFrame, sample: np.ndarray, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Route each query to the blocks that could reach its minimum score (`floor`).

    Both inputs need `features`, and `items` also needs `item_id` and `length`. Returns the queries
    with one row per candidate `block`, and the items with their assigned `block`.
    """
    axes = _compute_sector_axes(sample)
    blocks = _partition_by_direction(
        items.select("item_id", "features", "length"), axes, block_size
    )
    # Safe to collect: at most one sector carries over into each block, so the row count is bounded
    # by the number of blocks plus the number of axes.
    block_stats = (
        blocks.groupBy("block", "sector")
        .agg(F.max("length"))
        .toArrow()
        .sort_by("block")
    )
    block_ids, sectors, max_norms = (
        column.to_numpy() for column in block_stats.columns
    )
    unique_block_ids, starts = np.unique(block_ids, return_index=True)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axis_distances = (
            np.array([row_norms(axes[sectors] - axis) for axis in axes]) + _MARGIN
        )
        for batch in _slice_batches(batches):
            matrix = to_matrix(batch["features"], axes.shape[1])
            cosines = normalize_rows(matrix) @ axes.T
            cosine_diffs = (
                cosines.max(axis=1, keepdims=True) - _MARGIN - cosines[:, sectors]
            )
            sines = (cosine_diffs / axis_distances[cosines.argmax(axis=1)]).clip(0, 1)
            upper_bounds = (
                (np.sqrt(1 - sines**2) + _MARGIN)
                * max_norms
                * row_norms(matrix)[:, None]
            )
            can_prune = upper_bounds < batch["floor"].to_numpy()[:, None]
            query_idx, block_idx = np.nonzero(
                ~np.logical_and.reduceat(can_prune, starts, axis=1)
            )
            yield batch.take(query_idx).append_column(
                "block", pa.array(unique_block_ids[block_idx])
            )

    return (
        queries.mapInArrow(route_queries, f"{queries.schema.toDDL()}, block BIGINT"),
        blocks,
    )


def _compute_sector_axes(sample: np.ndarray) -> np.ndarray:
    """Return the normalized centroids of the sample's cones, ordered to keep similar ones close."""
    unit_vectors = normalize_rows(sample[:: -(-len(sample) // _MAX_SAMPLE_SIZE)])
    members, _ = build_cones(unit_vectors)
    return normalize_rows(
        np.array([unit_vectors[rows].sum(axis=0) for rows in members])
    ).astype(np.float64)


def _partition_by_direction(
    items: DataFrame, axes: np.ndarray, block_size: int
) -> DataFrame:
    """Add each item's `sector` and `block`."""

    def assign_sectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            scores = to_matrix(batch["features"], axes.shape[1]) @ axes.T
            yield batch.append_column("sector", pa.array(scores.argmax(axis=1)))

    assigned = materialize(
        items.mapInArrow(assign_sectors, f"{items.schema.toDDL()}, sector BIGINT")
    )
    ranked = with_positions(assigned, [], ["sector", "item_id"])
    block = floor_div(col("position"), block_size)
    return rematerialize(assigned, ranked.withColumn("block", block).drop("position"))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)
