"""A 2D embedding of all artists, in which artists with high cosine similarity are close together.

The feature space is recursively bisected along its first principal component until every region is
small. The plane is split the same way, with each half's area proportional to its artist count, so
related regions are adjacent. Each region is then laid out in its own bounding box, in parallel. A
final global refinement moves each artist towards its nearest neighbours, regardless of region.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from playweave.functions import vectors
from playweave.operators.joins import lookup_join
from playweave.operators.linear_algebra import directions, sum_vectors
from playweave.operators.vector_search import VectorIndex
from playweave.session import get_shuffle_partitions
from playweave.workspace import materialize, release, rematerialize

REGION_SIZE = 600

_NUM_NEIGHBORS = 12
_LAYOUT_STEPS = 400
_PAIRS_PER_CHUNK = 1 << 15
# Below this variance, a region's vectors are treated as duplicates and split by hash.
_MIN_VARIANCE = 1e-10
_REGION_SCHEMA = (
    "region BIGINT, size BIGINT, axis ARRAY<DOUBLE>, middle DOUBLE, variance DOUBLE"
)
_COORDINATES_SCHEMA = "region BIGINT, artist_id BIGINT, x DOUBLE, y DOUBLE"

# Global refinement runs one pass per exaggeration factor, which scales the attractive force.
_EXAGGERATIONS = (4, 4, 2, 2, 1, 1)
_STEPS_PER_PASS = 30
# Half-widths of the layout at the start of refinement and of the grid, in units of sqrt(n_artists).
_START_RADIUS, _GRID_RADIUS = 0.4, 1.2
_GRID_SIDE = 256
# An artist's kernel sum over all other artists. Fixing it keeps density consistent across layouts.
_KERNEL_SUM_SCALE = 10


def compute_artist_layout(
    artists: DataFrame, rank: int, region_size: int = REGION_SIZE
) -> DataFrame:
    """Return `x` and `y` coordinates in [-1, 1] for each artist, or nulls for a zero vector.

    A task lays out at most `region_size` artists at a time, and the number of passes is
    logarithmic in the number of artists. Neighbours come from an exact search of all artists.
    """
    points = materialize(
        directions(artists, rank).selectExpr(
            "artist_id",
            "features",
            "0L AS region",
            "named_struct('x', 0D, 'y', 0D, 'width', 2D, 'height', 2D) AS outer_box",
            "0L AS outer_size",
            "1 AS half",
        )
    )
    region_stats = None
    while True:
        region_stats = rematerialize(region_stats, _compute_region_stats(points, rank))
        points_with_box = _with_bounding_box(
            lookup_join(points, region_stats, "region")
        )
        if region_stats.filter(col("size") > region_size).isEmpty():
            break
        points = rematerialize(
            points, _bisect_regions(points_with_box, rank, region_size)
        )

    def embed_region(region: pa.Table) -> pa.Table:
        region, box = region.sort_by("artist_id"), region["box"][0].as_py()
        x, y = 0.48 * _run_tsne(vectors.to_matrix(region["features"], rank)).T
        x = box["x"] + x * box["width"]
        y = box["y"] + y * box["height"]
        return _build_coordinates_table(region, x, y)

    coords = materialize(
        points_with_box.select("region", "box", "artist_id", "features")
        .repartition(get_shuffle_partitions(artists.sparkSession), "region")
        .groupBy("region")
        .applyInArrow(embed_region, _COORDINATES_SCHEMA)
    )
    n_artists = coords.count()
    if n_artists > region_size:
        pairs = materialize(
            _find_neighbor_pairs(points, rank, min(_NUM_NEIGHBORS, n_artists // 2))
        )
        coords = _refine_global_layout(coords, pairs, n_artists)
        release(pairs)
    release(points, region_stats)
    return artists.select("artist_id").join(coords.drop("region"), "artist_id", "left")


def _build_coordinates_table(
    artists: pa.Table, x: np.ndarray, y: np.ndarray
) -> pa.Table:
    return (
        artists.select(["region", "artist_id"])
        .append_column("x", [x])
        .append_column("y", [y])
    )


def _compute_region_stats(points: DataFrame, rank: int) -> DataFrame:
    """Compute each region's `size`, principal `axis`, and projected mean and variance."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("region")
            regions, starts = np.unique(batch["region"].to_numpy(), return_index=True)
            # Prepend a column of ones so the Gram matrix holds the count, sums and cross-products.
            rows = np.insert(vectors.to_matrix(batch["features"], rank), 0, 1, axis=1)
            sums = [(group.T @ group).ravel() for group in np.split(rows, starts[1:])]
            yield pa.record_batch({"region": regions, "moments": sums})

    def compute_axes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = vectors.flatten_lists(batch["moments"])[0].reshape(
                -1, rank + 1, rank + 1
            )
            means = sums / sums[:, :1, :1]
            variances, axes = np.linalg.eigh(
                means[:, 1:, 1:] - means[:, 1:, :1] * means[:, :1, 1:]
            )
            axis = axes[:, :, -1] * np.copysign(
                1, axes[:, :, -1].sum(axis=1, keepdims=True)
            )
            yield pa.record_batch(
                {
                    "region": batch["region"],
                    "size": sums[:, 0, 0].astype(np.int64),
                    "axis": vectors.from_matrix(axis),
                    "middle": (axis * means[:, 0, 1:]).sum(axis=1),
                    "variance": variances[:, -1],
                }
            )

    sorted_points = points.select("region", "features").sortWithinPartitions("region")
    partial_sums = sorted_points.mapInArrow(
        compute_moments, "region BIGINT, moments ARRAY<DOUBLE>"
    )
    return sum_vectors(partial_sums, "region", "moments").mapInArrow(
        compute_axes, _REGION_SCHEMA
    )


def _with_bounding_box(points: DataFrame) -> DataFrame:
    """Add `box` (centre and extent) by splitting the parent box's longer side by artist count."""
    parent = col("outer_box")
    fraction = col("size") / greatest("outer_size", "size")
    is_wide = parent["width"] >= parent["height"]
    x_scale, y_scale = (
        when(cond, fraction).otherwise(1.0) for cond in (is_wide, ~is_wide)
    )
    box = struct(
        (parent["x"] + col("half") * parent["width"] * (1 - x_scale) / 2).alias("x"),
        (parent["y"] + col("half") * parent["height"] * (1 - y_scale) / 2).alias("y"),
        (parent["width"] * x_scale).alias("width"),
        (parent["height"] * y_scale).alias("height"),
    )
    return points.withColumn("box", box)


def _bisect_regions(points: DataFrame, rank: int, region_size: int) -> DataFrame:
    """Split each region larger than `region_size` by assigning its points to `half` -1 or 1."""
    is_upper = (
        when(col("size") <= region_size, True)
        .when(col("variance") < _MIN_VARIANCE, xxhash64("region", "artist_id") < 0)
        .otherwise(vectors.dot("features", "axis", rank) > col("middle"))
    )
    return points.withColumn("half", 2 * is_upper.cast("int") - 1).selectExpr(
        "artist_id",
        "features",
        "xxhash64(region, half) AS region",
        "box AS outer_box",
        "size AS outer_size",
        "half",
    )


def _run_tsne(points: np.ndarray) -> np.ndarray:
    """Embed one region's unit vectors in 2D with t-SNE (van der Maaten and Hinton, 2008)."""
    n = len(points)
    layout = np.zeros((n, 2))
    velocity = np.zeros((n, 2))
    if n < 2:
        return layout
    components, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    layout[:, : len(singular_values)] = 0.01 * (components * singular_values)[:, :2]

    chunk_affinities = _compute_affinities(points)
    forces = np.empty((n, n))
    chunks = _split_into_chunks(forces)
    for step in range(_LAYOUT_STEPS):
        _fill_student_t_kernel(forces, chunks, layout, squared=False)
        exaggeration = 4 if step < _LAYOUT_STEPS // 4 else 1
        kernel_sum = forces.sum() - n
        for (_, kernel, net_weights), (indices, affinities) in zip(
            chunks, chunk_affinities
        ):
            np.divide(kernel, -kernel_sum, out=net_weights)
            net_weights.ravel()[indices] += exaggeration * affinities
            kernel *= net_weights
        velocity = 0.8 * velocity + n / 4 * (
            forces @ layout - forces.sum(axis=1)[:, None] * layout
        )
        layout = layout + velocity
    layout -= layout.mean(axis=0)
    return layout / max(np.abs(layout).max(), 1e-9)


class _RowChunk(NamedTuple):
    """A row slice of a pairwise matrix and a scratch buffer, sized to fit the CPU cache."""

    rows: slice
    pairs: np.ndarray
    work: np.ndarray


def _chunk_slices(n: int) -> list[slice]:
    n_chunks = min(n * n // _PAIRS_PER_CHUNK + 1, n)
    return [slice(n * i // n_chunks, n * (i + 1) // n_chunks) for i in range(n_chunks)]


def _split_into_chunks(matrix: np.ndarray) -> list[_RowChunk]:
    slices = _chunk_slices(len(matrix))
    scratch = np.empty((max(rows.stop - rows.start for rows in slices), len(matrix)))
    return [
        _RowChunk(rows, matrix[rows], scratch[: rows.stop - rows.start])
        for rows in slices
    ]


def _fill_student_t_kernel(
    matrix: np.ndarray, chunks: list[_RowChunk], layout: np.ndarray, squared: bool
) -> None:
    """Fill `matrix` with 1 / (1 + d * d) for each pairwise distance d, optionally squared."""
    sq_norms = (layout**2).sum(axis=1)
    ones = np.ones(len(layout))
    # A matrix product computes the pairwise sums of squared norms faster than broadcasting.
    left = np.column_stack([1 + sq_norms, ones])
    right = np.vstack([ones, sq_norms])
    np.matmul(2 * layout, layout.T, out=matrix)
    for rows, kernel, scratch in chunks:
        np.matmul(left[rows], right, out=scratch)
        scratch -= kernel
        np.divide(
            1, np.square(scratch, out=scratch) if squared else scratch, out=kernel
        )


def _compute_affinities(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the flat indices and affinities of the nearest-neighbour pairs in each row chunk."""
    n = len(points)
    nearest = np.argsort(3 * np.eye(n) - points @ points.T, axis=1)[
        :, : min(_NUM_NEIGHBORS, n // 2)
    ]
    adjacency = np.zeros((n, n), np.int8)
    np.put_along_axis(adjacency, nearest, 1, axis=1)
    affinities = (adjacency + adjacency.T) / (2 * nearest.size)
    chunks = [affinities[rows] for rows in _chunk_slices(n)]
    return [(np.flatnonzero(chunk), chunk[chunk > 0]) for chunk in chunks]


def _find_neighbor_pairs(points: DataFrame, rank: int, n: int) -> DataFrame:
    """Return (`artist_id`, `neighbor_id`) pairs for each artist's `n` nearest neighbours."""
    unit_vectors = points.select("artist_id", "features")
    self_pairs = unit_vectors.selectExpr(
        "artist_id AS query_id", "artist_id AS item_id"
    )
    index = VectorIndex(unit_vectors.toDF("item_id", "features"), rank)
    nearest = index.search(
        unit_vectors.toDF("query_id", "features"), n, excluded=self_pairs
    )
    return nearest.selectExpr("query_id AS artist_id", "item_id AS neighbor_id")


def _refine_global_layout(
    coords: DataFrame, pairs: DataFrame, n_artists: int
) -> DataFrame:
    """Continue t-SNE over the full layout, then rescale it to [-1, 1]. Releases `coords`."""

    def rescale(df: DataFrame, divisor: float) -> DataFrame:
        return rematerialize(
            df, df.withColumns({axis: col(axis) / divisor for axis in "xy"})
        )

    coords = rescale(coords, 1 / (_START_RADIUS * n_artists**0.5))
    cell_width = 2 * _GRID_RADIUS * n_artists**0.5 / _GRID_SIDE
    for exaggeration in _EXAGGERATIONS:
        coords = rematerialize(
            coords, _run_layout_pass(coords, pairs, cell_width, exaggeration)
        )
    (radius,) = coords.agg(F.max(greatest(F.abs("x"), F.abs("y")))).first()
    return rescale(coords, max(radius, 1e-9))


def _run_layout_pass(
    coords: DataFrame, pairs: DataFrame, cell_width: float, exaggeration: int
) -> DataFrame:
    """Run one refinement pass, updating each region while holding all other regions fixed.

    Attraction alone would collapse the layout, so all artists also repel each other. Repulsion is
    computed pairwise within a region and approximated from grid cell counts for other regions.
    """
    cell_counts = _count_by_cell(coords, cell_width)

    def to_cell_indices(layout: np.ndarray) -> tuple[np.ndarray, ...]:
        indices = np.floor(layout / cell_width).astype(int) + _GRID_SIDE // 2
        return tuple(indices.clip(0, _GRID_SIDE - 1).T)

    def refine_region(edges: pa.Table) -> pa.Table:
        edges = edges.sort_by(
            [("artist_id", "ascending"), ("neighbor_id", "ascending")]
        )
        ids, starts, src_idx = np.unique(
            edges["artist_id"], return_index=True, return_inverse=True
        )
        artists = edges.take(starts)
        neighbor_ids = edges["neighbor_id"].to_numpy()
        is_internal = np.isin(neighbor_ids, ids)
        dst_idx = ids.searchsorted(neighbor_ids[is_internal])
        layout = np.column_stack([artists["x"], artists["y"]])
        targets = np.vstack([edges["to_x"], edges["to_y"]])
        # When both endpoints of an edge can move, split its attractive force between them.
        internal_edges = np.flatnonzero(is_internal)
        edge_weights = np.where(is_internal, 0.5, 1)
        endpoints = np.concatenate([src_idx, dst_idx])

        external_counts = cell_counts.copy()
        np.subtract.at(external_counts, to_cell_indices(layout), 1)
        grid_forces = _compute_repulsion(external_counts, cell_width)
        velocity = np.zeros_like(layout)
        weights = np.empty((len(ids), len(ids)))
        chunks = _split_into_chunks(weights)
        for _ in range(_STEPS_PER_PASS):
            targets[:, internal_edges] = layout.T.take(dst_idx, axis=1)
            deltas = targets - layout.T.take(src_idx, axis=1)
            edge_forces = (
                deltas
                / (1 + (deltas**2).sum(axis=0))
                * len(ids)
                / len(edges)
                * edge_weights
            )
            edge_forces = np.hstack(
                [edge_forces, -edge_forces.take(internal_edges, axis=1)]
            )
            attraction = np.column_stack(
                [np.bincount(endpoints, forces) for forces in edge_forces]
            )

            _fill_student_t_kernel(weights, chunks, layout, squared=True)
            repulsion = weights.sum(axis=1)[:, None] * layout - weights @ layout
            repulsion += grid_forces[to_cell_indices(layout)]
            velocity = (
                0.8 * velocity
                + exaggeration * attraction
                + repulsion / _KERNEL_SUM_SCALE
            )
            layout = layout + velocity
        return _build_coordinates_table(artists, *layout.T)

    neighbors = coords.selectExpr("artist_id AS neighbor_id", "x AS to_x", "y AS to_y")
    return (
        lookup_join(lookup_join(pairs, neighbors, "neighbor_id"), coords, "artist_id")
        .repartition(get_shuffle_partitions(coords.sparkSession), "region")
        .groupBy("region")
        .applyInArrow(refine_region, _COORDINATES_SCHEMA)
    )


def _count_by_cell(coords: DataFrame, cell_width: float) -> np.ndarray:
    """Count the artists in each grid cell, clamping out-of-bounds points to the grid's edge."""
    indices = (floor(col(axis) / cell_width) + _GRID_SIDE // 2 for axis in "xy")
    clamped = (least(greatest(index, lit(0)), lit(_GRID_SIDE - 1)) for index in indices)
    counts = coords.select(*clamped).toDF("i", "j").groupBy("i", "j").count().toArrow()
    grid = np.zeros((_GRID_SIDE, _GRID_SIDE))
    grid[counts["i"].to_numpy(), counts["j"].to_numpy()] = counts["count"].to_numpy()
    return grid


def _compute_repulsion(cell_counts: np.ndarray, cell_width: float) -> np.ndarray:
    """Compute the (x, y) repulsive force in each grid cell by FFT convolution of `cell_counts`."""
    padded_shape = (2 * _GRID_SIDE, 2 * _GRID_SIDE)
    spectrum = _repulsion_kernel_fft(cell_width) * np.fft.rfft2(
        cell_counts, padded_shape
    )
    forces = np.fft.irfft(np.fft.ifft(spectrum, axis=1, out=spectrum)[:, :_GRID_SIDE])
    return np.moveaxis(forces[:, :, :_GRID_SIDE], 0, -1)


@lru_cache(maxsize=1)
def _repulsion_kernel_fft(cell_width: float) -> np.ndarray:
    """Return the FFT of the repulsive force that one artist exerts on the surrounding cells."""
    offsets = np.fft.ifftshift(np.arange(-_GRID_SIDE, _GRID_SIDE)) * cell_width
    deltas = np.stack(np.meshgrid(offsets, offsets, indexing="ij"))
    return np.fft.rfft2(deltas / (1 + (deltas**2).sum(axis=0)) ** 2)
