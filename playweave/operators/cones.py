"""Cluster vectors by direction into bounding cones, so a search can prune whole clusters."""

from collections.abc import Iterator

import numpy as np

CONE_SIZE = 256

_CONES_PER_BATCH = 32
_REFINEMENT_ITERATIONS = 3
# Tolerance, in radians, for rounding error in a cone's half-angle and in the pruning test.
_MARGIN = 1e-2


def build_cones(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each cone's row indices and shape: its axis, then its half-angle's cosine and sine."""
    unit_vectors = normalize_rows(vectors)
    members = []
    shapes = []
    pending = [np.arange(len(unit_vectors))]
    while pending:
        rows = pending.pop()
        if len(rows) > CONE_SIZE:
            pending += [
                rows[cluster] for cluster in _split_two_means(unit_vectors[rows])
            ]
        else:
            members.append(rows)
            shapes.append(_compute_bounding_cone(unit_vectors[rows].astype(np.float64)))
    return members, np.array(shapes)


def may_reach(
    shapes: np.ndarray, directions: np.ndarray, cosines: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per cone, a mask of the directions whose cosine threshold a member could meet.

    The angle to a member is at least the angle to the axis minus the cone's half-angle.
    """
    angles = np.arccos(cosines.clip(-1, 1))
    queries = np.column_stack([directions, -np.cos(angles), np.sin(angles)])
    queries[cosines <= 0] = 0
    for start in range(0, len(shapes), _CONES_PER_BATCH):
        yield from shapes[start : start + _CONES_PER_BATCH] @ queries.T >= 0


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute each row's L2 norm in double precision without copying the matrix."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in single precision. All-zero rows stay zero."""
    norms = row_norms(vectors)[:, None]
    return np.divide(
        vectors, norms, out=np.zeros(vectors.shape, np.float32), where=norms > 0
    )


def _split_two_means(unit_vectors: np.ndarray) -> list[np.ndarray]:
    """Split rows by 2-means fitted on a strided sample. Each cluster gets at least an eighth."""
    sample = unit_vectors[:: len(unit_vectors) // CONE_SIZE]
    centered = sample - sample.mean(axis=0)
    axis = centered[np.argmax(row_norms(centered))]
    for _ in range(_REFINEMENT_ITERATIONS):
        axis = centered @ axis @ centered
    threshold = sample.mean(axis=0) @ axis
    for _ in range(_REFINEMENT_ITERATIONS):
        is_upper = sample @ axis > threshold
        if is_upper.all() or not is_upper.any():
            break
        upper = sample[is_upper].mean(axis=0)
        lower = sample[~is_upper].mean(axis=0)
        axis = upper - lower
        threshold = (upper - lower) @ (upper + lower) / 2
    projections = unit_vectors @ axis
    min_size = max(len(unit_vectors) // 8, 1)
    split = np.clip(
        np.count_nonzero(projections <= threshold),
        min_size,
        len(unit_vectors) - min_size,
    )
    return np.split(np.argpartition(projections, split), [split])


def _compute_bounding_cone(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the bounding cone around the mean direction.

    A cone wider than a half-space is encoded as all zeros, so it is never pruned.
    """
    axis = unit_vectors.sum(axis=0)
    axis /= np.linalg.norm(axis) or 1
    half_angle = np.arccos((unit_vectors @ axis).min().clip(-1, 1)) + _MARGIN
    if half_angle < np.pi / 2:
        return np.append(axis, [np.cos(half_angle), np.sin(half_angle)])
    return np.zeros(len(axis) + 2)
