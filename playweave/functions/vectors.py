"""Vector arithmetic in double precision, on array columns and on their Arrow form."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, expr, lit, sqrt, zip_with

_MAX_UNROLLED_TERMS = 20


def dot(left: str, right: str, rank: int) -> Column:
    """The dot product of two array columns, summed from left to right.

    Spelt-out terms run as generated code, several times faster than `zip_with`, but only while the
    generated method stays small enough for the JVM to compile.
    """
    if rank > _MAX_UNROLLED_TERMS:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda total, term: total + term)
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(rank)))


def length(vector: str, rank: int) -> Column:
    """The Euclidean length of an array column."""
    return sqrt(dot(vector, vector, rank))


def distance(left: str, right: str, rank: int) -> Column:
    """The Euclidean distance between two array columns."""
    squares = (f"power(double({left}[{i}]) - {right}[{i}], 2)" for i in range(rank))
    return sqrt(expr(" + ".join(squares)))


def zeros(rank: int) -> Column:
    """The all-zero vector."""
    return array_repeat(lit(0.0), rank)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, rank: int) -> np.ndarray:
    """An Arrow column of vectors as a matrix of doubles with one row for each."""
    values, _ = flatten_lists(vectors)
    return values.astype(np.float64, copy=False).reshape(len(vectors), rank)


class ChunkedMatrix:
    """Arrow arrays of vectors as the rows of one matrix, without a copy of them end to end."""

    def __init__(self, arrays: Iterable[pa.Array], rank: int):
        self.chunks = [
            flatten_lists(array)[0].reshape(len(array), rank) for array in arrays
        ]
        self.chunks = self.chunks or [np.empty((0, rank))]
        self._starts = np.cumsum([0, *map(len, self.chunks)])

    def take(self, rows: np.ndarray) -> np.ndarray:
        """A copy of these rows, in their own precision. Row -1 is all zeros."""
        taken = np.zeros((len(rows), self.chunks[0].shape[1]), self.chunks[0].dtype)
        order = np.argsort(rows)
        by_chunk = np.split(order, rows.searchsorted(self._starts, sorter=order))[1:]
        for chunk, start, places in zip(self.chunks, self._starts, by_chunk):
            taken[places] = chunk.take(rows[places] - start, axis=0)
        return taken


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of an Arrow list column end to end, and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
