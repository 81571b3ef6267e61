"""Variable-length rows stored in a flat NumPy array, using Arrow's string and list layout."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row i is `values[offsets[i] : offsets[i + 1]]`. Rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        """Split `values` into consecutive rows of the given lengths."""
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
        return cls(values, offsets)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build one row of UTF-8 bytes per string. Nulls become empty rows."""
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build one row per numeric list. Nulls become empty rows."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        lengths = lists.value_lengths().fill_null(0)
        return cls.of_lengths(lists.flatten().to_numpy(), lengths.to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def parts(self, batch_size: int) -> Iterator[tuple[slice, "Ragged"]]:
        """Yield (row slice, batch) pairs of up to `batch_size` rows without copying values."""
        for start in range(0, len(self), batch_size):
            offsets = self.offsets[start : start + batch_size + 1]
            values = self.values[offsets[0] : offsets[-1]]
            yield slice(start, start + batch_size), Ragged(values, offsets - offsets[0])

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], indices.searchsorted(self.offsets))

    def append(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to each row."""
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array without copying values."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values.view(np.uint8))]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first entry of each group in sorted, parallel key arrays."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start
