"""A wavelet matrix over a sequence of token ids (Claude, Navarro and Ordóñez, 2015).

Plane 0 stores the most significant bit of every id. Each subsequent plane stores the next bit,
after a stable sort of the ids by the previous bit. The planes use no more space than the ids, and
support access, count and locate queries with one rank or select step per plane.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Process full planes in chunks that fit in the CPU cache. Must be a multiple of 8.
_CHUNK_SIZE = 1 << 16

# _SET_BIT_POSITIONS[byte, k] is the position of the byte's k-th set bit (zero-based).
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BIT_POSITIONS = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class BitPlane:
    """A vector of `length` bits packed LSB-first in 64-bit words, padded with at least one zero."""

    words: np.ndarray
    length: int

    @cached_property
    def n_zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(np.bitwise_count(self.words).sum())

    @cached_property
    def _ones_before(self) -> np.ndarray:
        counts = np.bitwise_count(self.words).astype(np.int64)
        return np.cumsum(counts) - counts

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        word_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words)) - self._ones_before
        )
        word_idx = word_ranks.searchsorted(ranks, "right") - 1
        word_bytes = (
            (self.words[word_idx] if bit else ~self.words[word_idx])
            .view(np.uint8)
            .reshape(-1, 8)
        )
        counts = np.bitwise_count(word_bytes).astype(np.int8)
        remaining = ranks - word_ranks[word_idx]
        skip_mask = np.cumsum(counts, axis=1, dtype=np.int8) <= remaining[:, None]
        byte_idx = skip_mask.sum(axis=1)
        remaining = remaining - (counts * skip_mask).sum(axis=1)
        return (
            64 * word_idx
            + 8 * byte_idx
            + _SET_BIT_POSITIONS[
                word_bytes[np.arange(len(word_idx)), byte_idx], remaining
            ]
        )

    def descend(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)

    def moves(self) -> Iterator[tuple[int, np.ndarray, slice]]:
        """Yield the full `descend` mapping as (chunk start, indices in chunk, destination slice)."""
        plane_bytes = self.words.view(np.uint8)
        dest_offsets = [0, self.n_zeros]
        for start in range(0, self.length, _CHUNK_SIZE):
            n = min(_CHUNK_SIZE, self.length - start)
            bits = np.unpackbits(
                plane_bytes[start // 8 :][: _CHUNK_SIZE // 8],
                count=n,
                bitorder="little",
            )
            for bit in (0, 1):
                indices = np.flatnonzero(bits == bit)
                yield start, indices, slice(
                    dest_offsets[bit], dest_offsets[bit] + len(indices)
                )
                dest_offsets[bit] += len(indices)


@dataclass(frozen=True)
class WaveletMatrix:
    """The bit planes of a sequence of ids, most significant bit first."""

    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        current_ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        next_ids = np.empty_like(current_ids)
        for shift in reversed(range(max_id.bit_length())):
            plane_bytes = np.zeros(8 * (len(ids) // 64 + 1), np.uint8)
            for start in range(0, len(ids), _CHUNK_SIZE):
                bits = current_ids[start : start + _CHUNK_SIZE] & (1 << shift) != 0
                packed = np.packbits(bits, bitorder="little")
                plane_bytes[start // 8 :][: len(packed)] = packed
            planes.append(BitPlane(plane_bytes.view("<u8"), len(ids)))
            for start, indices, target in planes[-1].moves():
                next_ids[target] = current_ids[start:].take(indices)
            current_ids, next_ids = next_ids, current_ids
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int32)
        for plane in self.planes:
            bits = plane.bits(positions)
            ids = ids << 1 | bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in `[begin, end)`."""
        return len(self._final_range(token, begin, len(self) if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        final_range = self._final_range(token, 0, len(self))
        positions = np.arange(final_range.start, final_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(token >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence. Much faster than calling `access` on every position."""
        current_ids = np.zeros(len(self), np.min_scalar_type(2 ** len(self.planes) - 1))
        parent_ids = np.empty_like(current_ids)
        for shift, plane in enumerate(reversed(self.planes)):
            current_ids[plane.n_zeros :] |= 1 << shift
            for start, indices, source in plane.moves():
                parent_ids[start:][indices] = current_ids[source]
            current_ids, parent_ids = parent_ids, current_ids
        return current_ids

    def _final_range(self, token: int, begin: int, end: int) -> range:
        """Map a token's occurrences in `[begin, end)` to a contiguous range after the last sort."""
        if not 0 <= token < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([begin, end])
        for level, plane in enumerate(self.planes, 1):
            bounds = plane.descend(
                bool(token >> (len(self.planes) - level) & 1), bounds
            )
        return range(*bounds.tolist())
