"""Task-local vector search: match a batch of queries against one block of items."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playweave.functions.vectors import ChunkedMatrix, flatten_lists, to_matrix
from playweave.operators.cones import build_cones, may_reach, row_norms, normalize_rows

MATCH_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("wanted", pa.int64()),
        ("position", pa.int32()),
        ("item_id", pa.int64()),
        ("score", pa.float64()),
    ]
)

# Relative tolerance for floating-point error wherever a bound is used to prune an item.
TOLERANCE = 1e-12

_SCORES_PER_QUERY_GROUP = 1 << 21
_SCORE_BATCH_SIZE = 1 << 17
_PAIR_BATCH_SIZE = 2048
_ITEM_BATCH_SIZE = 1 << 14
_EXCLUSION_BATCH_SIZE = 1 << 18
_MIN_SCAN_SIZE = 256
_CONE_START_INDEX = 2048


class _Queries(NamedTuple):
    """Search state for a query batch. In the score matrix, queries are rows and items are columns.

    A cell is a flat index into that matrix. `floors` holds the score thresholds. A query's depth
    is its result limit (`wanted`) plus its number of excluded items, capped at the block size.
    """

    vectors: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray
    wanted: np.ndarray
    floors: np.ndarray
    depths: np.ndarray
    excluded_cells: np.ndarray


class _Matches(NamedTuple):
    """Scored query-item pairs, stored as parallel arrays."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    def take(self, selection: np.ndarray) -> "_Matches":
        return _Matches(*(values[selection] for values in self))


@dataclass(frozen=True)
class VectorBlock:
    """A bounded set of item vectors, split into scan ranges of doubling size and decreasing norm.

    A score cannot exceed the product of the item and query norms, so a query's scan stops as soon
    as that bound falls below its current k-th best score (Teflioudi, Gemulla and Mykytiuk,
    "LEMP: Fast Retrieval of Large Entries in a Matrix Product", SIGMOD 2015). Large ranges are
    partitioned into cones, and a query scans only the cones close enough to its direction.

    `longest` holds the maximum norm from each range onwards, and `cones` holds the end offsets and
    shapes of a range's cones. Both are keyed by the range's first column.
    """

    ids: np.ndarray
    vectors: np.ndarray
    columns_by_id: np.ndarray
    earlier_copies: np.ndarray
    longest: dict[int, float]
    cones: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: pa.Table, rank: int) -> "VectorBlock":
        """Build a block from a table of `item_id` and `features`, keeping the input precision."""
        ids = items["item_id"].to_numpy()
        vectors = ChunkedMatrix(items["features"].chunks, rank)
        norms = np.concatenate([row_norms(chunk) for chunk in vectors.chunks])
        # Among vectors of equal norm, sorting by hash groups duplicates and randomizes the rest.
        hashes = np.concatenate([_hash_vectors(chunk) for chunk in vectors.chunks])
        order = np.lexsort((ids, hashes, -norms))
        duplicate_ranks = np.empty(len(ids), np.int32)
        duplicate_ranks[order] = _offsets_within_runs(vectors.take(order))
        max_norms, cones = {}, {}
        for start, end in _iter_scan_ranges(_MIN_SCAN_SIZE, len(ids)):
            indices = order[start:end]
            max_norms[start] = norms[indices[0]]
            if start >= _CONE_START_INDEX:
                members, shapes = build_cones(vectors.take(indices))
                indices[:] = indices[np.concatenate(members)]
                cones[start] = (
                    start + np.cumsum([len(cone) for cone in members]),
                    shapes,
                )
        by_id = np.argsort(ids[order])
        return cls(
            ids[order],
            vectors.take(order),
            by_id,
            duplicate_ranks[order],
            max_norms,
            cones,
        )

    def search(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each query's top `wanted` items scoring at least `floor`, skipping `excluded`."""
        if not len(self.ids):
            return
        for sub_batch in _split_query_batch(batch):
            yield from self._search_slice(sub_batch)

    def _search_slice(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = self._read_queries(batch)
        query_ids = batch["query_id"].to_numpy()
        for rows, max_depth in _group_queries_by_depth(queries):
            for matches in self._scan(queries, rows, max_depth):
                values = (
                    query_ids[matches.rows],
                    queries.wanted[matches.rows],
                    _offsets_within_runs(matches.rows[:, None]).astype(np.int32),
                    self.ids[matches.columns],
                    matches.scores,
                )
                yield pa.record_batch(list(values), schema=MATCH_SCHEMA)

    def _read_queries(self, batch: pa.RecordBatch) -> _Queries:
        size = len(self.ids)
        vectors = to_matrix(batch["features"], self.vectors.shape[1])
        top_k = batch["wanted"].to_numpy()
        excluded_ids, n_excluded = flatten_lists(batch["excluded"])
        positions = np.searchsorted(self.ids, excluded_ids, sorter=self.columns_by_id)
        columns = self.columns_by_id.take(positions, mode="clip")
        cells = np.repeat(np.arange(len(top_k)), n_excluded) * size + columns
        cells = cells[self.ids[columns] == excluded_ids]
        return _Queries(
            vectors=vectors,
            directions=normalize_rows(vectors),
            lengths=row_norms(vectors),
            wanted=top_k,
            floors=batch["floor"].to_numpy().copy(),
            depths=np.minimum(np.minimum(top_k, size) + n_excluded, size),
            excluded_cells=np.append(np.sort(cells), np.iinfo(np.int64).max),
        )

    def _scan(
        self, queries: _Queries, rows: np.ndarray, max_depth: int
    ) -> Iterator[_Matches]:
        """Scan the items in ranges of doubling size, stopping each query once its top-k is final.

        Ties go to the lower id, so only the first `max_depth` duplicates of a vector can matter.
        A zero query scores every item equally and needs only the lowest ids.
        """
        is_zero = queries.lengths[rows] == 0
        lowest_id_columns = self.columns_by_id[:max_depth]
        for tile in _split_into_chunks(rows[is_zero], _SCORE_BATCH_SIZE // max_depth):
            cells = (tile[:, None] * len(self.ids) + lowest_id_columns).ravel()
            yield self._keep_best(queries, self._score(queries, cells))

        rows, best = rows[~is_zero], _Matches(rows[:0], rows[:0], np.empty(0))
        for start, end in _iter_scan_ranges(
            _initial_scan_size(max_depth), len(self.ids)
        ):
            is_active = (
                queries.lengths * self.longest[start] * (1 + TOLERANCE)
                >= queries.floors
            )
            yield self._keep_best(queries, best.take(~is_active[best.rows]))
            rows = rows[is_active[rows]]
            best = best.take(is_active[best.rows])
            if not len(rows):
                return
            capacity = 2 * queries.depths[rows].sum()
            for cells in _concat_in_batches(
                self._shortlists(queries, rows, max_depth, start, end), capacity
            ):
                scored = self._score(queries, cells)
                best = _raise_score_thresholds(
                    queries, _Matches(*map(np.concatenate, zip(best, scored)))
                )
                if len(best.rows) > capacity:
                    best = self._keep_best(queries, best)
        yield self._keep_best(queries, best)

    def _shortlists(
        self, queries: _Queries, rows: np.ndarray, max_depth: int, start: int, end: int
    ) -> Iterator[np.ndarray]:
        """Yield the top-k candidate cells of one scan range, using float32 dot products.

        Both sides are scaled to a norm of at most 1, so `margin` bounds the rounding error.
        """
        scale = self.longest[start] or 1.0
        margin = 2 * (self.vectors.shape[1] + 4) * np.finfo(np.float32).eps

        def get_thresholds(tile: np.ndarray) -> np.ndarray:
            return (queries.floors[tile] / queries.lengths[tile] / scale).clip(
                -2, 2
            ) - margin

        def scale_items(columns: np.ndarray) -> np.ndarray:
            return (self.vectors[columns] / scale).astype(np.float32).T

        columns = start + np.flatnonzero(self.earlier_copies[start:end] < max_depth)
        groups = [(columns, slice(None))]
        if start in self.cones:
            ends, shapes = self.cones[start]
            query_filters = may_reach(
                shapes, queries.directions[rows], get_thresholds(rows)
            )
            groups = zip(
                np.split(columns, columns.searchsorted(ends[:-1])), query_filters
            )
        for group_cols, query_filter in groups:
            if not len(group_cols) or not len(group_rows := rows[query_filter]):
                continue
            # With a very large depth, the first range is the whole block: too big to copy at once.
            items, extra_chunks = (
                scale_items(group_cols[:_ITEM_BATCH_SIZE]),
                _split_into_chunks(group_cols, _ITEM_BATCH_SIZE)[1:],
            )
            for tile in _split_into_chunks(
                group_rows, _SCORE_BATCH_SIZE // len(group_cols)
            ):
                directions = queries.directions.take(tile, axis=0)
                scores = directions @ items
                if extra_chunks:
                    scores = np.hstack(
                        [
                            scores,
                            *(
                                directions @ scale_items(chunk)
                                for chunk in extra_chunks
                            ),
                        ]
                    )
                thresholds = get_thresholds(tile).astype(np.float32)
                if start == 0:
                    depths = np.minimum(queries.depths[tile], len(group_cols))
                    cutoff_scores = np.sort(scores, axis=1)[
                        np.arange(len(tile)), -depths
                    ]
                    thresholds = np.fmax(thresholds, cutoff_scores - margin)
                i, j = np.divmod(
                    np.flatnonzero(scores >= thresholds[:, None]), len(group_cols)
                )
                yield tile[i] * len(self.ids) + group_cols[j]

    def _score(self, queries: _Queries, cells: np.ndarray) -> _Matches:
        """Score the non-excluded cells and keep those that meet their query's threshold.

        Summing the terms from left to right makes equal vectors tie exactly and gives the same
        score as `functions.vectors.dot`.
        """
        cells = np.sort(cells)
        allowed = (
            queries.excluded_cells[np.searchsorted(queries.excluded_cells, cells)]
            != cells
        )
        rows, columns = np.divmod(cells[allowed], len(self.ids))
        scores = np.zeros(len(rows))
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            products = queries.vectors.take(rows[chunk], axis=0)
            products *= self.vectors.take(columns[chunk], axis=0)
            for terms in products.T:
                scores[chunk] += terms
        return _Matches(rows, columns, scores).take(scores >= queries.floors[rows])

    def _keep_best(self, queries: _Queries, matches: _Matches) -> _Matches:
        """Keep each query's top-k matches and raise its threshold to the k-th best score."""
        order = np.lexsort((self.ids[matches.columns], -matches.scores, matches.rows))
        matches = matches.take(order)
        remaining_slots = queries.wanted[matches.rows] - _offsets_within_runs(
            matches.rows[:, None]
        )
        kth_matches = matches.take(remaining_slots == 1)
        queries.floors[kth_matches.rows] = kth_matches.scores
        return matches.take(remaining_slots > 0)


def _split_query_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a query batch into slices with about `_EXCLUSION_BATCH_SIZE` exclusions each."""
    _, n_excluded = flatten_lists(batch["excluded"])
    slice_ids = np.cumsum(n_excluded) // _EXCLUSION_BATCH_SIZE
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts.tolist(), counts.tolist())


def _group_queries_by_depth(queries: _Queries) -> Iterator[tuple[np.ndarray, int]]:
    """Yield groups of queries with similar depth, each with a power-of-two upper bound on it."""
    depth_buckets = 2 ** np.ceil(np.log2(np.maximum(queries.depths, 128))).astype(
        np.int64
    )
    for max_depth in np.unique(depth_buckets).tolist():
        members = np.flatnonzero(depth_buckets == max_depth)
        for rows in _split_into_chunks(
            members, _SCORES_PER_QUERY_GROUP // _initial_scan_size(max_depth)
        ):
            yield rows, max_depth


def _hash_vectors(vectors: np.ndarray) -> np.ndarray:
    return sum(column * np.sqrt(i + 2) for i, column in enumerate(vectors.T)) % 1e-6


def _initial_scan_size(max_depth: int) -> int:
    return max(_MIN_SCAN_SIZE, 4 * max_depth)


def _iter_scan_ranges(initial_size: int, size: int) -> Iterator[tuple[int, int]]:
    start, end = 0, initial_size
    while start < size:
        yield start, end
        start, end = end, 2 * end


def _raise_score_thresholds(queries: _Queries, matches: _Matches) -> _Matches:
    """Raise each query's threshold to just under its k-th best score and drop matches below it.

    Packing the row index and a score's high bits into one integer is much faster than sorting on
    two keys.
    """

    def flip_negatives(bits: np.ndarray) -> np.ndarray:
        return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)

    row_bits = len(queries.wanted).bit_length() + 1
    high_bits = flip_negatives(matches.scores.view(np.int64)) >> row_bits
    keys = np.sort((matches.rows << (64 - row_bits)) + high_bits)
    counts = np.bincount(matches.rows, minlength=len(queries.wanted))
    full_rows = np.flatnonzero(counts >= queries.wanted)
    kth_bits = keys[counts.cumsum()[full_rows] - queries.wanted[full_rows]] << row_bits
    queries.floors[full_rows] = np.fmax(
        queries.floors[full_rows], flip_negatives(kth_bits).view(np.float64)
    )
    return matches.take(matches.scores >= queries.floors[matches.rows])


def _concat_in_batches(arrays: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least `size` elements; the last may be smaller."""
    buffer, total = [], 0
    for values in arrays:
        buffer.append(values)
        total += len(values)
        if total >= size:
            yield np.concatenate(buffer)
            buffer, total = [], 0
    if total:
        yield np.concatenate(buffer)


def _offsets_within_runs(matrix: np.ndarray) -> np.ndarray:
    """Return each row's zero-based offset within its run of consecutive equal rows."""
    index = np.arange(len(matrix))
    starts = index.copy()
    starts[1:][(matrix[1:] == matrix[:-1]).all(axis=1)] = 0
    return index - np.maximum.accumulate(starts)


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    size = max(size, 1)
    return [values[start : start + size] for start in range(0, len(values), size)]
