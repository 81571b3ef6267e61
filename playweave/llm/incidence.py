"""Build the sparse document-by-shingle incidence matrix, pruned for a similarity join.

The matrix is transposed into column blocks to compute each shingle's document frequency. Most
shingles occur in one document and cannot contribute to an overlap. The rest are assigned column
ids, rarest first, and transposed back into row blocks. Rows with too few shared shingles for their
size to reach the threshold are pruned, and documents with identical sets are deduplicated.

Entries are packed into arrays for both shuffles. A shingle is identified by its block plus 48 more
bits of its hash, so the effective hash length grows with the corpus. The probability that a given
shingle collides with any other stays below 1e-8 at any corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, struct, when

from playweave.llm.batches import iter_text_slices
from playweave.llm.corpus import select_id_and_text, text_hash
from playweave.llm.ragged import Ragged, is_group_start
from playweave.llm.words import mix64, shingle_sets
from playweave.operators.joins import lookup_join
from playweave.session import plan_partitioning
from playweave.workspace import materialize, release

_PACKED_ENTRIES_SCHEMA = "block INT, doc_ids BINARY, keys BINARY"
_ROW_SCHEMA = "doc_id BIGINT, n_copies BIGINT, size BIGINT, n_prefix BIGINT, columns ARRAY<BIGINT>"

_TAIL_BYTES = 6
_PACK_ENTRIES = 1 << 20

# Column id layout, from high bits to low: frequency level, block, index within the block.
LEVEL_SHIFT = 54
_BLOCK_SHIFT = 28
_HOT_LEVEL = 511

# Hot shingles are detected by sampling one in this many entries. Sampling only affects
# partitioning, never which documents match.
_PROBE_RATE = 256
_MAX_HOT_SHINGLES = 1 << 20


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_percent` percent.

    The other settings only control partitioning. A block holds about `block_entries` entries, and
    a tile about `tile_rows` rows or `tile_entries` entries. To avoid skew, the entries of a shingle
    that occurs in about `hot_documents` documents or more are spread over all blocks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_entries: int = 1 << 21
    tile_rows: int = 1024
    tile_entries: int = 1 << 19
    hot_documents: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )


@dataclass(frozen=True)
class IncidenceMatrix:
    """The incidence matrix, represented as three DataFrames.

    - `sets`: every input row's `doc_id`, `text_hash` and `n_shingles`.
    - `members`: for each `doc_id` with at least one shingle, the smallest id with an identical set
      (`representative`) and the number of ids with that set (`n_copies`).
    - `rows`: the representatives that could match, as `doc_id`, `n_copies`, `size` and the sorted
      shared `columns`. A row's prefix is its first `n_prefix` columns, and the prefixes of two
      matching rows always intersect.
    """

    sets: DataFrame
    members: DataFrame
    rows: DataFrame


def build_incidence_matrix(
    documents: DataFrame, settings: JoinSettings
) -> IncidenceMatrix:
    """Build the matrix from `doc_id` and `text`. Text is shuffled only for heavily repeated ids."""
    texts = select_id_and_text(documents)
    summaries = materialize(_summarize_shingle_sets(texts, settings))
    texts, sets = _fold_hot_ids(texts, summaries, settings)
    # An id whose rows differ uses the union of their sets and gets its own equivalence class.
    conflicting_id = when(F.min("fingerprint") != F.max("fingerprint"), col("doc_id"))
    fingerprints = materialize(
        sets.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("doc_id", "row_hash")
        .agg(
            F.sum("n_shingles").alias("n_entries"),
            struct(
                F.min("fingerprint").alias("hash"), conflicting_id.alias("id")
            ).alias("content"),
        )
    )
    equivalence_classes = materialize(
        fingerprints.groupBy("content").agg(
            F.min(struct("doc_id", "row_hash", "n_entries")).alias("first"),
            count("*").alias("n_copies"),
        )
    )
    members = lookup_join(fingerprints, equivalence_classes, "content").select(
        "doc_id", col("first.doc_id").alias("representative"), "n_copies"
    )

    n_entries = fingerprints.agg(F.sum("n_entries")).first()[0] or 0
    n_blocks, n_tasks = plan_partitioning(
        documents.sparkSession, n_entries, settings.block_entries
    )
    transposer = _BlockTransposer(
        settings, n_blocks, _find_hot_shingles(sets, settings)
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(min(n_tasks, n_blocks), "block").groupBy("block")

    entries = texts.where("doc_id IS NOT NULL").mapInArrow(
        transposer.deal_by_column, _PACKED_ENTRIES_SCHEMA
    )
    shared_entries = group_by_block(entries).applyInArrow(
        lambda packed: transposer.number_columns(packed), _PACKED_ENTRIES_SCHEMA
    )
    representatives = equivalence_classes.select(
        "first.*",
        "n_copies",
        (col("first.row_hash") % n_blocks).cast("int").alias("block"),
    )
    rows = (
        group_by_block(shared_entries)
        .cogroup(group_by_block(representatives))
        .applyInArrow(
            lambda packed, wanted: transposer.assemble_rows(packed, wanted), _ROW_SCHEMA
        )
    )
    set_sizes = summaries.select("doc_id", "text_hash", "n_shingles")
    return IncidenceMatrix(set_sizes, members, materialize(rows))


def _fold_hot_ids(
    texts: DataFrame, sets: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate both DataFrames for hot ids whose repeated entries would skew their row block.

    Duplicate rows add nothing to an id's set and are collapsed map-side, before any shuffle.
    """
    is_hot = (count("doc_id") > 1) & (F.sum("n_shingles") > settings.block_entries // 8)
    hot_ids = materialize(
        sets.groupBy("doc_id").agg(is_hot.alias("is_hot")).where("is_hot")
    )
    if hot_ids.isEmpty():
        release(hot_ids)
        return texts, sets

    def deduplicate_hot_rows(rows: DataFrame) -> DataFrame:
        distinct_hot_rows = lookup_join(rows, hot_ids, "doc_id", "left_semi").distinct()
        return lookup_join(rows, hot_ids, "doc_id", "left_anti").union(
            distinct_hot_rows
        )

    return deduplicate_hot_rows(texts), deduplicate_hot_rows(sets)


def _summarize_shingle_sets(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_slices(batches):
            sets = _compute_shingle_sets(rows, settings)
            row_hashes = _row_hashes(rows["doc_id"].fill_null(0).to_numpy())
            salts = np.repeat(row_hashes.view(np.uint64), sets.lengths)
            samples = sets.keep((sets.values + salts) % _PROBE_RATE == 0)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text_hash": rows["text_hash"],
                    "row_hash": row_hashes,
                    "n_shingles": sets.lengths,
                    "fingerprint": [xxhash.xxh3_128_digest(row) for row in sets],
                    "probes": Ragged(
                        samples.values.view(np.int64), samples.offsets
                    ).to_lists(),
                }
            )

    return texts.select("*", text_hash()).mapInArrow(
        summarize_batches,
        "doc_id BIGINT, text_hash BIGINT, row_hash BIGINT, n_shingles BIGINT, "
        "fingerprint BINARY, probes ARRAY<BIGINT>",
    )


def _find_hot_shingles(sets: DataFrame, settings: JoinSettings) -> np.ndarray:
    """Return the hashes of the most frequent shingles by ascending frequency (at most 8 MB)."""
    counts = sets.select(explode("probes").alias("shingle")).groupBy("shingle").count()
    hot_shingles = counts.where(col("count") * _PROBE_RATE >= settings.hot_documents)
    top_shingles = hot_shingles.orderBy(desc("count"), "shingle").limit(
        _MAX_HOT_SHINGLES
    )
    return top_shingles.toArrow()["shingle"].to_numpy()[::-1].astype(np.uint64)


@dataclass(frozen=True)
class _BlockTransposer:
    """Executor-side steps of the two matrix transpositions."""

    settings: JoinSettings
    n_blocks: int
    hot_shingles: np.ndarray

    @cached_property
    def _hot_index(self) -> pd.Index:
        return pd.Index(self.hot_shingles)

    def deal_by_column(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition and pack entries by column block, or by row block for hot shingles."""
        buffer, n_buffered = [], 0
        for rows in iter_text_slices(batches):
            buffer.append(self._entries(rows))
            n_buffered += len(buffer[-1][0])
            if n_buffered >= _PACK_ENTRIES:
                yield self._pack(*map(np.concatenate, zip(*buffer)), _TAIL_BYTES)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield self._pack(*map(np.concatenate, zip(*buffer)), _TAIL_BYTES)

    def number_columns(self, packed: pa.Table) -> pa.Table:
        """Assign ids to the shared columns of one block and repack their entries by row block."""
        doc_ids, shingle_keys = _unpack_entries(packed, _TAIL_BYTES)
        is_hot = shingle_keys < len(self.hot_shingles)
        unique_keys, counts = np.unique(shingle_keys[~is_hot], return_counts=True)
        unique_keys = unique_keys[counts > 1]
        counts = counts[counts > 1]
        levels = np.minimum(16 * np.log2(counts), _HOT_LEVEL - 1).astype(np.int64)
        block = packed["block"][0].as_py()
        column_ids = (
            levels << LEVEL_SHIFT | block << _BLOCK_SHIFT | np.arange(len(unique_keys))
        )

        columns = np.append(column_ids, -1)[
            pd.Index(unique_keys).get_indexer(shingle_keys)
        ]
        columns[is_hot] = _HOT_LEVEL << LEVEL_SHIFT | shingle_keys[is_hot]
        doc_ids = doc_ids[columns >= 0]
        columns = columns[columns >= 0]
        return pa.table(
            self._pack(_row_hashes(doc_ids) % self.n_blocks, doc_ids, columns, 8)
        )

    def assemble_rows(self, packed: pa.Table, wanted: pa.Table) -> pa.Table:
        """Build the rows of one block's representatives that share enough columns to match."""
        doc_ids, columns = _unpack_entries(packed, 8)
        rows = pd.Index(wanted["doc_id"].to_numpy()).get_indexer(doc_ids)
        rows, columns = rows[rows >= 0], columns[rows >= 0]
        lengths = np.bincount(rows, minlength=len(wanted))
        entries = Ragged.of_lengths(columns[rows.argsort()], lengths)
        for row in entries:
            row.sort()
        shared_columns = entries.keep(is_group_start(entries.owners, entries.values))
        # Duplicate entries only come from input rows with the same id and are never pruned
        # upstream, so subtracting them gives the exact set size.
        sizes = wanted["n_entries"].to_numpy() - (
            entries.lengths - shared_columns.lengths
        )
        min_overlap = -(-sizes * self.settings.min_percent // 100)
        n_prefix = shared_columns.lengths - min_overlap + 1
        assembled = {
            "doc_id": wanted["doc_id"],
            "n_copies": wanted["n_copies"],
            "size": sizes,
            "n_prefix": n_prefix,
            "columns": shared_columns.to_lists(),
        }
        return pa.table(assembled).filter(n_prefix > 0)

    def _entries(
        self, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sets = _compute_shingle_sets(rows, self.settings)
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), sets.lengths)
        blocks = ((sets.values >> 32) * self.n_blocks >> 32).astype(np.int32)
        # The lowest key values are reserved for hot shingles.
        shingle_keys = np.maximum(
            sets.values & (256**_TAIL_BYTES - 1), len(self.hot_shingles)
        )
        hot_ranks = self._hot_index.get_indexer(sets.values)
        hot = np.flatnonzero(hot_ranks >= 0)
        blocks[hot], shingle_keys[hot] = (
            _row_hashes(doc_ids[hot]) % self.n_blocks,
            hot_ranks[hot],
        )
        return blocks, doc_ids, shingle_keys

    def _pack(
        self, blocks: np.ndarray, doc_ids: np.ndarray, keys: np.ndarray, key_bytes: int
    ) -> pa.RecordBatch:
        order = blocks.astype(np.min_scalar_type(self.n_blocks)).argsort(kind="stable")
        blocks = blocks[order]
        offsets = np.append(np.flatnonzero(is_group_start(blocks)), len(blocks))
        low_bytes = keys[order].view(_low_bytes_dtype(key_bytes))["low"].copy()
        return pa.record_batch(
            {
                "block": blocks[offsets[:-1]].astype(np.int32),
                "doc_ids": Ragged(doc_ids[order], offsets).to_binary(),
                "keys": Ragged(low_bytes, offsets).to_binary(),
            }
        )


def _unpack_entries(packed: pa.Table, key_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = Ragged.of_texts(packed["doc_ids"].combine_chunks()).values.view(np.int64)
    low_bytes = Ragged.of_texts(packed["keys"].combine_chunks()).values.view(
        f"V{key_bytes}"
    )
    keys = np.zeros(len(doc_ids), np.int64)
    keys.view(_low_bytes_dtype(key_bytes))["low"] = low_bytes
    return doc_ids, keys


def _low_bytes_dtype(n: int) -> np.dtype:
    return np.dtype({"names": ["low"], "formats": [f"V{n}"], "itemsize": 8})


def _compute_shingle_sets(rows: pa.RecordBatch, settings: JoinSettings) -> Ragged:
    return shingle_sets(
        Ragged.of_texts(pc.ascii_lower(rows["text"])), settings.shingle_words
    )


def _row_hashes(doc_ids: np.ndarray) -> np.ndarray:
    return (mix64(doc_ids) >> 1).view(np.int64)
