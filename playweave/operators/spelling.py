"""Find name keys that are one edit apart, without an all-pairs comparison.

Every single-edit variant of a key is hashed, and an equi-join on the hashes finds the matching
keys. The only false positives are hash collisions, which are removed by comparing the strings.
A rolling hash keeps the cost linear in the key length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, lit, overlay, reverse, substring, when

from playweave.operators.joins import lookup_join, salted_many_to_many_join
from playweave.session import get_shuffle_partitions
from playweave.workspace import materialize

TYPO_KINDS = ("length", "replace", "swap")
EDIT_KINDS = (*TYPO_KINDS, "suffix")

# Base of the polynomial hash modulo 2^64. Any large odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15
_WILDCARD_CODE_POINT = 0x110001
_KEYS_PER_BATCH = 1024


def find_single_edit_pairs(
    keys: DataFrame, edit_kinds: Sequence[str] = TYPO_KINDS
) -> DataFrame:
    """Return `key_id`, `other_key_id` and `edit_kind`, once for each pair of keys one edit apart.

    `keys` is a materialized table of distinct, non-empty `name_key` values with unique `key_id`s.
    The edit transforms the key into the other key: 'length' deletes a code point, 'replace'
    substitutes one, 'swap' transposes two adjacent ones, and 'suffix' deletes trailing words.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _KEYS_PER_BATCH):
                yield from _compute_edit_hashes(
                    batch.slice(start, _KEYS_PER_BATCH), ("none", *edit_kinds)
                )

    hashes = materialize(
        keys.select("key_id", "name_key")
        .repartition(get_shuffle_partitions(keys.sparkSession), "key_id")
        .mapInArrow(
            hash_batches, "key_id BIGINT, edit_kind STRING, place BIGINT, hash BIGINT"
        )
    )
    kind = col("edit_kind")
    right_cols = ["hash", col("key_id").alias("other_key_id")]
    unedited = hashes.filter(kind == "none").select(right_cols)
    direct_matches = lookup_join(
        hashes.filter(~kind.isin("none", "replace")), unedited, "hash"
    )
    # Substitutions are hashed with a wildcard at the edit position, so they need a self-join.
    masked = hashes.filter(kind == "replace")
    duplicate_hashes = masked.groupBy("hash").count().filter("count > 1").select("hash")
    masked = materialize(lookup_join(masked, duplicate_hashes, "hash", "left_semi"))
    wildcard_matches = salted_many_to_many_join(
        masked, masked.select(right_cols), "hash"
    ).filter("key_id < other_key_id")

    candidates = direct_matches.unionByName(wildcard_matches)
    for id_col, text_col in (("key_id", "text"), ("other_key_id", "other")):
        candidates = lookup_join(
            candidates, keys.select("key_id", "name_key").toDF(id_col, text_col), id_col
        )
    return candidates.filter(_is_valid_edit()).select(
        "key_id", "other_key_id", "edit_kind"
    )


def _is_valid_edit() -> Column:
    """Check that the edit at `place` (1-based) turns `text` into `other`, and that they differ."""
    position = col("place").cast("int")
    kind = col("edit_kind")
    edited = (
        when(kind == "length", overlay("text", lit(""), position, 1))
        .when(
            kind == "replace",
            overlay("text", substring("other", position, 1), position, 1),
        )
        .when(
            kind == "swap",
            overlay("text", reverse(substring("text", position, 2)), position, 2),
        )
        .when(kind == "suffix", left("text", position - 1))
    )
    return (edited == col("other")) & (col("text") != col("other"))


def _compute_edit_hashes(
    keys: pa.RecordBatch, edit_kinds: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashes of each key's edit variants, vectorized over all code points in the batch."""
    texts = keys["name_key"].to_pylist()
    lengths = np.array([len(text) for text in texts])
    code_points = (
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        + 1
    )
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    ends = starts + np.repeat(lengths, lengths)
    positions = np.arange(len(code_points)) - starts
    base = np.uint64(_HASH_BASE)
    base_inverse = np.uint64(pow(_HASH_BASE, -1, 2**64))
    powers = np.cumprod(np.full(lengths.max(), base))[positions]

    terms = code_points * powers
    prefix_sums = np.append(np.uint64(0), np.cumsum(terms))
    prefix_hash = prefix_sums[:-1] - prefix_sums[starts]
    suffix_hash = prefix_sums[ends] - prefix_sums[1:]
    full_hash = prefix_hash + terms + suffix_hash
    is_last = starts + positions + 1 == ends
    next_code_points = np.roll(code_points, -1)
    swap_hash = full_hash + (next_code_points - code_points) * (powers - powers * base)
    edits = {
        "none": (is_last, full_hash),
        "length": (
            is_last | (next_code_points != code_points),
            prefix_hash + suffix_hash * base_inverse,
        ),
        "replace": (
            positions >= 0,
            prefix_hash + _WILDCARD_CODE_POINT * powers + suffix_hash,
        ),
        "swap": (~is_last & (next_code_points > code_points), swap_hash),
        "suffix": (code_points == ord(" ") + 1, prefix_hash),
    }
    key_ids = np.repeat(keys["key_id"].to_numpy(), lengths)
    for kind in edit_kinds:
        mask, hashes = edits[kind]
        yield pa.record_batch(
            {
                "key_id": key_ids[mask],
                "edit_kind": pa.repeat(kind, np.count_nonzero(mask)),
                "place": positions[mask] + 1,
                "hash": hashes[mask].view(np.int64),
            }
        )
