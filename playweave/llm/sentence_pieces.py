"""Encoding and decoding with a SentencePiece byte-pair encoding (BPE) model.

Each word is split into characters. Adjacent pairs that form a vocabulary piece are merged, highest
score first and leftmost on ties, until no candidates remain. In each Arrow batch, uncached words
are also encoded by the `sentencepiece` library, and any mismatch fails the job. Text normalization
and decoding are delegated to the library.
"""

import heapq
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from playweave.llm.batches import (
    add_computed_columns,
    cache_per_worker,
    iter_text_slices,
)
from playweave.llm.corpus import select_id_and_text
from playweave.llm.ragged import Ragged, is_group_start, concat_ranges
from playweave.llm.word_cache import WordCache

_SPACE_MARKER = "▁"
# Appending these fields to a serialized model disables its normalizer's add_dummy_prefix and
# remove_extra_whitespaces, so the library encodes a single word as is.
_PRESERVE_WHITESPACE_SPEC = bytes.fromhex("1a04 1800 2000")
# Words up to this length use vectorized merging; longer words use a heap.
_MAX_VECTORIZED_WORD_LENGTH = 32


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text`, returning its `doc_id` and token `ids`.

    `round_trip` adds the text `decoded` from those ids. A null or empty text yields only the EOS
    id, or no ids if `add_end` is false. Null and duplicate document ids pass through.
    """
    get_codec = cache_per_worker(
        documents.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            ids = get_codec().encode(batch["text"], add_end)
            decoded = {"decoded": get_codec().decode(ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_lists(), **decoded}
            )

    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if round_trip else ""
    )
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null or empty lists decode to an empty string."""
    get_codec = cache_per_worker(
        encoded.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def decode_batch(ids: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": get_codec().decode(Ragged.of_lists(ids))}

    return add_computed_columns(encoded, encoded["ids"], "decoded STRING", decode_batch)


class PieceCodec:
    """An encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model_proto)
        self._cache = WordCache(BpeWordEncoder(model_proto).encode_checked)

    def encode(self, texts: pa.Array, add_end: bool) -> Ragged:
        """Encode each text as token ids, splitting it into words before each run of spaces."""
        normalized = [
            self._library.normalize(text) for text in texts.fill_null("").to_pylist()
        ]
        text_bytes = Ragged.of_texts(pa.array(normalized, pa.large_string()))
        first, second, third = _SPACE_MARKER.encode()
        is_space = text_bytes.values == first
        is_space[:-2] &= (text_bytes.values[1:-1] == second) & (
            text_bytes.values[2:] == third
        )
        is_space[3:] &= ~is_space[:-3]
        ids = self._cache.encode(text_bytes, is_space)
        return ids.append(self._library.eos_id()) if add_end else ids

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        return pa.array(
            [self._library.decode(row.tolist()) for row in ids], pa.string()
        )


class BpeWordEncoder:
    """Encodes normalized words by repeatedly merging the highest-scoring pair of adjacent symbols.

    A symbol is a piece id or, for an out-of-vocabulary character, vocabulary size + code point.
    """

    def __init__(self, model_proto: bytes) -> None:
        processor = self._library = SentencePieceProcessor(
            model_proto=model_proto + _PRESERVE_WHITESPACE_SPEC
        )
        self._n_ids = processor.get_piece_size()
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        piece_to_id = {
            processor.id_to_piece(i): i
            for i in range(self._n_ids)
            if not any(is_special(i) for is_special in special_token_checks)
        }
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in piece_to_id):
            raise ValueError(
                "The model has pieces that span words, which are not supported."
            )

        self._symbols = np.arange(self._n_ids, self._n_ids + 0x110000, dtype=np.int32)
        merges = {}
        for piece, piece_id in piece_to_id.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
            for split_pos in range(1, len(piece)):
                left, right = (
                    piece_to_id.get(
                        part, self._n_ids + ord(part) if len(part) == 1 else None
                    )
                    for part in (piece[:split_pos], piece[split_pos:])
                )
                if left is not None and right is not None:
                    merges[left << 32 | right] = piece_id
        self._merges = merges
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        # A trailing sentinel handles index -1, which marks a pair with no merge rule.
        self._merged = np.array([*merges.values(), -1])
        self._scores = np.array(
            [*map(processor.get_score, range(self._n_ids)), -np.inf], np.float32
        )
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._byte_ids = np.array(byte_ids, np.int32)

    def encode_checked(self, words: list[str]) -> Ragged:
        """Encode each word and validate the token ids against the `sentencepiece` library."""
        ids = self.encode(words)
        actual = ids.to_lists()
        expected = pa.array(self._library.encode(words, num_threads=1), actual.type)
        if not actual.equals(expected):
            word = next(
                word for i, word in enumerate(words) if actual[i] != expected[i]
            )
            raise ValueError(
                f"The library encodes {word[:80]!r} differently. "
                "Only BPE models without user-defined pieces are supported."
            )
        return ids

    def encode(self, words: list[str]) -> Ragged:
        """Encode each word as token ids."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = Ragged.of_lengths(
            self._symbols[code_points], [len(word) for word in words]
        )
        lengths = self._merge_side_by_side(symbols)
        for word_index in np.flatnonzero(lengths > _MAX_VECTORIZED_WORD_LENGTH):
            start, end = symbols.offsets[word_index : word_index + 2]
            merged = self._merge_on_heap(symbols.values[start:end].tolist())
            symbols.values[start : start + len(merged)], lengths[word_index] = (
                merged,
                len(merged),
            )
        remaining = symbols.values[concat_ranges(symbols.offsets[:-1], lengths)]
        return self._spell_out_unknown(Ragged.of_lengths(remaining, lengths))

    def _merge_side_by_side(self, symbols: Ragged) -> np.ndarray:
        """Apply vectorized merges to short words in place and return every word's new length.

        Words of equal length are stacked into a matrix, and each gets its best merge. A merge
        shortens the word by one symbol, so it is processed again in the next iteration.
        """
        starts = symbols.offsets[:-1]
        lengths = symbols.lengths
        for width in range(_MAX_VECTORIZED_WORD_LENGTH, 1, -1):
            word_indices = np.flatnonzero(lengths == width)
            positions = starts[word_indices, None] + np.arange(width)
            matrix = symbols.values[positions].astype(np.int64)
            pair_indices = self._pairs.get_indexer(
                (matrix[:, :-1] << 32 | matrix[:, 1:]).ravel()
            )
            candidates = self._merged[pair_indices].reshape(
                len(word_indices), width - 1
            )
            best_pos = self._scores[candidates].argmax(axis=1)[:, None]
            merged_ids = np.take_along_axis(candidates, best_pos, axis=1)
            merged_matrix = np.where(
                np.arange(width - 1) < best_pos, matrix[:, :-1], matrix[:, 1:]
            )
            np.put_along_axis(merged_matrix, best_pos, merged_ids, axis=1)
            has_merge = merged_ids[:, 0] >= 0
            symbols.values[positions[has_merge, :-1]] = merged_matrix[has_merge]
            lengths[word_indices[has_merge]] -= 1
        return lengths

    def _merge_on_heap(self, symbols: list[int]) -> list[int]:
        """Apply merges to one word in O(n log n) using a heap. Removed symbols are marked -1."""
        end = len(symbols)
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        heap: list[tuple[float, int, int]] = []

        def lookup_merge(left: int) -> int | None:
            return self._merges.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if left >= 0 and (piece_id := lookup_merge(left)) is not None:
                heapq.heappush(heap, (-self._scores.item(piece_id), left, piece_id))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == piece_id:
                right = next_pos[left]
                symbols[left], symbols[right] = piece_id, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _spell_out_unknown(self, symbols: Ragged) -> Ragged:
        """Apply byte fallback to unknown characters, or emit one UNK id per run if unavailable."""
        unknown_indices = np.flatnonzero(symbols.values >= self._n_ids)
        characters = [
            chr(code_point)
            for code_point in (symbols.values[unknown_indices] - self._n_ids).tolist()
        ]
        char_bytes = Ragged.of_texts(pa.array(characters, pa.string()))
        widths = np.ones(len(symbols.values), np.int64)
        widths[unknown_indices] = char_bytes.lengths
        expanded = Ragged.of_lengths(np.repeat(symbols.values, widths), widths)
        expanded.values[
            concat_ranges(expanded.offsets[unknown_indices], char_bytes.lengths)
        ] = self._byte_ids[char_bytes.values]
        ids = Ragged(expanded.values, expanded.offsets[symbols.offsets])
        return ids.keep(
            (ids.values != self._library.unk_id())
            | is_group_start(ids.owners, ids.values)
        )
