"""Cache token ids per word to avoid tokenizing repeated words again."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from playweave.llm.ragged import Ragged, concat_ranges
from playweave.llm.words import hash_spans

_SLOT_DTYPE = np.dtype([("hash", np.uint64), ("start", np.int32), ("length", np.int32)])


class WordCache:
    """A direct-mapped cache of the token ids returned by `encode_words`. Uses 64 MB by default.

    Each word is keyed by a 64-bit hash, which also determines its slot. A new word evicts the
    slot's previous entry, and the whole cache is cleared when the id buffer is full.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Ragged],
        n_slots: int = 1 << 21,
        n_ids: int = 1 << 23,
    ) -> None:
        self._encode_words = encode_words
        self._slots = np.zeros(n_slots, _SLOT_DTYPE)
        self._ids = np.empty(n_ids, np.int32)
        self._n_used = 0

    def encode(self, texts: Ragged, is_word_start: np.ndarray) -> Ragged:
        """Return each text's 32-bit token ids, splitting before bytes marked in `is_word_start`."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        words = Ragged(texts.values, np.flatnonzero(is_boundary))
        ids = self._ids_of(words)
        return Ragged(
            ids.values, ids.offsets[words.offsets.searchsorted(texts.offsets)]
        )

    def _ids_of(self, words: Ragged) -> Ragged:
        hashes = hash_spans(words.values, words.offsets[:-1], words.lengths)
        entries = self._slots.take(self._slot_of(hashes))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_words = (
            words.take(misses[first_idx]).to_binary().cast(pa.string()).to_numpy(False)
        )
        new_ids = self._encode_words(new_words.tolist())

        new_entries = np.empty(len(new_words), _SLOT_DTYPE)
        new_entries["hash"], new_entries["length"] = new_hashes, new_ids.lengths
        new_entries["start"] = self._n_used + new_ids.offsets[:-1]
        entries.put(misses, new_entries.take(inverse))
        buffer = self._ids
        end = self._n_used + len(new_ids.values)
        if end <= len(buffer):
            buffer[self._n_used : end] = new_ids.values
            self._slots.put(self._slot_of(new_hashes), new_entries)
            self._n_used = end
        else:
            buffer = np.concatenate([buffer[: self._n_used], new_ids.values])
            self._slots, self._n_used = np.zeros(len(self._slots), _SLOT_DTYPE), 0
        lengths = entries["length"].astype(np.int64)
        return Ragged.of_lengths(
            buffer.take(concat_ranges(entries["start"], lengths)), lengths
        )

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * len(self._slots) >> 32).view(np.int64)
