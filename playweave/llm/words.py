"""Vectorized word splitting and hashing over raw text bytes."""

import numpy as np

from playweave.llm.ragged import Ragged, is_group_start, concat_ranges

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def find_words(texts: Ragged, in_word: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the offsets in `texts.values` and lengths of each text's runs of `in_word` bytes."""
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    non_empty = texts.lengths > 0
    first = texts.offsets[:-1][non_empty]
    last = texts.offsets[1:][non_empty] - 1
    is_start[first], is_end[last] = in_word[first], in_word[last]
    starts = np.flatnonzero(is_start)
    return (
        Ragged(starts, starts.searchsorted(texts.offsets)),
        np.flatnonzero(is_end) + 1 - starts,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.astype(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        spans,
        hash_chunks(starts[spans] + chunk_offsets, lengths[spans] - chunk_offsets),
    )
    return hashes


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    Words are split on ASCII whitespace. A text with fewer than `width` words produces one shingle,
    and a text with no words produces none.
    """
    data = texts.values
    starts, lengths = find_words(
        texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    n_words = starts.lengths
    # Zero-pad each text so that a short text's shingle is complete and never spans the next text.
    text_offsets = starts.offsets[:-1] + (width - 1) * np.arange(len(texts))
    word_hashes = np.zeros(len(lengths) + (width - 1) * len(texts), np.uint64)
    word_hashes[concat_ranges(text_offsets, n_words)] = hash_spans(
        data, starts.values, lengths
    )
    window_hashes = word_hashes.copy()
    for step in range(1, width):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes[:-step] += word_hashes[step:]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = Ragged.of_lengths(
        mix64(window_hashes[concat_ranges(text_offsets, n_shingles)]), n_shingles
    )
    for row in shingles:
        row.sort()
    return shingles.keep(is_group_start(shingles.owners, shingles.values))
