"""Encode text as token ids using a `tokenizers` vocabulary file."""

import string
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playweave.llm.batches import cache_per_worker, iter_text_slices
from playweave.llm.ragged import Ragged
from playweave.llm.word_cache import WordCache

# Per-word encoding is enabled only if it matches whole-text encoding on this text.
_PROBE_TEXT = "In the end,  it's of the 12 345 \n New York.\n\nA\t cafés …  x_y(z) Ωμέγα 東京 . a b c "
_WORDS_PER_CALL = 256


class Vocabulary:
    """A tokenizer and its end-of-document id. The vocabulary file is only needed on the driver."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        self._encoder = cache_per_worker(
            spark, TextEncoder, Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield batch slices with the untruncated token ids of each `text`, followed by `end_id`.

        No other special tokens are added. Null text is encoded as just `end_id`.
        """
        for batch in iter_text_slices(batches):
            yield batch, self._encoder().encode(batch["text"]).append(self._end_id)


class TextEncoder:
    """Reproduces whole-text tokenization while calling the tokenizer only for uncached words."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = self._tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._is_mark = np.zeros(256, bool)
        self._is_mark[
            [ord(char) for char in string.punctuation if char not in added_chars]
        ] = True
        self._cache = WordCache(self._encode_words)
        self._by_word = not any(map(str.isspace, added_chars))
        probe_ids = self.encode(pa.array([_PROBE_TEXT])).values.tolist()
        self._by_word &= (
            probe_ids == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        text_bytes = Ragged.of_texts(texts)
        return self._cache.encode(
            text_bytes, self._starts_word(text_bytes) & self._by_word
        )

    def _starts_word(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the word boundaries that no token can span.

        Boundaries fall before the last space or line feed preceding a visible character, after that
        line feed, and before a punctuation mark that follows a letter.
        """
        byte = texts.values[:-1]
        next_byte = texts.values[1:]
        # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
        next_visible = (
            (next_byte > 0x20)
            & (next_byte != 0xC2)
            & ((next_byte < 0xE1) | (next_byte > 0xE3))
        )
        next_visible[
            texts.offsets[(texts.offsets > 0) & (texts.offsets <= len(byte))] - 1
        ] = False
        is_start = np.zeros(len(texts.values), bool)
        is_start[:-1] = next_visible & ((byte == ord(" ")) | (byte == ord("\n")))
        is_start[1:] |= next_visible & (byte == ord("\n"))
        is_letter = (texts.values | 0x20) - np.uint8(ord("a")) < 26
        word_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (next_byte > 0x20)) + 1
        )
        is_start[word_ends] = self._is_mark[texts.values[word_ends]]
        return is_start

    def _encode_words(self, words: list[str]) -> Ragged:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            np.add.at(lengths[start:], np.array(encoding.word_ids, np.intp), 1)
        return Ragged.of_lengths(np.fromiter(chain(*ids), np.int32), lengths)
