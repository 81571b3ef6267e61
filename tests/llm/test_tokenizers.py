"""Compare word-level encoding with the reference libraries' full-text encoding."""

import json
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playweave.llm.corpus import vocabulary_path
from playweave.llm.jobs import sentence_piece_digests
from playweave.llm.ragged import Ragged
from playweave.llm.sentence_pieces import (
    BpeWordEncoder,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from playweave.llm.tokenizing import TextEncoder
from playweave.llm.word_cache import WordCache
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    mixed_texts,
    make_prose,
    deterministic_settings,
)

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


@cache
def encoders(name):
    tokenizer_json = Path(vocabulary_path(name)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@cache
def piece_codecs():
    model = Path(vocabulary_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@deterministic_settings
@given(st.lists(mixed_texts, max_size=8))
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    encoder, reference = encoders(name)
    actual = encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(encoders("byte_bpe_50k.json")[1].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config = json.dumps(config)
    text = "One, two.\nThree"
    actual = TextEncoder(config).encode(pa.array([text])).values.tolist()
    assert actual == Tokenizer.from_str(config).encode(text).ids


def test_word_cache_stays_correct_after_eviction():
    def encode_code_points(words):
        return Ragged.of_lengths(
            np.int32([*map(ord, "".join(words))]), [*map(len, words)]
        )

    small_cache = WordCache(encode_code_points, n_slots=16, n_ids=200)
    for seed in range(60):
        text = Ragged.of_texts(pa.array([make_prose(seed % 9, seed)]))
        assert (
            small_cache.encode(text, text.values == ord(" ")).values.tolist()
            == text.values.tolist()
        )


@deterministic_settings
@given(st.lists(mixed_texts | st.text("abe. ", min_size=30, max_size=200), max_size=8))
def test_bpe_merges_match_sentencepiece(texts):
    codec, reference = piece_codecs()
    texts += [text.replace(" ", "") for text in texts] + [" " * (7 * len(texts))]
    actual = codec.encode(pa.array(texts), add_end=False).to_lists().to_pylist()
    assert actual == [reference.encode(text) for text in texts]


def test_encode_checked_raises_on_sentencepiece_mismatch(monkeypatch):
    encoder = BpeWordEncoder(
        Path(vocabulary_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )
    monkeypatch.setattr(encoder, "_merge_side_by_side", lambda symbols: symbols.lengths)
    with pytest.raises(ValueError, match="unmerged"):
        encoder.encode_checked(["a", "unmerged"])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_sentencepiece_round_trip_is_lossless(make_documents, rows):
    path = vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    reference = piece_codecs()[1]
    actual = decode_pieces(encode_pieces(make_documents(rows), path), path).collect()
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, (*reference.encode(text or ""), 2), text or "")
        for doc_id, text in rows
    )


def test_decoding_null_and_malformed_ids_matches_sentencepiece(spark):
    # The last list is synthetic: an incomplete UTF-8 sequence followed by the unknown token ID.
    df = spark.createDataFrame([(None,), ([],), ([229, 0],)], "ids ARRAY<INT>")
    actual = [
        row.decoded
        for row in decode_pieces(
            df, vocabulary_path(SENTENCEPIECE_MODEL_FILE)
        ).collect()
    ]
    assert actual == ["", "", piece_codecs()[1].decode([229, 0])]


def test_sample_digests_match_sentencepiece(spark, sample_dir, sample_documents):
    reference, expected = piece_codecs()[1], []
    for doc_id, text in sample_documents.text.items():
        ids = reference.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), reference.decode(ids))
        expected.append(
            (doc_id, len(ids), *(sha256(x.encode()).hexdigest() for x in hash_inputs))
        )
    assert sorted(sentence_piece_digests(spark, sample_dir).collect()) == sorted(
        expected
    )
