import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from playweave.llm.corpus import vocabulary_path
from playweave.llm.jobs import stored_token_digests
from playweave.llm.token_shards import Shard, TokenStore
from playweave.llm.tokenizing import Vocabulary
from playweave.llm.wavelet_matrix import WaveletMatrix
from tests.llm.texts import EDGE_CASE_ROWS

VOCABULARY_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))
    return lambda text: np.uint32(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, vocabulary_path(VOCABULARY_FILE), end_id=1)


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 2**16, 150_001])
@pytest.mark.parametrize("n_ids", [1, 2, 256, 49_408, 2**20])
def test_wavelet_matrix_queries_match_numpy(length, n_ids):
    rng = np.random.default_rng(length)
    ids = n_ids - 1 - rng.zipf(1.2, length) % n_ids
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)[::-7]), ids[::-7])
    for token in [*ids[:3].tolist(), 0, -1, 2 * n_ids]:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == (ids == token).sum()
        start, end = length // 3, length // 2
        assert matrix.count(token, start, end) == (ids[start:end] == token).sum()


def test_rejects_corrupted_shard():
    ids = np.random.default_rng(0).integers(50_000, size=5000)
    content = bytearray(
        Shard(pa.array([1]), np.array([5000]), WaveletMatrix.of(ids)).to_bytes()
    )
    # Flip one bit to simulate corruption.
    content[len(content) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))


def test_store_round_trips_and_searches_all_rows(
    spark, make_documents, vocabulary, ids_of, out
):
    store_dir = f"{out}/with space"
    TokenStore.write(
        make_documents(EDGE_CASE_ROWS), vocabulary, store_dir, shard_tokens=100
    )
    # Simulate a partial file left by a failed task.
    Path(store_dir, "000000-0000-lost.wavelet.zst").write_bytes(b"half a file")
    store = TokenStore(spark, store_dir)
    stored = sorted(store.documents().collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, row.ids) for row in stored) == Counter(
        (doc_id, ids_of(text).tobytes()) for doc_id, text in EDGE_CASE_ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in stored] == [None, None, *non_null_ids]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]

    all_tokens = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    token_slice = store.tokens(5, len(all_tokens) + 9).toArrow().sort_by("position")
    assert np.array_equal(token_slice["token"], all_tokens[5:])
    most_common_token = int(np.bincount(all_tokens).argmax())
    counts = {
        token: (all_tokens == token).sum() for token in (1, most_common_token, 10**6)
    }
    assert dict(store.counts([*counts, 1]).collect()) == counts
    eos_occurrences = [
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in stored
    ]
    assert sorted(store.occurrences(1).collect()) == eos_occurrences
    assert sum(path.stat().st_size for path in Path(store_dir).glob("*.zst")) < 2 * len(
        all_tokens
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(
    make_documents, vocabulary, out
):
    assert TokenStore.write(make_documents([]), vocabulary, out).documents().isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(make_documents([(1, "text")]), vocabulary, out)


def test_sample_digests_match_reference_tokenizer(
    spark, sample_dir, sample_documents, ids_of
):
    expected, start = [], 0
    for doc_id, ids in sample_documents.text.sort_index().map(ids_of).items():
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_token_digests(spark, sample_dir).collect()) == expected
