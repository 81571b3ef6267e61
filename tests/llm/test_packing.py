import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playweave.llm.bin_genetics import Island
from playweave.llm.corpus import vocabulary_path
from playweave.llm.jobs import packed_pieces
from playweave.llm.packing import (
    EvolutionSettings,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from playweave.llm.tokenizing import Vocabulary
from tests.llm.texts import EDGE_CASE_ROWS, deterministic_settings

VOCABULARY_FILE = "byte_bpe_50k.json"


def brute_force_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def assert_contiguous(packed_pdf, capacity):
    for _, pieces in packed_pdf.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()][:-1]
        assert pieces.length.sum() <= capacity


def make_exact_fit_lengths(n):
    """Return lengths that exactly fill `n` bins of 100, three per bin, where best fit is suboptimal."""
    first, second = np.random.default_rng(3).integers(26, 38, size=(2, n))
    return np.concatenate([first, second, 100 - first - second])


@deterministic_settings
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_crossover_and_mutation_produce_valid_packings(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    parent_a, parent_b = (
        island.best_fit(np.full(len(lengths), -1), noise) for noise in (0, 1)
    )
    for packing in (
        parent_a,
        parent_b,
        island.cross(parent_a, parent_b),
        island.mutate(parent_b),
    ):
        loads = np.bincount(packing, lengths)
        assert (
            1 <= loads.min()
            and loads.max() <= 20
            and len(loads) >= island.lower_bound()
        )
    assert island.cost(island.evolve([parent_b, parent_a], 3, 5)[0]) <= island.cost(
        parent_a
    )


def test_genetic_packing_beats_best_fit_decreasing_and_preserves_columns(make_table):
    lengths = make_exact_fit_lengths(60)
    island = Island(lengths, 100, np.random.default_rng(0))
    n_greedy_bins, _ = island.cost(island.best_fit(np.full(len(lengths), -1)))
    pieces = make_table([(n,) for n in lengths.tolist()], "n INT")
    pieces = pieces.withColumn("length", pieces.n)
    packed_pdf = pack_pieces(pieces, 100).toPandas()
    assert_contiguous(packed_pdf, 100)
    assert set(packed_pdf.columns) == {*pieces.columns, "sequence_id"}
    assert sorted(packed_pdf.length) == sorted(lengths)
    assert packed_pdf.sequence_id.nunique() - 60 <= (n_greedy_bins - 60) / 2


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(200, " a" * 255)], []], ids=["odd", "empty"]
)
def test_packed_sequences_preserve_all_tokens(spark, make_documents, rows):
    vocabulary = Vocabulary(spark, vocabulary_path(VOCABULARY_FILE), end_id=2)
    pieces = split_into_pieces(make_documents(rows), vocabulary, 256)
    packed_df = pack_pieces(pieces, 256, EvolutionSettings(pool_size=8))
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        brute_force_chunks(rows, 256)
    )
    assert_contiguous(packed_df.toPandas(), 256)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(None,), (0,), (8,), (9,)], "length INT"), 8)


def test_sample_packing_is_close_to_lower_bound(spark, sample_dir, sample_documents):
    packed_pdf = packed_pieces(spark, sample_dir).toPandas()
    expected = brute_force_chunks(sample_documents.text.items(), 1024)
    assert sorted(packed_pdf.iloc[:, :5].itertuples(index=False)) == sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert_contiguous(packed_pdf, 1024)
    assert packed_pdf.sequence_id.nunique() <= 1.01 * packed_pdf.length.sum() / 1024
