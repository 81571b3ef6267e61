"""Test that exact search keeps scans, memory and data transfer small relative to the catalogue."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playweave.functions.vectors import from_matrix
from playweave.operators import taste_map, vector_block
from playweave.operators.vector_block import MATCH_SCHEMA, VectorBlock
from playweave.operators.vector_search import VectorIndex, max_vectors_per_block
from tests.support import rows
from tests.test_vector_search import brute_force_search


def make_clustered_vectors(n, rank, seed):
    rng = np.random.default_rng(seed)
    centers = np.random.default_rng(0).normal(size=(30, rank))
    return centers[rng.integers(30, size=n)] + rng.normal(size=(n, rank)) / 10


def make_vector_table(id_col, matrix):
    return pa.table({id_col: np.arange(len(matrix)), "features": from_matrix(matrix)})


def best(block, queries, k):
    table = make_vector_table("query_id", queries)
    n = len(queries)
    table = table.append_column("wanted", [[k] * n]).append_column(
        "floor", [[-np.inf] * n]
    )
    table = table.append_column("excluded", pa.array([[]] * n, pa.list_(pa.int64())))
    matches = pa.Table.from_batches(block.search(table.to_batches()[0]), MATCH_SCHEMA)
    return sorted(rows(matches.drop_columns("wanted")))


def measure_cone_scan_fraction(monkeypatch, queries, items):
    scan_masks, may_reach = [], vector_block.may_reach

    def spy_may_reach(*args):
        for scan_mask in may_reach(*args):
            scan_masks.append(scan_mask)
            yield scan_mask

    monkeypatch.setattr(vector_block, "may_reach", spy_may_reach)
    block = VectorBlock.of(make_vector_table("item_id", items), items.shape[1])
    k_by_query = dict.fromkeys(range(len(queries)), 12)
    expected = brute_force_search(
        dict(enumerate(queries)), dict(enumerate(items)), k_by_query, {}
    )
    assert best(block, queries, 12) == expected
    return np.concatenate(scan_masks).mean()


def test_search_prunes_distant_clusters_without_losing_matches(monkeypatch):
    queries = np.vstack(
        [
            make_clustered_vectors(80, 10, 1),
            np.random.default_rng(3).normal(size=(20, 10)),
        ]
    )
    assert (
        measure_cone_scan_fraction(
            monkeypatch, queries, make_clustered_vectors(40_000, 10, 2)
        )
        < 0.3
    )


def test_head_matches_are_final_when_no_remaining_item_can_enter_top_k(spark):
    items = make_vector_table(
        "item_id", np.array([[9.0, 0], [8, 0], [7, 1], [0, 2], [0, 1.5]])
    )
    queries = spark.createDataFrame(make_vector_table("query_id", np.eye(2)))
    index = VectorIndex(spark.createDataFrame(items), 2, block_size=4)
    matches = index._search_head(queries.selectExpr("*", "2L AS wanted"), None, 1.5)
    expected = [(0, 0, True), (0, 1, True), (1, 2, False), (1, 3, False)]
    assert rows(matches.select("query_id", "item_id", "is_final")) == expected
    assert [row[2] for row in rows(index.search(queries, 2))] == [0, 1, 3, 4]


@pytest.mark.parametrize("rank", [2, 20])
def test_full_block_build_and_search_use_bounded_memory(rank):
    items = make_vector_table(
        "item_id",
        make_clustered_vectors(max_vectors_per_block(rank), rank, 1).astype(np.float32),
    )
    tracemalloc.start()
    try:
        assert (
            len(
                best(
                    VectorBlock.of(items, rank), make_clustered_vectors(200, rank, 2), 5
                )
            )
            == 1000
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 60_000_000


def test_index_collects_only_first_block(spark, monkeypatch):
    items = spark.createDataFrame(
        make_vector_table("item_id", make_clustered_vectors(300, 3, 1))
    )
    collected, to_arrow = [], type(items).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(items), "toArrow", spy_to_arrow)
    VectorIndex(items, 3, block_size=100)
    assert [table.shape for table in collected] == [(100, 2)]


def test_search_prunes_vectors_with_equal_norms(monkeypatch):
    items = make_clustered_vectors(40_000, 10, 2)
    items /= np.linalg.norm(items, axis=1, keepdims=True)
    assert measure_cone_scan_fraction(monkeypatch, items[:100], items) < 0.2


def test_unit_vector_queries_probe_only_nearby_blocks(spark, monkeypatch):
    unit_vectors = make_clustered_vectors(12_000, 10, 2)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    probe_counts = []
    search_blocks = VectorIndex._search_blocks

    def spy_search_blocks(index, probes, *args):
        probe_counts.append(probes.count())
        return search_blocks(index, probes, *args)

    monkeypatch.setattr(VectorIndex, "_search_blocks", spy_search_blocks)
    index = VectorIndex(
        spark.createDataFrame(make_vector_table("item_id", unit_vectors)),
        10,
        block_size=2000,
    )
    matches = index.search(
        spark.createDataFrame(make_vector_table("query_id", unit_vectors[:3000])), 3
    )
    queries = dict(enumerate(unit_vectors[:3000]))
    items = dict(enumerate(unit_vectors))
    assert sorted(matches.collect()) == brute_force_search(
        queries, items, dict.fromkeys(queries, 3), {}
    )
    assert probe_counts[0] < 0.6 * 5 * len(queries)


def test_tsne_reuses_matrices_across_iterations():
    unit_vectors = make_clustered_vectors(400, 10, 2)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    tracemalloc.start()
    try:
        assert np.abs(taste_map._run_tsne(unit_vectors)).max() == 1
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3.5 * 8 * len(unit_vectors) ** 2


def test_finding_unresolved_queries_uses_one_python_worker_per_task(spark, capsys):
    index = VectorIndex(
        spark.createDataFrame(
            make_vector_table("item_id", make_clustered_vectors(40, 2, 1))
        ),
        2,
        8,
    )
    queries = spark.range(3).selectExpr(
        "id AS query_id", "array(1D, id) features", "9L AS wanted"
    )
    head_matches = spark.createDataFrame(index._search_head(queries, None).toArrow())
    unresolved_queries = index._unsettled(queries, head_matches)
    unresolved_queries.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert rows(unresolved_queries.select("query_id", "last_block")) == [
        (0, 4),
        (1, 4),
        (2, 4),
    ]


def test_search_with_large_exclusion_lists_uses_bounded_memory():
    items = make_clustered_vectors(max_vectors_per_block(20), 20, 1).astype(np.float32)
    queries = make_clustered_vectors(8, 20, 2)
    batches = make_vector_table("item_id", items).to_batches(max_chunksize=10_000)
    block = VectorBlock.of(pa.Table.from_batches(batches), 20)
    n_excluded = 200_000
    table = make_vector_table("query_id", queries).append_column("wanted", [[5] * 8])
    table = table.append_column("floor", [[-np.inf] * 8])
    table = table.append_column(
        "excluded", from_matrix(np.tile(np.arange(n_excluded), (8, 1)))
    )
    tracemalloc.start()
    try:
        matches = pa.Table.from_batches(
            block.search(table.to_batches()[0]), MATCH_SCHEMA
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    candidates = dict(enumerate(items[n_excluded:].astype(float), n_excluded))
    expected = brute_force_search(
        dict(enumerate(queries)), candidates, dict.fromkeys(range(8), 5), {}
    )
    assert rows(matches.drop_columns("wanted")) == expected
    assert peak_bytes < 30_000_000
