import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from playweave.operators.vector_block import MATCH_SCHEMA, VectorBlock
from playweave.operators.vector_search import VectorIndex
from tests.support import rows


def make_edge_case_vectors(rng, n, rank):
    """Return vectors by ID with long-tailed norms, some zero vectors and about a third identical."""
    vectors = (rng.normal(size=(n, rank)) * rng.lognormal(size=(n, 1))).astype(
        np.float32
    )
    vectors[rng.random(n) < 1 / 3] = vectors[0] * 4
    vectors[rng.random(n) < 0.1] = 0
    ids = rng.permutation(n) * 2**33 - 2**35
    return dict(zip(ids.tolist(), vectors.astype(float)))


def make_edge_case_search(seed, n_queries, n_items, rank):
    rng = np.random.default_rng(seed)
    queries = make_edge_case_vectors(rng, n_queries, rank)
    items = make_edge_case_vectors(rng, n_items, rank)
    k_by_query = {
        query_id: int(rng.choice([1, 5, 70, 10 * n_items])) for query_id in queries
    }
    exclusion_rates = {query_id: rng.choice([0, 0.02, 0.9, 1]) for query_id in queries}
    excluded = {
        query_id: [item for item in items if rng.random() < exclusion_rates[query_id]]
        for query_id in queries
    }
    return queries, items, k_by_query, excluded


def brute_force_search(queries, items, k_by_query, excluded):
    ids = np.array(list(items))
    matrix = np.array(list(items.values()))
    matches = []
    for query_id, vector in queries.items():
        scores = sum(matrix[:, i] * value for i, value in enumerate(vector))
        order = np.lexsort((ids, -scores))
        top_indices = order[~np.isin(ids[order], excluded.get(query_id, []))][
            : k_by_query[query_id]
        ]
        matches += [
            (query_id, position, ids[i], scores[i])
            for position, i in enumerate(top_indices)
        ]
    return sorted(matches)


def make_vector_table(id_col, vectors, **columns):
    extra_columns = {name: list(values.values()) for name, values in columns.items()}
    return pa.table(
        {id_col: list(vectors), "features": list(vectors.values()), **extra_columns}
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 30),
    st.integers(1, 3000),
    st.sampled_from([1, 3, 20]),
)
def test_block_search_matches_brute_force_exactly(seed, n_queries, n_items, rank):
    queries, items, k_by_query, excluded = make_edge_case_search(
        seed, n_queries, n_items, rank
    )
    batch = (
        make_vector_table(
            "query_id",
            queries,
            wanted=k_by_query,
            floor=dict.fromkeys(queries, -np.inf),
        )
        .append_column(
            "excluded", pa.array(list(excluded.values()), pa.list_(pa.int64()))
        )
        .to_batches()[0]
    )
    match_batches = VectorBlock.of(make_vector_table("item_id", items), rank).search(
        batch
    )
    matches = pa.Table.from_batches(match_batches, MATCH_SCHEMA).drop_columns("wanted")
    assert sorted(rows(matches)) == brute_force_search(
        queries, items, k_by_query, excluded
    )


@pytest.mark.parametrize("block_size", [37, 10_000])
@pytest.mark.parametrize("same_length", [True, False])
def test_index_search_matches_brute_force_for_any_block_size(
    spark, monkeypatch, block_size, same_length
):
    monkeypatch.setattr("playweave.operators.vector_search._TASK_LOAD", 1000)
    queries, items, k_by_query, excluded = make_edge_case_search(3, 60, 400, 4)
    k_by_query = dict.fromkeys(queries, 6) if same_length else k_by_query
    excluded_pairs = [
        (query_id, item)
        for query_id, item_ids in excluded.items()
        for item in [*item_ids, 12345]
    ]
    index = VectorIndex(
        spark.createDataFrame(make_vector_table("item_id", items)), 4, block_size
    )
    matches = index.search(
        spark.createDataFrame(make_vector_table("query_id", queries, k=k_by_query)),
        6 if same_length else col("k"),
        spark.createDataFrame(excluded_pairs, "query_id BIGINT, item_id BIGINT"),
    )
    assert sorted(matches.collect()) == brute_force_search(
        queries, items, k_by_query, excluded
    )
