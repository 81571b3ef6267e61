from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, length, when

from playweave.llm import exact_dedup
from playweave.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from playweave.workspace import materialize
from tests.llm.texts import EDGE_CASE_ROWS, lower_ascii


def brute_force_duplicates(rows):
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if lower_ascii(other_text) == lower_ascii(text)
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        digest = sha256(lower_ascii(text).encode()).hexdigest()
        yield doc_id, keep_id, len(group), doc_id == keep_id, digest


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_duplicate_groups_match_brute_force(make_documents, rows):
    actual = find_exact_duplicates(make_documents(rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_duplicates(rows))


@pytest.mark.parametrize("hot_copies", [1, 10**9], ids=["many salts", "one salt"])
def test_hash_collisions_do_not_merge_distinct_texts(make_documents, hot_copies):
    rows = [(i, f"Text {i % 7}") for i in range(60)]
    actual = find_exact_duplicates(make_documents(rows), length, hot_copies).collect()
    assert {row[:4] for row in actual} == {
        row[:4] for row in brute_force_duplicates(rows)
    }


def test_dedup_keeps_one_full_row_per_group(make_documents):
    documents = make_documents(EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(documents)
    expected = {
        (keep_id, lower_ascii(text))
        for (_, text), (_, keep_id, *_) in zip(
            EDGE_CASE_ROWS, brute_force_duplicates(EDGE_CASE_ROWS)
        )
    }
    actual = deduped_df.collect()
    assert deduped_df.columns == documents.columns and set(actual) <= set(
        documents.collect()
    )
    assert Counter((row.doc_id, lower_ascii(row.text)) for row in actual) == Counter(
        expected
    )


def test_only_hot_keys_are_salted_and_reshuffled(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    text = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    documents = (
        spark.range(9000, numPartitions=12).select("id", text).toDF("doc_id", "text")
    )
    duplicates_df = find_exact_duplicates(documents)
    assert duplicates_df.filter("keep_id = 8997 AND group_size = 3000").count() == 3000
    assert duplicates_df.filter("kept").count() == 6001
    assert (
        materialized_dfs[-1].dropna().select("content", "group_size").collect()
        == [("hot", 750)] * 4
    )
