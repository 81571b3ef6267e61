"""Tests for the corpus pipeline and the jobs that have a plain SQL equivalent."""

import duckdb
import pytest

import corpus_pipeline
from playweave.llm import jobs
from playweave.plain_sql import plain_sql
from playweave.workspace import materialize
from tests.llm.texts import make_prose
from tests.support import assert_same_rows


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.near_duplicates])
def test_job_matches_plain_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(plain_sql(job)).to_arrow_table()
    actual = job(spark, sample_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_each_stage_drops_only_expected_rows(spark, make_documents):
    valid_rows = [
        (i, make_prose(i, 80, language), language)
        for i, language in enumerate(["en", "de"] * 30)
    ]
    valid_rows += [(60, make_prose(60, 20_000), None), (None, make_prose(61, 80), "en")]
    dropped_by_stage = {
        "language_id": [(100, None, "en"), (101, "", "en"), (102, "1 2 3 " * 40, "en")],
        "quality_rules": [
            (110, make_prose(1, 9), "en"),
            (111, make_prose(2, 80).replace(" ", "## "), "en"),
        ],
        "exact_dedup": [(-1, valid_rows[0][1].capitalize(), "en"), valid_rows[1]],
        "jaccard_join": [(130, f"{valid_rows[2][1]} onward", "en")],
    }
    remaining = valid_rows + [row for rows in dropped_by_stage.values() for row in rows]
    documents = df = make_documents(remaining)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, ""))
        for row in dropped_by_stage[name]:
            remaining.remove(row)
        assert df.columns == documents.columns
        assert sorted(row.text for row in df.collect()) == sorted(
            row[1] for row in remaining
        )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, df, "")
    assert {row.doc_id for row in packed_df.collect()} == {row[0] for row in valid_rows}


def test_pipeline_handles_empty_corpus(spark, make_documents, out):
    make_documents([]).write.parquet(f"{out}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, out)
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
