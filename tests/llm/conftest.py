import pyarrow.parquet as pq
import pytest

from tests.llm.texts import DOCUMENTS_SCHEMA

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"score kept digest content salt part words keys tile block size item length offset".split(),
    *"text_hash n_words fences threshold host path rule _key _place _computed a.b".split(),
]


@pytest.fixture
def make_table(spark):
    """Return a factory for three-partition DataFrames with extra, conflicting columns."""

    def create_df(rows, schema):
        extra_fields = ", ".join(f"`{name}` STRING" for name in CONFLICTING_COLUMNS)
        extended_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
        return spark.createDataFrame(
            extended_rows, f"{schema}, {extra_fields}"
        ).coalesce(3)

    return create_df


@pytest.fixture
def make_documents(make_table):
    """Return a factory that builds a documents DataFrame from (doc_id, text, ...) rows."""
    return lambda rows: make_table(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").to_pandas().set_index("doc_id")
    )


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return pq.read_table(f"{sample_dir}/labels.parquet").to_pandas().set_index("doc_id")
