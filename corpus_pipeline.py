"""Pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return the `documents` schema. Null and empty texts are dropped in the first stage and
duplicate rows in the third. All five stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from playweave.llm.corpus import read_corpus
from playweave.llm.exact_dedup import drop_exact_duplicates
from playweave.llm.jaccard_join import drop_near_duplicates
from playweave.llm.jobs import packing_plan
from playweave.llm.language_id import drop_unidentified, fit_language_model
from playweave.llm.quality_rules import drop_low_quality
from playweave.sources.tables import table_path, write_table
from playweave.workspace import job_dir, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one of the corpus languages, and populate `lang`."""
    return drop_unidentified(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and outlier bounds for their language and source."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 1,024 tokens."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`. Each writes `<name>.parquet`, which the next one reads."""
    pipeline_dir = job_dir(spark, output_dir, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), table_path(pipeline_dir, name)
            )
    return docs
