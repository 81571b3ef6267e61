"""Corpus table helpers and column expressions shared by several operators."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    desc,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from playweave.llm.batches import unique_column_name
from playweave.sources.files import resolve_hadoop_path
from playweave.sources.tables import table_path

# A file below this size usually has one row group, so a single task would read all of it.
_SMALL_FILE_BYTES = 64 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Repartition a single small file, as its rows are costly to process."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() < _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder holding {name}."
        )
    return os.path.join(directory, name)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def text_hash() -> Column:
    """Return a `text_hash` column that distinguishes rows with duplicate or null ids."""
    return xxhash64(text_or_empty()).alias("text_hash")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, cast to long, and `text`, with nulls replaced by empty strings."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the equivalent but much faster `lower` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def balanced_sample(
    examples: DataFrame, label: str, n: int, keys: list[str]
) -> DataFrame:
    """Sample at most `n` rows, stratified about equally across `label` values with enough rows.

    Rows are selected and ordered by `draw`, a hash of `keys`, so the sample does not depend on the
    table's physical layout. Only label counts are aggregated; the input rows are not shuffled.
    """
    counts = examples.groupBy(label).count().orderBy(desc("count"), label).take(n)
    fractions = (
        when(col(label) == value, n / len(counts) / count) for value, count in counts
    )
    hashed = examples.withColumn("draw", shiftrightunsigned(xxhash64(*keys), 1))
    sampled = hashed.filter(col("draw") / 2.0**63 < coalesce(*fractions, lit(0.0)))
    return sampled.orderBy("draw", label).limit(n)


def select_representative_rows(
    documents: DataFrame, keys: DataFrame, content: Column
) -> DataFrame:
    """Return one full row for each (id, `content`) pair in the two-column DataFrame `keys`.

    If several rows match, keep the one whose text sorts first. The text is shuffled only once.
    """
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "place")
    # Use a string join key: struct keys that differ in nullability need a cast and another shuffle.
    join_keys = keys.select(concat_ws(":", *keys.columns).alias(key_col))
    return (
        documents.withColumn(key_col, concat_ws(":", "doc_id", content))
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy("text"))
        )
        .filter(col(rank_col) == 1)
        .join(join_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
