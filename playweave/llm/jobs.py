"""Jobs that run each operator on a full table in a data directory, with production settings.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic)
and `pages` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    greatest,
    regexp_extract,
    sha2,
    size,
)

from playweave.llm.corpus import in_fold, read_corpus, vocabulary_path
from playweave.llm.exact_dedup import find_exact_duplicates
from playweave.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    sample_pages,
)
from playweave.llm.jaccard_join import find_near_duplicate_groups
from playweave.llm.language_id import fit_language_model, identify_languages
from playweave.llm.packing import split_into_pieces, pack_pieces
from playweave.llm.quality_rules import BASE_COUNTS, evaluate_quality
from playweave.llm.sentence_pieces import encode_pieces
from playweave.llm.token_shards import TokenStore
from playweave.llm.tokenizing import Vocabulary
from playweave.llm.toxicity import fit_toxicity_model, score_toxicity
from playweave.llm.url_filter import UrlRule, evaluate_urls, url_path
from playweave.operators.joins import lookup_join
from playweave.sources.tables import table_path
from playweave.workspace import job_dir, materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def main_texts(
    spark: SparkSession,
    data_dir: str,
    labelled_path: str | None = None,
    max_examples: int = 2000,
) -> DataFrame:
    """Extract the main text of every page.

    The extractor is trained on up to `max_examples` rows of `html` and `main_text` from
    `labelled_path`. If no path is given, labels are derived from the pages' `<article>` markup.
    """
    pages = read_corpus(spark, data_dir, "pages")
    if labelled_path:
        labelled = spark.read.parquet(labelled_path)
    else:
        labelled = materialize(
            label_by_markup(sample_pages(pages.select("html"), max_examples))
        )
    extracted = extract_main_text(pages, fit_extractor(labelled, max_examples))
    return extracted.select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter are `held_out` from training for evaluation."""
    documents = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels are `held_out` from training.

    `predicted` uses a fixed threshold of 0.7, while `flagged` uses a per-language threshold.
    """
    documents = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    scored = score_toxicity(documents, fit_toxicity_model(documents, labels))
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained copy and the size of each document's exact-duplicate group."""
    duplicates = find_exact_duplicates(read_corpus(spark, data_dir, "documents"))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, and evaluate it against its group."""
    verdicts = evaluate_quality(read_corpus(spark, data_dir, "documents"))
    outliers = array_join("outliers", " ").alias("outliers")
    return verdicts.select("doc_id", *BASE_COUNTS, "base_failed", "kept", outliers)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL using `URL_RULES`, falling back to host reputation.

    A page whose file name is the id of a labelled document takes that document's labels, and counts
    as bad if the document is toxic or low quality. All other pages are unlabelled.
    """
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        "doc_id IS NOT NULL"
    )
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    url_doc_id = regexp_extract(url_path(), r"/(\d+)(\.\w+|/)?\z", 1).try_cast("long")
    outcomes = lookup_join(
        pages.select("url", url_doc_id.alias("doc_id")),
        labels.groupBy("doc_id").agg(F.max(is_bad).alias("is_bad")),
        "doc_id",
    )
    return evaluate_urls(pages, outcomes, URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the SentencePiece model, and hash both results."""
    model_path = vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = encode_pieces(
        read_corpus(spark, data_dir, "documents"), model_path, round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("ARRAY<STRING>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and read back every document's location and checksum."""
    vocabulary = Vocabulary(
        spark, vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    store_dir = f"{job_dir(spark, output_dir, 'token-store')}/tokens"
    store = TokenStore.write(
        read_corpus(spark, data_dir, "documents"), vocabulary, store_dir
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split every document into pieces and pack them into sequences of at most 1,024 tokens."""
    return packing_plan(read_corpus(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document piece, with token ids replaced by a checksum."""
    path = vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = split_into_pieces(
        documents, Vocabulary(documents.sparkSession, path, end_id=2)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
