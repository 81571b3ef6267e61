"""Score toxicity with a convolutional network over hashed words.

Each word is embedded using its full hash and the hashes of its byte prefixes, so the model
generalizes to unseen inflections. Global max pooling lets a single passage flag a long document.
Scores depend only on the text; decision thresholds are calibrated per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    lit,
    octet_length,
    when,
)

from playweave.llm.batches import add_computed_columns, iter_slices, iter_text_slices
from playweave.llm.convnet import ConvNet
from playweave.llm.corpus import balanced_sample, text_hash, text_or_empty
from playweave.llm.ragged import Ragged
from playweave.llm.words import find_words, hash_spans
from playweave.operators.joins import lookup_join
from playweave.workspace import materialize, release

# Lookup table of word bytes: ASCII letters, digits and all non-ASCII bytes.
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
_UNICODE_SEPARATOR_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_STEM_BYTES = (4, 6)
_NUM_FOLDS = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Network architecture, training sample limits and threshold calibration settings.

    The sample has at most `max_examples` untruncated texts of up to `max_example_bytes`, and is
    class-balanced if there are enough toxic examples. A language's threshold is the lowest value,
    at least `min_threshold`, whose false positive rate on all its clean-labelled texts is at most
    `false_alarm_rate`. Languages with fewer than `min_calibration` clean texts use the threshold
    pooled across all languages.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 4
    max_examples: int = 8000
    max_example_bytes: int = 32768
    steps: int = 300
    false_alarm_rate: float = 0.01
    min_threshold: float = 0.5
    min_calibration: int = 50
    seed: int = 0


@dataclass(frozen=True)
class WordNetwork:
    """A network and its vocabulary of hashes. Out-of-vocabulary hashes are treated as padding."""

    hashes: np.ndarray
    network: ConvNet

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def symbols(self, words: Ragged) -> Ragged:
        """Map word hashes to embedding indices."""
        indices = self._index.get_indexer(words.values.ravel()).astype(np.int32) + 1
        return Ragged(indices.reshape(words.values.shape), words.offsets)

    def score(self, words: Ragged) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        scores = self.network.predict(self.symbols(words))[:, 1]
        return scores.astype(float) * (words.lengths > 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer and its thresholds. `scorer` is None if either class had no examples."""

    scorer: WordNetwork | None
    thresholds: dict[str, float]
    default_threshold: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the `documents` labelled 0 or 1 in `labels.toxic`.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. Only training uses a
    sample: thresholds are calibrated on every row labelled clean, regardless of length, each scored
    by a network that was not trained on its text.
    """
    deduped_labels = materialize(_deduplicate_labels(documents, labels))
    sample = _sample_examples(documents, deduped_labels, settings)
    words = _hash_words(sample["text"].combine_chunks())
    sample = sample.drop_columns("text").filter(words.lengths > 0)
    words, targets = (
        words.take(np.flatnonzero(words.lengths)),
        sample["toxic"].to_numpy(),
    )
    scorer = _fit_network(words, targets, settings)
    if scorer is None:
        release(deduped_labels)
        return ToxicityModel(None, {}, settings.min_threshold)

    # Assign folds by text hash so that duplicate texts cannot leak across folds.
    codes, train_hashes = pd.factorize(sample["text_hash"].to_numpy())
    train_splits = (
        np.flatnonzero(codes % _NUM_FOLDS != fold) for fold in range(_NUM_FOLDS)
    )
    fold_scorers = [
        _fit_network(words.take(rows), targets[rows], settings) for rows in train_splits
    ]

    clean_ids = deduped_labels.where("toxic = 0").select("doc_id")
    clean_docs = lookup_join(
        documents.select("doc_id", "text", "lang"), clean_ids, "doc_id", "left_semi"
    )
    histogram = materialize(
        _build_score_histogram(
            _score_out_of_fold(clean_docs, scorer, fold_scorers, train_hashes), settings
        )
    )
    lang_thresholds = _compute_thresholds(
        histogram.where("lang IS NOT NULL"), settings, settings.min_calibration
    )
    pooled_thresholds = _compute_thresholds(
        histogram.withColumn("lang", lit("all")), settings, 1
    )
    release(deduped_labels, histogram)
    return ToxicityModel(scorer, lang_thresholds, pooled_thresholds["all"])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the `score` of each full `text`, the `threshold` for its `lang`, and `flagged`.

    Scores at or above the threshold are flagged. Text that is null or has no words scores 0, as
    does all text if the model had no toxic or no clean examples. Null and unseen languages use the
    default threshold.
    """

    def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
        scores = (
            model.scorer.score(_hash_words(texts))
            if model.scorer
            else np.zeros(len(texts))
        )
        return {"score": scores}

    lang_thresholds = (
        when(col("lang") == lang, value) for lang, value in model.thresholds.items()
    )
    return (
        add_computed_columns(documents, text_or_empty(), "score DOUBLE", score_texts)
        .withColumn(
            "threshold", coalesce(*lang_thresholds, lit(model.default_threshold))
        )
        .withColumn("flagged", col("score") >= col("threshold"))
    )


def _deduplicate_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row of `doc_id` and `toxic` per labelled document."""
    return (
        labels.select("doc_id", col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Collect training examples, sampling and broadcasting the labels to avoid shuffling text."""
    sampled_labels = materialize(
        balanced_sample(labels, "toxic", settings.max_examples, ["doc_id"])
    )
    return (
        documents.select("doc_id", "text")
        .where(octet_length("text") <= settings.max_example_bytes)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text_hash", text_hash())
        .orderBy("draw", "text")
        .limit(settings.max_examples)
        .toArrow()
    )


def _score_out_of_fold(
    documents: DataFrame,
    scorer: WordNetwork,
    fold_scorers: list[WordNetwork | None],
    train_hashes: np.ndarray,
) -> DataFrame:
    """Return each row's `lang` and its `score` from a network that was not trained on its text.

    `train_hashes` identifies the texts that `scorer` was trained on. They are assigned to folds
    round-robin, and each of the `fold_scorers` was trained with its fold held out.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(train_hashes)
        for batch in iter_text_slices(batches):
            codes = index.get_indexer(batch["text_hash"].to_numpy())
            folds = np.where(codes >= 0, codes % len(fold_scorers), len(fold_scorers))
            words = _hash_words(batch["text"])
            scores = np.zeros(len(batch))
            for fold, network in enumerate([*fold_scorers, scorer]):
                rows = np.flatnonzero(folds == fold)
                if network and len(rows):
                    scores[rows] = network.score(words.take(rows))
            yield pa.record_batch({"lang": batch["lang"], "score": scores})

    texts = documents.select(
        col("lang").cast("string"), text_or_empty().alias("text"), text_hash()
    )
    return texts.mapInArrow(score_batches, "lang STRING, score DOUBLE")


def _build_score_histogram(scored: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Return the row count `n` per `lang` and `score`, with scores below `min_threshold` as null.

    Scores are not rounded. They are single precision, so there are only about 2**23 distinct values
    at or above 0.5, regardless of how many texts a language has.
    """
    flaggable_score = when(col("score") >= settings.min_threshold, col("score"))
    return scored.groupBy("lang", flaggable_score.alias("score")).agg(
        count("*").alias("n")
    )


def _compute_thresholds(
    histogram: DataFrame, settings: ToxicitySettings, min_texts: int
) -> dict[str, float]:
    """Compute the threshold for each `lang` that has at least `min_texts` scores."""
    lang_window = Window.partitionBy("lang")
    score_counts = histogram.groupBy("lang", "score").agg(F.sum("n").alias("n"))
    cumulative_counts = score_counts.withColumns(
        {
            "reached": F.sum("n").over(lang_window.orderBy(desc_nulls_last("score"))),
            "total": F.sum("n").over(lang_window),
        }
    )
    exceeds_max_fpr = col("reached") > floor(settings.false_alarm_rate * col("total"))
    max_unflagged_scores = (
        cumulative_counts.where(col("total") >= min_texts)
        .groupBy("lang")
        .agg(F.max(when(exceeds_max_fpr, col("score"))))
    )
    return {
        lang: (
            settings.min_threshold
            if score is None
            else float(np.nextafter(score, np.inf))
        )
        for lang, score in sorted(max_unflagged_scores.collect())
    }


def _hash_words(texts: pa.Array) -> Ragged:
    """Return 32-bit hashes for each lowercased word in each text: the full word, then its stems."""
    hashes = [np.empty((0, 1 + len(_STEM_BYTES)), np.uint32)]
    counts = [np.empty(0, np.int64)]
    for rows in iter_slices(texts):
        normalized = pc.replace_substring_regex(
            texts[rows], _UNICODE_SEPARATOR_PATTERN, " "
        )
        text_bytes = Ragged.of_texts(pc.utf8_lower(normalized))
        starts, lengths = find_words(text_bytes, _IS_WORD_BYTE.take(text_bytes.values))
        span_lengths = [lengths, *(np.minimum(lengths, n) for n in _STEM_BYTES)]
        channels = [
            hash_spans(text_bytes.values, starts.values, n) + i
            for i, n in enumerate(span_lengths)
        ]
        hashes.append(np.stack(channels, axis=1).astype(np.uint32))
        counts.append(starts.lengths)
    return Ragged.of_lengths(np.concatenate(hashes), np.concatenate(counts))


def _fit_network(
    words: Ragged, targets: np.ndarray, settings: ToxicitySettings
) -> WordNetwork | None:
    """Train a network, initializing embedding dimension 0 to each hash's association with toxicity.

    With purely random initialization, max pooling tends to overfit to each text's rare words rather
    than learn the few predictive ones. Returns None unless there are both toxic and clean examples.
    """
    if len(set(targets)) < 2:
        return None
    hashes_per_text = [np.unique(row) for row in words]
    codes, hashes = pd.factorize(np.concatenate(hashes_per_text))
    n_texts = np.bincount(codes)
    n_toxic = np.bincount(
        codes, np.repeat(targets, [len(row) for row in hashes_per_text])
    )
    hashes, n_toxic, n_texts = (
        array[n_texts > 1] for array in (hashes, n_toxic, n_texts)
    )
    # Wilson score lower bound (z = 2) on the proportion of toxic texts among those with each hash.
    lower_bound = (n_toxic + 2 - 2 * np.sqrt(n_toxic * (1 - n_toxic / n_texts) + 1)) / (
        n_texts + 4
    )

    rng = np.random.default_rng(settings.seed)
    embedding = 0.02 * rng.normal(size=(len(hashes) + 1, settings.dimensions))
    embedding[1:, 0] = np.interp(lower_bound, [targets.mean(), 1], [0, 4])
    widths = np.repeat(settings.widths, settings.filters_per_width)
    network = ConvNet.initial(embedding, widths, 2, rng, channels=words.values.shape[1])
    toxicity_weights = network.filters[:, :: settings.dimensions]
    np.abs(toxicity_weights, out=toxicity_weights)

    scorer = WordNetwork(hashes, network)
    network.train(scorer.symbols(words), targets, rng, settings.steps)
    return scorer
