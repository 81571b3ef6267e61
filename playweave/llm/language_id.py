"""Language identification using a byte-level convolutional network over fixed-length windows.

Each window is classified, and the window probabilities are averaged per text, weighted by letter
byte count. A mixed-language text therefore scores roughly the fraction in its dominant language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, length, lit, substring

from playweave.llm.batches import add_computed_columns, unique_column_name
from playweave.llm.convnet import ConvNet
from playweave.llm.corpus import balanced_sample, text_or_empty
from playweave.llm.ragged import Ragged, concat_ranges

UNDETERMINED = "und"

_WINDOWS_PER_BATCH = 1024
_LETTER_PATTERN = r"\p{L}"
# Bytes that can be part of a letter: ASCII letters and all non-ASCII bytes.
_IS_LETTER_BYTE = np.array(
    [chr(byte).isalpha() or byte >= 0x80 for byte in range(256)], np.int32
)


@dataclass(frozen=True)
class LanguageSettings:
    """Network hyperparameters and training sample limits.

    The sample contains at most `max_examples` documents, balanced across languages. Each
    contributes one passage of `passage_chars` characters, starting at a random offset.
    """

    window_bytes: int = 256
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    dimensions: int = 8
    max_examples: int = 8000
    passage_chars: int = 768
    steps: int = 800
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `network` is None if there were no training examples."""

    languages: list[str]
    network: ConvNet | None
    window_bytes: int

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        if self.network and len(valid_indices):
            windows, text_indices = _split_into_windows(
                texts.take(valid_indices), self.window_bytes
            )
            votes = np.zeros((len(valid_indices), len(self.languages)))
            for batch_slice, batch in windows.parts(_WINDOWS_PER_BATCH):
                letter_counts = np.add.reduceat(
                    _IS_LETTER_BYTE.take(batch.values), batch.offsets[:-1]
                )
                np.add.at(
                    votes,
                    text_indices[batch_slice],
                    letter_counts[:, None] * self.network.predict(batch),
                )
            predictions[valid_indices] = np.array(self.languages, object)[
                votes.argmax(axis=1)
            ]
            scores[valid_indices] = votes.max(axis=1) / votes.sum(axis=1)
        return pa.array(predictions, pa.string()), scores


def fit_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a language classifier on a bounded sample of `doc_id`, `text` and `lang`.

    Rows with a null language and passages with no letters are excluded.
    """
    examples = labelled.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    n_start_positions = greatest(length("text") - settings.passage_chars + 1, lit(1))
    start = (col("draw") % n_start_positions).cast("int") + 1
    sample = (
        balanced_sample(examples, "lang", settings.max_examples, ["doc_id", "text"])
        .select(
            "lang",
            substring(text_or_empty(), start, settings.passage_chars).alias("passage"),
        )
        .toArrow()
    )
    sample = sample.filter(pc.match_substring_regex(sample["passage"], _LETTER_PATTERN))
    if not len(sample):
        return LanguageModel([], None, settings.window_bytes)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    windows, text_indices = _split_into_windows(
        sample["passage"].combine_chunks(), settings.window_bytes
    )
    # Truncate half the windows so the model also learns to classify short texts.
    length_fractions = np.minimum(4 * rng.random(len(windows)) ** 2, 1)
    lengths = np.minimum(
        8 + (length_fractions * settings.window_bytes).astype(int), windows.lengths
    )
    windows = Ragged.of_lengths(
        windows.values[concat_ranges(windows.offsets[:-1], lengths)], lengths
    )

    embedding = rng.normal(size=(256, settings.dimensions))
    widths = np.repeat(settings.widths, settings.filters_per_width)
    network = ConvNet.initial(embedding, widths, len(languages), rng)
    network.train(windows, labels[text_indices], rng, settings.steps)
    return LanguageModel(languages.tolist(), network, settings.window_bytes)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add columns with the predicted language of each row's full `text` and a score from 0 to 1.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model had
    no training examples. Ties between languages are broken alphabetically.
    """
    schema = f"`{language_col}` STRING, `{score_col}` DOUBLE"

    def predict_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        return dict(zip((language_col, score_col), model.predict(texts)))

    return add_computed_columns(documents, text_or_empty(), schema, predict_batch)


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows identified with at least `min_score`, filling null `lang` with the prediction.

    An untrained model cannot score texts, so in that case only texts with no letters are dropped.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER_PATTERN))
    language_col = unique_column_name(documents, "language")
    score_col = unique_column_name(documents, "score")
    return (
        identify_languages(documents, model, language_col, score_col)
        .filter((col(language_col) != UNDETERMINED) & (col(score_col) >= min_score))
        .withColumn("lang", coalesce("lang", language_col))
        .drop(language_col, score_col)
    )


def _split_into_windows(
    texts: pa.Array, window_bytes: int
) -> tuple[Ragged, np.ndarray]:
    """Return lowercased byte windows and their text indices. A text's last window may be short."""
    text_bytes = Ragged.of_texts(pc.utf8_lower(texts))
    n_windows = -(-text_bytes.lengths // window_bytes)
    text_indices = np.repeat(np.arange(len(text_bytes)), n_windows)
    starts = text_bytes.offsets[text_indices] + window_bytes * concat_ranges(
        0, n_windows
    )
    return (
        Ragged(text_bytes.values, np.append(starts, len(text_bytes.values))),
        text_indices,
    )
