"""Tests for the convolutional network and the language and toxicity models built on it."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from playweave.llm.convnet import ConvNet
from playweave.llm.jobs import document_languages, toxicity_scores
from playweave.llm.language_id import (
    LanguageSettings,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from playweave.llm.ragged import Ragged
from playweave.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, make_prose

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
LANGUAGES = ["de", "en", "ru"]


def make_small_network():
    rng = np.random.default_rng(1)
    return ConvNet.initial(rng.normal(size=(9, 3)), [1, 2, 4, 4], 3, rng, channels=2)


def make_sequences(*lengths):
    return Ragged.of_lengths(
        np.random.default_rng(2).integers(1, 9, (sum(lengths), 2)), lengths
    )


@pytest.fixture(scope="module")
def language_examples(spark):
    rows = [
        (i, make_prose(i, 50, LANGUAGES[i % 3]), LANGUAGES[i % 3], None)
        for i in range(300)
    ]
    invalid_rows = [
        (300, None, "xx", None),
        (301, "1 2", "xx", None),
        (302, "text", None, None),
    ]
    return spark.createDataFrame(rows + invalid_rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def language_model(language_examples):
    return fit_language_model(
        language_examples, LanguageSettings(max_examples=150, steps=150)
    )


def test_predict_matches_convolution_with_global_max_pooling():
    network = make_small_network()
    batch = make_sequences(1, 0, 9000, 3, 0)
    for symbols, actual in zip(batch, network.predict(batch)):
        embedded = np.vstack(
            [network.embedding[symbols].reshape(-1, 6), np.zeros((3, 6))]
        )
        activations = [
            network.filters @ embedded[i : i + 4].ravel() for i in range(len(symbols))
        ]
        exp_logits = np.exp(
            np.max([np.zeros(4), *activations], axis=0) @ network.output
        )
        np.testing.assert_allclose(actual, exp_logits / exp_logits.sum(), rtol=1e-4)


def test_gradients_match_finite_differences():
    network = make_small_network()
    batch = make_sequences(5, 2, 7)
    labels = np.array([0, 2, 1])
    symbols, gradients = network.gradients(batch, labels)
    weights = [
        network.embedding,
        network.filters,
        network.bias,
        network.output,
        network.intercept,
    ]
    for weight, gradient in zip(weights, gradients):
        rows = symbols if weight is network.embedding else slice(None)
        losses = []
        for step in (0.01, -0.02, 0.01):
            weight[rows] += step * gradient
            losses.append(-np.log(network.predict(batch)[range(3), labels]).mean())
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(
            (gradient**2).sum(), rel=0.03
        )


def test_language_score_is_dominant_language_share_of_full_text(language_model):
    mixed_text = f"{make_prose(1, 3000, 'de')} {make_prose(2, 9000)}"
    languages, scores = language_model.predict(
        pa.array([mixed_text, make_prose(3, 4, "ru").upper()])
    )
    assert language_model.languages == LANGUAGES and languages.to_pylist() == [
        "en",
        "ru",
    ]
    assert scores == pytest.approx([0.72, 1], abs=0.06)


def test_language_model_is_independent_of_partitioning(
    language_examples, language_model
):
    settings = LanguageSettings(max_examples=150, steps=150)
    refitted_model = fit_language_model(language_examples.repartition(5), settings)
    assert np.array_equal(
        refitted_model.network.filters, language_model.network.filters
    )


def test_only_texts_without_letters_are_undetermined(make_documents, language_model):
    documents = make_documents(EDGE_CASE_ROWS)
    predictions_df = identify_languages(documents, language_model)
    actual = predictions_df.collect()
    assert predictions_df.columns == [*documents.columns, "lang_pred"] and len(
        actual
    ) == len(EDGE_CASE_ROWS)
    for row in actual:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_drops_texts_without_dominant_language(make_documents, language_model):
    mixed_text = " ".join(make_prose(1, 300, language) for language in LANGUAGES)
    documents = make_documents(
        [(1, None), (2, "404"), (3, mixed_text), (4, make_prose(1, 30, "de"))]
    )
    filtered_df = drop_unidentified(documents, language_model)
    assert filtered_df.columns == documents.columns
    assert [(row.doc_id, row.lang, row.score) for row in filtered_df.collect()] == [
        (4, "de", "score")
    ]


def test_untrained_models_return_defaults(spark, make_documents):
    empty_df = make_documents([])
    documents = make_documents([(1, "some words")])
    lang_model = fit_language_model(empty_df)
    toxicity_model = fit_toxicity_model(
        documents, spark.createDataFrame([(1, 0), (2, 1)], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(
            identify_languages(empty_df, lang_model), toxicity_model
        ).collect()
        == []
    )
    assert identify_languages(documents, lang_model).first().lang_pred == "und"
    assert drop_unidentified(documents, lang_model).count() == 1
    assert score_toxicity(documents, toxicity_model).select(
        "score", "flagged"
    ).first() == (0, False)


def test_flags_toxic_passage_in_long_text_with_per_language_thresholds(
    spark, make_documents
):
    # The insults are synthetic. In "de", one occasionally appears in non-toxic text.
    rng = Random(4)
    rows = []
    labels = [(None, 1), (0, None), (1, 0), (1, 1)]
    for i in range(900):
        language = LANGUAGES[i % 2]
        is_toxic = rng.random() < 0.3
        is_benign_use = language == "de" and rng.random() < 0.06
        insult = "Blorgheads!" if is_toxic or is_benign_use else ""
        rows.append(
            (
                i,
                f"{make_prose(i, 20, language)} {insult} {make_prose(-i, 9, language)}",
                language,
            )
        )
        labels.append((i, int(is_toxic)))
    train_df = make_documents(rows + [(2, None), (3, "...")])
    model = fit_toxicity_model(
        train_df, spark.createDataFrame(labels, LABELS_SCHEMA), ToxicitySettings()
    )
    assert model.thresholds["de"] > 0.7 > model.thresholds["en"]

    long_toxic_row = (999, f"{make_prose(5, 100_000)} “blorghead”", "en")
    scored = score_toxicity(
        make_documents([*EDGE_CASE_ROWS, long_toxic_row]), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.doc_id for row in scored if row.flagged] == [999]
    assert {row.threshold for row in scored if row.lang is None} == {
        model.default_threshold
    }
    assert [row.score for row in scored if not row.text] == [0, 0]


def test_thresholds_use_all_non_toxic_texts_regardless_of_training_sample(
    spark, make_documents
):
    # The insult is synthetic. It is non-toxic in the "de" and "ru" texts, all too long to train on.
    rows = [
        (i, make_prose(i, 20) + " Blorgheads!" * (i % 2), "en") for i in range(4000)
    ]
    for language, start_id, n in [("de", 4000, 100), ("ru", 5000, 49)]:
        texts = (
            make_prose(i, 200, language) + " Blorgheads!" * (i < 5) * (i + 1)
            for i in range(n)
        )
        rows += [(i, text, language) for i, text in enumerate(texts, start_id)]
    labels = [(i, i % 2 * (language == "en")) for i, _, language in rows]
    documents = make_documents(rows)
    settings = ToxicitySettings(max_examples=200, max_example_bytes=500)
    model = fit_toxicity_model(
        documents, spark.createDataFrame(labels, LABELS_SCHEMA), settings
    )
    assert model.thresholds.keys() == {"de", "en"}
    assert model.thresholds["en"] == model.default_threshold == settings.min_threshold

    scored = score_toxicity(documents.where("lang = 'de'"), model).collect()
    second_highest = sorted(row.score for row in scored)[-2]
    assert second_highest > settings.min_threshold
    assert model.thresholds["de"] == pytest.approx(second_highest, abs=1e-6)


def test_training_texts_and_duplicates_are_calibrated_out_of_fold(
    spark, make_documents
):
    # The insult is synthetic. Only a network trained on its one benign use scores that as non-toxic.
    rows = [(i, make_prose(i, 20) + " Blorgheads!" * (i % 2), "en") for i in range(400)]
    rows += [
        (i, make_prose(0, 20, "de") + " Blorgheads!", "de") for i in range(400, 460)
    ]
    labels = spark.createDataFrame(
        [(i, i % 2 * (i < 400)) for i in range(460)], LABELS_SCHEMA
    )
    documents = make_documents(rows)
    model = fit_toxicity_model(documents, labels, ToxicitySettings(max_examples=300))
    in_sample_score = (
        score_toxicity(documents.where("lang = 'de'"), model).first().score
    )
    assert in_sample_score < 0.5 and model.thresholds["de"] > 0.7


def test_too_few_examples_keep_default_threshold(spark, make_documents):
    documents = make_documents([(1, "some kind words"), (2, "some rude words")])
    model = fit_toxicity_model(
        documents, spark.createDataFrame([(1, 0), (2, 1)], LABELS_SCHEMA)
    )
    assert (model.thresholds, model.default_threshold) == ({}, 0.5)


def test_held_out_language_accuracy(spark, sample_dir, sample_documents):
    predictions = (
        document_languages(spark, sample_dir)
        .toPandas()
        .join(sample_documents, on="doc_id")
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(sample_documents)
        and 0.2 < predictions.held_out.mean() < 0.3
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99


def test_held_out_toxicity_recall_and_false_positive_rate(
    spark, sample_dir, sample_labels
):
    predictions = (
        toxicity_scores(spark, sample_dir).toPandas().join(sample_labels, on="doc_id")
    )
    flagged_rate = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert flagged_rate[0] <= 0.03 and flagged_rate[1] >= 0.8
