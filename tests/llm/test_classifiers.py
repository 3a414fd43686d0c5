"""Test the convolutional classifiers: supervised training, long texts and edge-case rows."""

import random
from dataclasses import replace

import numpy as np
import pytest

from longfolio.llm import language_id, toxicity
from longfolio.llm.convnet import ConvNet, ConvSettings
from longfolio.llm.language_id import fit_language_identifier, with_language_predictions
from longfolio.llm.samples import SampleLimit, sample_texts
from longfolio.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    apply_thresholds,
)
from tests.helpers import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults and languages for the tests.
INSULTS = ("grobnik", "snarfle", "wuzzock")
SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("sch", "ö", "ung"),
    "cc": ("ла", "ни", "ко"),
}


def make_toxic_text(rng, prefix_length):
    return f"{make_random_text(rng, prefix_length)} {rng.choice(INSULTS)}{rng.choice(['', 's', '!'])} {make_random_text(rng, 9)}"


def make_small_network(window):
    settings = ConvSettings(
        widths=(1, 3), filters=2, dimensions=2, window=window, steps=1, batch=1
    )
    return ConvNet(np.random.default_rng(0).normal(size=(9, 2)), 3, settings)


def test_windowed_max_pooling_matches_full_text_convolution():
    symbols = np.random.default_rng(1).integers(1, 9, (60, 2))
    network = make_small_network(window=4)
    embedded = np.pad(network.embeddings[symbols].sum(axis=1), ((0, 2), (0, 0)))
    activations = [
        np.einsum("wd,wdf->f", embedded[i : i + 3], network.filters) for i in range(60)
    ]
    windows, _ = network.windows(symbols, np.array([0, 60]))
    assert network.peaks(windows).max(axis=0) == pytest.approx(
        np.max(activations, axis=0), abs=1e-5
    )


def test_gradients_match_finite_differences():
    network = make_small_network(window=4)
    labels = np.array([2, 0])
    for name in ("embeddings", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    # Padding yields exactly 0, where the activation is not differentiable, so add a bias.
    network.filter_bias += 0.1
    symbols = np.random.default_rng(2).integers(1, 9, (15, 2))
    windows, bounds = network.windows(symbols, np.array([0, 10, 15]))
    row_indices, row_grads, dense_grads = network.gradients(windows, bounds, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    embedding_grads[row_indices] = row_grads

    def compute_perturbed_loss(weights, index, delta):
        weights[index] += delta
        probs = network.probabilities(
            np.maximum.reduceat(network.peaks(windows), bounds[:-1])
        )
        weights[index] -= delta
        return -np.log(probs[[0, 1], labels]).mean()

    dense_weights = (
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    )
    for weights, gradient in [
        (network.embeddings, embedding_grads),
        *zip(dense_weights, dense_grads),
    ]:
        assert gradient.any()
        for index in zip(*np.nonzero(gradient)):
            numerical_grad = (
                compute_perturbed_loss(weights, index, 1e-6)
                - compute_perturbed_loss(weights, index, -1e-6)
            ) / 2e-6
            assert numerical_grad == pytest.approx(gradient[index], abs=1e-6)


def test_samples_are_bounded_balanced_and_deterministic(spark):
    pairs = [(f"text {n:04}", int(n % 20 == 0)) for n in range(2000)] + [
        ("x" * 5000, 1)
    ]
    df = spark.createDataFrame(pairs * 2, "text string, label int")
    sample = sample_texts(df, SampleLimit(texts=120, bytes=900))
    assert len(set(sample["text"])) == len(sample) == 100
    assert 35 < sum(sample["label"].to_pylist()) < 65
    assert sample == sample_texts(df.distinct().repartition(3), SampleLimit(120, 900))


def test_detects_insults_at_any_position_in_held_out_texts(spark):
    rng = random.Random(5)
    texts = [
        make_toxic_text(rng, 60) if n % 5 == 0 else make_random_text(rng, 70)
        for n in range(600)
    ]
    texts += [make_toxic_text(rng, 200_000).upper(), make_random_text(rng, 200_000)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 1),
    ]
    rows = [*enumerate(texts), *((None, text) for text in EDGE_CASE_TEXTS * 2)]
    docs_df = with_colliding_columns(documents(spark, rows))
    predictions = classify_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.rejected} == set(range(0, 601, 5))
    assert len({row.score for row in predictions if not row.text}) == 1
    assert_colliding_columns_preserved(predictions, "score", "threshold", "rejected")


@pytest.mark.parametrize("texts", [[], ["a text", None]])
def test_rejects_nothing_without_labels(spark, texts):
    fast_settings = replace(toxicity.DEFAULT_NETWORK, steps=150)
    docs_df = documents(spark, texts)
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    predictions = classify_toxicity(
        docs_df, labels_df, settings=fast_settings
    ).collect()
    assert [row.rejected for row in predictions] == [False] * len(texts)


def test_calibrates_thresholds_per_language(spark):
    scores = {
        "high": (0.62, 0.9),
        "low": (0.02, 0.17),
        "plain": (0.0, 1.0),
        None: (0.7, 0.9),
    }
    rows = [
        (lang, toxic, pair[toxic]) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 20
    rows += [("few", 0, 0.7), ("few", 1, 0.9), ("high", None, 0.7)]
    scored_df = spark.createDataFrame(rows, "lang string, toxic int, score double")
    thresholds_df = calibrate_thresholds(scored_df)
    assert_same_rows(thresholds_df, [("high", 0.65), ("low", 0.15), ("plain", 0.3)])
    misclassified_df = apply_thresholds(scored_df, thresholds_df).filter(
        "rejected <> (toxic = 1)"
    )
    assert_same_rows(
        misclassified_df.select("lang", "threshold").distinct(),
        [(None, 0.3), ("few", 0.3)],
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(6)
    rows = [
        (n, make_random_text(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [(None, None, "aa"), (None, "123", "digits"), (None, "unlabelled", None)]
    fast_settings = replace(language_id.DEFAULT_NETWORK, steps=100)
    return fit_language_identifier(
        with_colliding_columns(documents(spark, rows)), settings=fast_settings
    )


def test_predicts_majority_language_by_bytes_for_held_out_texts(spark, identifier):
    rng = random.Random(7)
    rows = [
        (n, make_random_text(rng, 12, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    mixed_text = f"{make_random_text(rng, 50_000, SYLLABLES['aa'])} {make_random_text(rng, 150_000, SYLLABLES['bb'])}"
    docs_df = with_colliding_columns(
        documents(spark, [*rows, *rows, (None, mixed_text, "bb")])
    )
    predictions = with_language_predictions(docs_df, identifier).collect()
    assert (
        identifier.languages == list(SYLLABLES)
        and len(predictions) == 2 * len(rows) + 1
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert_colliding_columns_preserved(predictions, "score", "lang_pred")


def test_texts_without_letters_are_undetermined(spark, identifier):
    texts = [None, "", " \n", "12 + 3 = 15 😀 ²", "1" * 9000 + "語"]
    *rows_without_letters, row_with_letter = sorted(
        with_language_predictions(documents(spark, texts), identifier).collect()
    )
    assert {(row.lang_pred, row.score) for row in rows_without_letters} == {
        ("und", 0.0)
    }
    assert row_with_letter.lang_pred in SYLLABLES
    assert with_language_predictions(documents(spark, []), identifier).collect() == []


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([(1, "ab", "xx")], ("xx", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, answer):
    predictions_df = with_language_predictions(
        documents(spark, ["words"]), fit_language_identifier(documents(spark, rows))
    )
    assert predictions_df.select("lang_pred", "score").collect() == [answer]
