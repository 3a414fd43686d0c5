"""Test that the GRU language model is normalised, has correct gradients and learns word order."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from longfolio.llm.gru import END_SYMBOL, Gru, GruSettings
from longfolio.llm.lm_scoring import LmSettings, fit_language_model, score_documents
from longfolio.llm.samples import SampleLimit
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    make_random_text,
    with_colliding_columns,
    words,
)

CYCLE = "red green blue cyan gold grey pink".split()
SETTINGS = LmSettings(GruSettings(lanes=8), shortlist=12, lexicon_words=40, rate=0.01)


def make_cyclic_text(rng, length):
    start = rng.randrange(len(CYCLE))
    cycle_words = [CYCLE[(start + step) % len(CYCLE)] for step in range(length)]
    return f"{' '.join(cycle_words)} {make_random_text(rng, 3).title()}"


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(make_cyclic_text(random.Random(seed), 60) for seed in range(400)),
]


def tokens(text):
    return [*words(ascii_lower(text)), None]


def make_small_network(window=3):
    network = Gru(
        np.array([0, 3, 4, 6]), np.arange(1.0, 7.0), GruSettings(3, window, lanes=2)
    )
    network.weights = np.random.default_rng(0).normal(size=len(network.weights))
    return network


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_colliding_columns(documents(spark, TRAINING_TEXTS)), settings=SETTINGS
    )


def test_gradients_match_finite_differences():
    network = make_small_network(window=8)
    symbols = np.array([1, 5, 3, END_SYMBOL, 4, 2, 2, END_SYMBOL])
    inputs = np.insert(symbols, 0, END_SYMBOL)[:-1, None]
    gradient, _ = network.gradient(inputs, symbols[:, None], np.zeros((3, 1)))
    for index, expected in enumerate(gradient):
        losses = []
        for delta in (0.01, -0.02):
            network.weights[index] += delta
            losses.append(
                -network.log_likelihoods(symbols, np.array([0, 4, 8])).sum() / 8
            )
        network.weights[index] += 0.01
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(expected, abs=5e-4)


def test_likelihoods_are_independent_of_window_size_and_batching():
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 6, length), END_SYMBOL)
        for length in (0, 2000, 7, 1250, 1, 1500)
    ]
    unbatched = [
        make_small_network(100).log_likelihoods(seq, np.array([0, len(seq)]))[0]
        for seq in sequences
    ]
    bounds = np.cumsum([0, *map(len, sequences)])
    batched = make_small_network().log_likelihoods(np.concatenate(sequences), bounds)
    assert batched == pytest.approx(unbatched, rel=1e-9)


def test_next_symbol_probabilities_sum_to_one():
    def log_likelihood(*symbols):
        return make_small_network().log_likelihoods(
            np.array(symbols), np.array([0, len(symbols)])
        )[0]

    total = sum(
        math.exp(log_likelihood(4, 1, symbol) - log_likelihood(4, 1))
        for symbol in range(6)
    )
    assert total == pytest.approx(1, abs=1e-5)


def test_counts_and_base_scores_match_brute_force(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    texts = [*TRAINING_TEXTS[:40], "never seen RED", "red kalo " * 20_000]
    docs_df = with_colliding_columns(
        documents(spark, [*enumerate(texts), *enumerate(texts), (None, None)])
    )
    rows = score_documents(docs_df, model).collect()
    assert len(rows) == 2 * len(texts) + 1 and len(model.lexicon.words) <= 41 < len(
        counts
    )
    for row in rows:
        doc_tokens = tokens(texts[row.doc_id or 0])
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        assert (row.train_tokens, row.base_score) == (
            counts.total(),
            pytest.approx(expected),
        )
        assert -math.inf < row.score < 0


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    text = make_cyclic_text(random.Random(-1), 200)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 203))
    ordered_row, shuffled_row = sorted(
        score_documents(documents(spark, [text, shuffled_text]), model).collect()
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        ordered_row.score > 0.4 * ordered_row.base_score
        and shuffled_row.score < shuffled_row.base_score
    )


def test_distributed_training_learns_without_warm_start(spark):
    cold_start_settings = LmSettings(
        GruSettings(lanes=4), warm_start=SampleLimit(0, 0), epochs=2, rate=0.02
    )
    model = fit_language_model(
        documents(spark, TRAINING_TEXTS), settings=cold_start_settings
    )
    held_out_df = documents(spark, [make_cyclic_text(random.Random(-1), 200)])
    (row,) = score_documents(held_out_df, model).collect()
    assert row.score > 0.4 * row.base_score


def test_scoring_and_training_handle_empty_input(spark, model):
    assert score_documents(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, ["a b"]), empty_model).collect()
    assert row[:5] == (0, 3, 0, 0, 0.0) and -math.inf < row.score < 0
