"""Test that models produce identical results after a save/load round trip."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from longfolio.llm import language_id, toxicity
from longfolio.llm.lm_scoring import fit_language_model, score_documents
from longfolio.llm.model_files import load_model, save_model
from tests.helpers import assert_same_rows
from tests.llm.rows import EDGE_CASE_TEXTS, documents, make_random_text
from tests.llm.test_classifiers import SYLLABLES
from tests.llm.test_lm_scoring import SETTINGS


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(20)
    rows = [
        (n, make_random_text(rng, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    return documents(
        spark, [*rows, *((None, text) for text in EDGE_CASE_TEXTS)]
    ).checkpoint()


def assert_round_trip(spark, model, output_dir, predict):
    save_model(spark, model, f"{output_dir}/model")
    assert_same_rows(
        predict(load_model(spark, f"{output_dir}/model")), predict(model).collect()
    )


def test_toxicity_model_round_trips_and_cannot_be_overwritten(spark, docs, tmp_path):
    labelled_df = docs.selectExpr("text", "lang = 'aa' AS toxic")
    model = toxicity.fit_toxicity(
        labelled_df, settings=replace(toxicity.DEFAULT_NETWORK, steps=20)
    )
    assert_round_trip(
        spark, model, tmp_path, lambda m: docs.select(toxicity.toxicity_score(m))
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, model, f"{tmp_path}/model")


def test_language_identifier_round_trips(spark, docs, tmp_path):
    model = language_id.fit_language_identifier(
        docs, settings=replace(language_id.DEFAULT_NETWORK, steps=20)
    )
    assert_round_trip(
        spark, model, tmp_path, lambda m: language_id.with_language_predictions(docs, m)
    )


def test_language_model_round_trips_with_rare_word_counts(spark, docs, tmp_path):
    model = fit_language_model(docs, settings=SETTINGS)
    assert len(model.lexicon.words) < model.counts.distinct
    assert_round_trip(spark, model, tmp_path, lambda m: score_documents(docs, m))
