"""Models are accurate on held-out papers, and keyword expansion matches a brute-force reference."""

import itertools
import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from longfolio.models.keyword_growth import expand_dictionary
from longfolio.models.section_classifier import SectionClassifier
from longfolio.models.token_estimator import TokenEstimator
from longfolio.operators.dictionary import DEFAULT_DICTIONARY, load_dictionary
from longfolio.operators.sections import (
    classify_headings,
    explode_sections,
    filter_recognised,
)
from longfolio.queries import learning
from longfolio.sources.tables import read_table
from tests.brute_force import (
    replace_punctuation,
    heading_class,
    joined,
    recognised,
    iter_sections,
    words,
)
from tests.helpers import assert_same_rows


def test_token_estimates_on_held_out_papers(spark, corpus):
    result = learning.token_count_estimator(spark, corpus.folder)
    held_out = {p["line_id"]: p for p in corpus.counted if p["orig_split"] != "train"}
    rows = result.collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(p["line_id"], p["led_tokens"], p["px_tokens"]) for p in held_out.values()],
    )
    body_estimates = {
        (joined(held_out[row.line_id]["article_text"]), row[3:]) for row in rows
    }
    assert len(body_estimates) == len({body for body, _ in body_estimates})
    for name in ("led", "px"):
        pairs = [(row[f"{name}_estimate"], row[f"{name}_tokens"]) for row in rows]
        assert all(math.isfinite(estimate) and estimate >= 0 for estimate, _ in pairs)
        if len(corpus.counted) - len(held_out) >= 300:
            assert (
                statistics.median(
                    abs(estimate - actual) / actual for estimate, actual in pairs
                )
                <= 0.1
            )


def test_reloaded_estimator_recovers_exact_linear_relationship(spark, tmp_path):
    train_df = spark.range(1, 50).selectExpr(
        "repeat('ab ', id) AS text", "id + 2 AS led_tokens"
    )
    TokenEstimator.fit(train_df, col("text"), ["led"]).save(
        spark, f"{tmp_path}/model.json"
    )
    test_df = spark.createDataFrame([("ab " * 500,), (None,)], "text string")
    model = TokenEstimator.load(spark, f"{tmp_path}/model.json")
    estimates = model.with_estimates(test_df, col("text")).collect()
    assert [round(row.led_estimate) for row in estimates] == [502, 2]


def test_section_classes_on_held_out_papers(spark, corpus):
    train_counts, held_out = Counter(), {}
    for paper in corpus.rows("papers"):
        for position, sentences, label in iter_sections(paper, corpus.keywords):
            if any(sentences) and paper["orig_split"] != "train":
                held_out[paper["line_id"], position] = label
            elif any(sentences) and label:
                train_counts[label] += 1
    rows = learning.section_class_model(spark, corpus.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, label) for key, label in held_out.items()]
    )
    assert {row.predicted_class for row in rows} <= set(train_counts)
    if train_counts.total() >= 500:
        labelled = [row for row in rows if row.heading_class]
        model_correct = sum(
            row.predicted_class == row.heading_class for row in labelled
        )
        baseline_correct = sum(
            row.heading_class == max(train_counts, key=train_counts.get)
            for row in labelled
        )
        assert (model_correct - baseline_correct) / len(labelled) >= 0.25


def test_classifier_fits_separable_classes_and_predicts_null_when_untrained(spark):
    sections = spark.createDataFrame(
        [
            (["we mix", None], "m"),
            (["We MIX it"], "m"),
            (["we saw"], "r"),
            (["saw"], None),
        ],
        "sentences array<string>, section_class string",
    )
    for train_df, expected in (
        (sections, ["m", "m", "r", "r"]),
        (sections.limit(0), [None] * 4),
    ):
        model = SectionClassifier.fit(train_df.union(train_df).union(train_df))
        predicted = model.with_predictions(sections).collect()
        assert [row.predicted_class for row in predicted] == expected


@pytest.mark.parametrize("classes", [33, 200])
def test_classifier_supports_many_classes(spark, classes):
    sections = spark.range(3 * classes).selectExpr(
        f"array('about topic' || id % {classes}) AS sentences",
        f"'class' || id % {classes} AS section_class",
    )
    rows = SectionClassifier.fit(sections).with_predictions(sections).collect()
    assert len(rows) == 3 * classes
    assert all(row.predicted_class == row.section_class for row in rows)


def test_joined_and_broadcast_weights_give_same_predictions(spark, sample):
    papers = read_table(spark, sample.folder, "papers")
    sections = classify_headings(explode_sections(papers), DEFAULT_DICTIONARY)
    model = SectionClassifier.fit(sections)
    columns = ("line_id", "position", "predicted_class")
    join_predictions = model.with_predictions(sections, max_broadcast_bytes=0).select(
        *columns
    )
    assert_same_rows(
        join_predictions, model.with_predictions(sections).select(*columns).collect()
    )


def brute_force_keyword_expansion(corpus):
    headings = [
        replace_punctuation(h)
        for p in corpus.rows("papers")
        for h in p["section_names"] or []
    ]
    keywords = dict(corpus.keywords)
    entries = [
        (keyword, section_class, 0, None) for keyword, section_class in keywords.items()
    ]
    for iteration in itertools.count(1):
        class_counts_by_word = defaultdict(Counter)
        for heading in headings:
            for word in set(words(heading)).difference(keywords):
                class_counts_by_word[word][heading_class(heading, keywords)] += 1
        new_entries = [
            (word, section_class, iteration, n)
            for word, counts in class_counts_by_word.items()
            for section_class, n in counts.items()
            if section_class
            and n >= 5
            and 5 * n >= 4 * (counts.total() - counts[None])
            and 4 * n >= counts.total()
        ]
        if not new_entries:
            return entries
        entries += new_entries
        keywords |= {word: section_class for word, section_class, _, _ in new_entries}


def test_expanded_dictionary_matches_reference_and_filters_papers(
    spark, corpus, tmp_path
):
    expected = brute_force_keyword_expansion(corpus)
    assert_same_rows(
        learning.keyword_expansion(spark, corpus.folder, tmp_path), expected
    )

    dictionary = load_dictionary(spark.read.parquet(f"{tmp_path}/grown_keywords"))
    filtered = filter_recognised(
        read_table(spark, corpus.folder, "papers"), dictionary
    ).select("line_id")
    expanded = {keyword: section_class for keyword, section_class, _, _ in expected}
    papers = corpus.rows("papers")
    assert_same_rows(
        filtered, [p for p in papers if recognised(p["section_names"], expanded)]
    )


def test_expansion_continues_past_inline_limit(spark, awkward):
    papers, seeds = (
        read_table(spark, awkward.folder, n) for n in ("papers", "section_keywords")
    )
    expected = brute_force_keyword_expansion(awkward)
    assert max(iteration for _, _, iteration, _ in expected) >= 2
    assert_same_rows(expand_dictionary(papers, seeds, max_inline=27), expected)
