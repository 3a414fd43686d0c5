"""Test license detection: exact spans, fuzzy matching and distinguishing between licenses."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from longfolio.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from longfolio.llm.licenses import TemplateIndex, align, winnow, with_licenses
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    with_colliding_columns,
)

INDEX = TemplateIndex(DEFAULT_TEMPLATES, 0.8)
WORDS = st.lists(st.integers(0, 3), max_size=12)


def scan(text):
    return INDEX.scan(pa.array([text]))[0]


def test_every_template_matches_itself_with_exact_span():
    for template in DEFAULT_TEMPLATES:
        text = f"Größe 😀 voilà.\n{template.text}\nmore prose"
        (match,) = scan(text)
        assert (match["license"], match["coverage"]) == (template.license, 1.0)
        assert text[match["start"] : match["end"]] == template.text.rstrip("./")


def test_matches_each_consecutive_occurrence_of_short_notice():
    assert [match["start"] for match in scan("All rights reserved. " * 3)] == [
        0,
        21,
        42,
    ]


def test_reflowed_and_edited_license_matches_with_partial_coverage():
    tokens = DEFAULT_TEMPLATES[0].text.upper().split()
    edited_tokens = [
        *tokens[:10],
        "ALSO",
        "NOW",
        *tokens[10:30],
        *tokens[34:50],
        "X",
        *tokens[51:],
    ]
    (match,) = scan("\n# ".join(edited_tokens))
    assert match["license"] == "MIT" and 0.9 < match["coverage"] < 0.96


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Foo License.",
        "All rights belong to their owners.",
        " ".join(DEFAULT_TEMPLATES[0].text.split()[:30]),
        " ".join(reversed(DEFAULT_TEMPLATES[0].text.split())),
    ],
)
def test_no_false_positives_for_fragments_or_similar_wording(text):
    assert scan(text) == []


@given(WORDS, WORDS)
@settings(deadline=None)
def test_wide_band_alignment_score_matches_smith_waterman(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        match_score = 2 if template[i] == words[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert align(template, words, 0, 12).score == scores.max()


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).integers(0, 50, 1000), 4)
    assert np.diff([-1, *positions, 1000]).max() <= 4 and len(positions) < 500


def test_annotates_every_row_with_matches_in_text_order(spark):
    long_text = f"{make_random_text(random.Random(4), 300_000)} All rights reserved. Licensed under CC BY-NC 4.0"
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, long_text)] * 2]
    result = with_licenses(with_colliding_columns(documents(spark, rows))).collect()
    assert sorted([match.license for match in row.licenses] for row in result) == [
        *[[]] * len(EDGE_CASE_TEXTS),
        *[["LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0"]] * 2,
    ]
    assert {row.licenses[1].end for row in result if row.licenses} == {len(long_text)}
    assert_colliding_columns_preserved(result, "licenses")


def test_custom_templates_and_empty_input(spark):
    custom_templates = [LicenseTemplate("House", "for internal reading only")]
    (row,) = with_licenses(
        documents(spark, ["For internal reading only!"]), custom_templates
    ).collect()
    assert row.licenses == [("House", 1.0, 0, 25)]
    assert with_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="under 3 words"):
        TemplateIndex([LicenseTemplate("Short", "too short")], 0.8)
