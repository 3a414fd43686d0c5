"""Tests for the audit queries on a small synthetic dataset with hand-computed expected rows."""

from datetime import date, datetime

import pytest

from longfolio.queries import headings, ids, lengths, selection, streams
from tests.corpora import write_corpus
from tests.helpers import assert_same_rows

PAPER_COLUMNS = ("line_id", "orig_split", "article_id", "article_text", "section_names")
PAPERS = [
    (
        1,
        "train",
        "a",
        ["x", "y"],
        ["1. Introduction.", "Results and Discussion", "Proof (2)"],
    ),
    (2, "train", "a", ["x y"], ["[sec1]methods", "proof  2", "PROOF 2"]),
    (3, "train", None, None, None),
    (4, "train", "b", ["z"], ["res*ults", None, "..."]),
    (5, "val", "a", ["other"], ["results results", "results"]),
    (6, "val", "", [], []),
    (7, "test", "", None, ["Appendix"]),
]

MONDAY = datetime(2024, 3, 4, 23, 59, 59, 999_999)
TUESDAY = datetime(2024, 3, 5)
COUNTED_COLUMNS = ("line_id", "led_tokens", "px_tokens", "section_names", "counted_at")
COUNTED_ROWS = [
    (1, None, 20_000, ["aim"], TUESDAY),
    (2, 16_385, 16_385, ["aim"], MONDAY),
    (3, 16_385, 16_384, None, MONDAY),
    (4, 512, 16_385, ["aim"], MONDAY),
    (5, 513, 1, ["aim."], MONDAY),
    (6, 16_384, 600, ["our aim"], MONDAY),
    (7, 1, 512, ["AIM"], MONDAY),
]

ID_COUNTS = [("train", 4, 3, 2), ("val", 2, 2, 2), ("test", 1, 1, 1)]
EXPECTED_COVERAGE = {
    ("train", "i"): (1, 1, 0.25),
    ("train", "m"): (1, 1, 0.25),
    ("train", "c"): (1, 1, 0.25),
    ("val", "r"): (2, 1, 0.5),
}

EXPECTED = {
    ids.id_counts: [*ID_COUNTS, ("all", 7, 6, 3)],
    streams.stream_id_counts: ID_COUNTS,
    ids.repeated_ids: [("a", 3, 2, 2, 1), ("", 2, 2, 1, 6)],
    ids.split_overlap: [
        ("train", "val", 1, 2, 0.5),
        ("train", "test", 0, 0, 0.0),
        ("val", "train", 1, 1, 0.5),
        ("val", "test", 1, 1, 0.5),
        ("test", "train", 0, 0, 0.0),
        ("test", "val", 1, 1, 1.0),
    ],
    headings.section_class_coverage: [
        (
            split,
            section_class,
            *EXPECTED_COVERAGE.get((split, section_class), (0, 0, 0.0)),
        )
        for split in ("train", "val", "test")
        for section_class in "ilmrcd"
    ],
    headings.unmatched_headings: [
        ("proof 2", 3, 2, 1),
        ("appendix", 1, 1, 2),
        ("res ults", 1, 1, 3),
    ],
    headings.heading_cleanup_effect: [
        ("none", 0, 3, 2),
        ("markup", 2, 5, 4),
        ("punctuation", 5, 5, 3),
        ("both", 5, 6, 4),
    ],
    selection.budget_sweep: [
        (512, 2, 2, 1, 1, 1),
        *((budget, 3, 3, 2, 1, 1) for budget in (1024, 2048, 4096, 8192)),
        (16_384, 4, 4, 3, 2, 16_385),
    ],
    selection.selection_verdicts: [
        (1, None, "no_count"),
        (2, None, "over_both"),
        (3, None, "over_led"),
        (4, None, "over_px"),
        (5, None, "no_heading"),
        (6, None, "selected"),
        (7, None, "selected"),
    ],
    lengths.token_length_histogram: [
        ("led", 1, 1, 1, 1 / 6),
        ("led", 512, 1, 512, 2 / 6),
        ("led", 1024, 1, 513, 3 / 6),
        ("led", 16_384, 1, 16_384, 4 / 6),
        ("led", 32_768, 2, 32_770, 1.0),
        ("px", 1, 1, 1, 1 / 7),
        ("px", 512, 1, 512, 2 / 7),
        ("px", 1024, 1, 600, 3 / 7),
        ("px", 16_384, 1, 16_384, 4 / 7),
        ("px", 32_768, 3, 52_770, 1.0),
    ],
    streams.stream_daily_token_stats: [
        (date(2024, 3, 4), "led", 6, 6, 50_180 / 6, 1, 16_385, 2),
        (date(2024, 3, 4), "px", 6, 6, 50_267 / 6, 1, 16_385, 2),
        (date(2024, 3, 5), "led", 1, 0, None, None, None, 0),
        (date(2024, 3, 5), "px", 1, 1, 20_000.0, 20_000, 20_000, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(sample, tmp_path_factory):
    tables = {
        "papers": [dict(zip(PAPER_COLUMNS, row), loaded_at=MONDAY) for row in PAPERS],
        "counted_papers": [dict(zip(COUNTED_COLUMNS, row)) for row in COUNTED_ROWS],
    }
    return write_corpus(
        tmp_path_factory.mktemp("worked"), sample, tables, files=2
    ).folder


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_keyword_hits_counts_each_heading_once_and_reports_sole_matches(
    spark, folder, sample
):
    hits = {"introduction": (1, 1, 0), "discussion": (1, 1, 0), "methods": (1, 1, 1)}
    hits["results"] = (3, 2, 1)
    expected = [
        (word, section_class, *hits.get(word, (0, 0, 0)))
        for word, section_class in sample.keywords.items()
    ]
    assert_same_rows(headings.keyword_hits(spark, folder), expected)


def test_cutoff_ties_break_by_lowest_article_id_then_line_id(spark, sample, tmp_path):
    longer_rows = [(100 + n, "long", 9, 9) for n in range(4_997)]
    selected_rows = [(6, None, 8, 9), (5, "a", 8, 8), (3, "b", 8, 8)]
    below_cutoff_rows = [(4, "b", 8, 8), (2, None, 8, 8), (1, "a", 7, 9)]
    columns = "line_id", "article_id", "led_tokens", "px_tokens"
    papers = [
        dict(zip(columns, row), section_names=["aim"], counted_at=MONDAY)
        for row in below_cutoff_rows + longer_rows + selected_rows
    ]
    corpus = write_corpus(tmp_path, sample, {"counted_papers": papers}, files=3)
    assert_same_rows(
        selection.selection_verdicts(spark, corpus.folder),
        [(*row[:2], "selected") for row in longer_rows + selected_rows]
        + [(*row[:2], "below_cut") for row in below_cutoff_rows],
    )
