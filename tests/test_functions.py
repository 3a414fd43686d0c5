"""Edge cases of the text, heading and keyword expressions."""

import sys

import pytest
from pyspark.sql.functions import col, concat, lit, parse_json, when

from longfolio.functions import headings
from longfolio.functions.text import as_text
from longfolio.operators import heading_reports
from longfolio.operators.dictionary import (
    DEFAULT_DICTIONARY,
    MAX_INLINE_KEYWORDS,
    SECTION_KEYWORDS,
    InlineDictionary,
    load_dictionary,
)
from longfolio.operators.sections import (
    classify_headings,
    explode_headings,
    with_recognised,
)
from longfolio.operators.selection import filter_within_budget
from longfolio.queries.inputs import read_papers_with_split
from longfolio.sources.tables import read_table
from tests.helpers import assert_same_rows, get_physical_plan


def make_df(spark, column, values):
    return spark.createDataFrame(list(enumerate(values)), f"line_id bigint, {column}")


def collect_column(df, column):
    return [row[0] for row in df.orderBy("line_id").select(column).collect()]


@pytest.mark.parametrize(
    ("cleanup", "cases"),
    [
        (
            headings.blank_punctuation,
            {
                '.,;:!?*&()[]{}|"': " " * 16,
                "a\\b-c/d'e": "a\\b-c/d'e",
                "1. aim.": "1  aim ",
                None: None,
            },
        ),
        (
            headings.strip_markup,
            {
                "[sec]aim": "aim",
                "[sec:le[sec1]vel2]x": "x",
                "[s*ec1]": "[sec1]",
                "[sec\u0663]x": "x",
                "[sec:intro] [SEC1]": "[sec:intro] [SEC1]",
                None: None,
            },
        ),
        (headings.normalize_heading, {"[sec:level2]*Results*:": "Results "}),
        (headings.canonical_heading, {" Proof  (2) ": "proof 2", None: ""}),
    ],
)
def test_heading_cleanups(spark, cleanup, cases):
    df = make_df(spark, "heading string", cases)
    assert collect_column(df, cleanup(col("heading"))) == list(cases.values())


def test_heading_words_match_python_lower_and_split(spark):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [f"A{sep}B" for sep in [*spaces, "\u200b", "\u180e", "\ufeff"]] + [
        "ΟΔΟΣ Σ",
        "İx",
    ]
    words = collect_column(
        make_df(spark, "h string", texts), headings.heading_words(col("h"))
    )
    assert words == [text.lower().split() for text in texts]


def test_as_text_strips_tags_from_arrays_but_not_strings(spark):
    array_df = make_df(
        spark,
        "text array<string>",
        [None, [], ["a", None, "", "b"], ["<S> a </S>", "<s>b</s>"], ["<<S>S>"]],
    )
    assert collect_column(array_df, as_text(array_df, "text")) == [
        "",
        "",
        "a  b",
        " a  <s>b</s>",
        "<S>",
    ]
    assert (
        collect_column(array_df, as_text(array_df, "text", strip_tags=False))[4]
        == "<<S>S>"
    )

    string_df = make_df(spark, "text string", ["<S> a </S>", None])
    assert collect_column(string_df, as_text(string_df, "text")) == ["<S> a </S>", ""]

    variant_df = make_df(
        spark, "text string", ['["<S>a", null, "b"]', '"<S>[1]"', "null", "[]", None]
    )
    variant_df = variant_df.withColumn("text", parse_json("text"))
    assert collect_column(variant_df, as_text(variant_df, "text")) == [
        "a b",
        "<S>[1]",
        "",
        "",
        "",
    ]


def test_recognised_flag_matches_whole_words_and_is_never_null(spark):
    unmatched = [
        None,
        [],
        [None],
        ["case-study"],
        ["introduction."],
        ["intro", "duction"],
    ]
    matched = [[None, "aim"], ["1. Introduction"], ["our\xa0results"], ["x\x1fmethods"]]
    papers = make_df(spark, "section_names array<string>", unmatched + matched)
    flags = collect_column(with_recognised(papers, DEFAULT_DICTIONARY), "recognised")
    assert flags == [False] * len(unmatched) + [True] * len(matched)


def test_last_matching_keyword_determines_section_class(spark):
    papers = make_df(
        spark, "section_names array<string>", [["Results and Discussion", 'it\'s "x"']]
    )
    for dictionary, expected in (
        (DEFAULT_DICTIONARY, [("discussion", "c"), (None, None)]),
        (
            InlineDictionary({"results": "r", "it's": "z"}),
            [("results", "r"), ("it's", "z")],
        ),
        (InlineDictionary({}), [(None, None)] * 2),
    ):
        classified = classify_headings(explode_headings(papers), dictionary)
        assert_same_rows(classified.select("keyword", "section_class"), expected)


def test_large_inline_dictionary_matches_every_keyword(spark):
    dictionary = InlineDictionary(
        {f"é🔭{n}": str(n % 7) for n in range(MAX_INLINE_KEYWORDS)}
    )
    words = spark.range(2 * MAX_INLINE_KEYWORDS).withColumn(
        "word", concat(lit("é🔭"), "id")
    )
    expected = when(col("id") < MAX_INLINE_KEYWORDS, (col("id") % 7).cast("string"))
    assert words.filter(
        ~dictionary.class_of(col("word")).eqNullSafe(expected)
    ).isEmpty()


def test_default_keywords_match_sample_corpus(sample):
    assert SECTION_KEYWORDS == sample.keywords


@pytest.mark.parametrize(
    "job",
    [
        with_recognised,
        lambda papers, dictionary: classify_headings(
            explode_headings(papers), dictionary
        ),
        heading_reports.class_coverage,
        heading_reports.keyword_hits,
        heading_reports.unmatched_headings,
        heading_reports.cleanup_effect,
    ],
)
def test_joined_dictionary_matches_inline_dictionary(spark, awkward, job):
    papers = read_papers_with_split(spark, awkward.folder)
    keywords_df = read_table(spark, awkward.folder, "section_keywords")
    joined = job(papers, load_dictionary(keywords_df, max_inline=3))
    assert "Join" in get_physical_plan(joined)
    assert_same_rows(joined, job(papers, load_dictionary(keywords_df)).collect())


def test_budget_filter_is_inclusive_per_column_and_drops_nulls(spark):
    counts = [(16_384, 5), (16_385, 1), (1, 6), (None, 1), (1, None)]
    counted = spark.createDataFrame(counts, "a bigint, b bigint")
    assert_same_rows(filter_within_budget(counted, {"a": 16_384, "b": 5}), counts[:1])
