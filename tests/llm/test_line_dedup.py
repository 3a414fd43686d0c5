"""Test winnowing-based line deduplication against a brute-force comparison of all line runs."""

import random

import pytest

from longfolio.llm.line_dedup import MinRunLength, delete_repeated_runs, fingerprints
from tests.helpers import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    with_colliding_columns,
    words,
)


def filled_lines(text):
    return [line for line in (text or "").split("\n") if words(line)]


def brute_force_dedup(texts, min_run):
    seen, results = set(), []
    for lines in map(filled_lines, texts):
        duplicate_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line.strip(" \t\r\x0b\x0c") for line in lines[start:end])
                if (
                    len(run) >= min_run.lines
                    or len(words(" ".join(run))) >= min_run.words
                ):
                    duplicate_indices.update(range(start, end) if run in seen else ())
                    seen.add(run)
        results.append(
            [line for index, line in enumerate(lines) if index not in duplicate_indices]
        )
    return results


def deduplicate_texts(spark, texts, min_run=MinRunLength()):
    rows = delete_repeated_runs(documents(spark, texts), min_run).collect()
    return [row.text for row in sorted(rows, key=lambda row: row.doc_id)]


@pytest.mark.parametrize(
    "at_least", [MinRunLength(), MinRunLength(1, 50), MinRunLength(5, 12)]
)
def test_line_dedup_matches_brute_force(spark, at_least):
    rng = random.Random(1)
    line_pool = [
        make_random_text(rng, length) for length in (1, 2, 2, 3, 3, 5, 8, 30, 30, 60)
    ] + ["", "  "]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    deduped_texts = deduplicate_texts(spark, texts, at_least)
    assert list(map(filled_lines, deduped_texts)) == brute_force_dedup(texts, at_least)


def test_removes_only_duplicate_runs_meeting_min_length(spark):
    passage = make_random_text(random.Random(2), 50)
    cases = {
        f"a\nb\nc\nd\n{passage}": f"a\nb\nc\nd\n{passage}",
        "x\n\n a\r\nb\n\nc\nd\ny\n": "x\n\ny\n",
        "a\nb\nz": "a\nb\nz",
        f"before\n{passage}\nafter": "before\nafter",
        "p\nq\nr\nmiddle\np\nq\nr": "p\nq\nr\nmiddle",
        "b\nc\nd": "",
        None: None,
    }
    assert deduplicate_texts(spark, list(cases)) == list(cases.values())


def test_detects_duplicate_run_whose_lines_first_appear_separately(spark):
    texts = ["a\n1\nb\n2\nc", "a\nb\nc", "a\nb\nc"]
    assert deduplicate_texts(spark, texts) == [*texts[:2], ""]


def test_deduplicates_long_text_and_fingerprints_about_half_its_lines(spark):
    text = "\n".join(f"line {number}" for number in range(30_000))
    assert deduplicate_texts(spark, [text, f"own\n{text}\nend"]) == [text, "own\nend"]
    assert (
        13_000 < fingerprints(documents(spark, [text]), MinRunLength()).count() < 17_000
    )


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    rows = [(None, "a\nb\nc"), (None, "a\nb\nc"), (1, "a\nb\nc\nd"), (1, "a\nb\nc\nd")]
    result = delete_repeated_runs(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    expected = [(None, "a\nb\nc", 0), (1, "d", 3)] * 2
    assert_same_rows(
        [(row.doc_id, row.text, row.deleted_lines) for row in result], expected
    )
    assert_colliding_columns_preserved(result, "deleted_lines")


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_texts(spark, []) == []
