"""Preparation query results and output files match a plain Python reference implementation."""

import math

import pytest

from longfolio.operators import joins, ranking
from longfolio.plans.recipe import Recipe
from longfolio.queries import preparation
from longfolio.schema import SPLITS
from tests import brute_force
from tests.helpers import (
    as_written,
    assert_exact_split,
    assert_same_rows,
    assert_uncorrelated,
    read_output,
    split_valid_and_bad_lines,
)

COUNT_AND_RANK_COLUMNS = ("led_tokens", "px_tokens", "length_rank")

# Small enough that both the token budget and the top-k limit drop papers from every test corpus.
SMALL_BUDGET_RECIPE = Recipe(budget=600, papers=45)


def test_counted_corpus(spark, corpus, tmp_path):
    assert_same_rows(
        preparation.counted_corpus(spark, corpus.folder, tmp_path), corpus.pooled
    )
    expected = [
        as_written(p, COUNT_AND_RANK_COLUMNS)
        | {"LEDtextT": p["led_tokens"], "PXtextT": p["px_tokens"]}
        for p in corpus.pooled
    ]
    assert_same_rows(read_output(tmp_path / "counted/countedTokens"), expected)


def test_selected_samples(spark, corpus, tmp_path):
    for recipe in (Recipe(), SMALL_BUDGET_RECIPE):
        rows = preparation.selected_samples(
            spark, corpus.folder, tmp_path, recipe
        ).collect()
        rows.sort(key=lambda row: row.position)
        counted = corpus.rows("counted_papers")
        selected = brute_force.selection(
            counted, corpus.keywords, recipe.budget, recipe.papers
        )
        by_line_id = {paper["line_id"]: paper for paper in selected}
        assert sorted(row.line_id for row in rows) == sorted(by_line_id)
        assert [row.position for row in rows] == list(range(1, len(selected) + 1))

        ordered_papers = [by_line_id[row.line_id] for row in rows]
        written = read_output(tmp_path / "selectedSamples.txt")
        assert written == [
            as_written(paper, COUNT_AND_RANK_COLUMNS) for paper in ordered_papers
        ]
        for column in ("line_id", "led_tokens"):
            assert_uncorrelated(
                range(len(rows)), [paper[column] for paper in ordered_papers]
            )
        assert [path.name for path in tmp_path.iterdir()] == ["selectedSamples.txt"]


def test_exact_split(spark, corpus, tmp_path):
    rows = preparation.exact_split(spark, corpus.folder, tmp_path).collect()
    assert_exact_split(rows)
    assignments = {row.line_id: row["split"] for row in rows}
    papers = corpus.rows("papers")
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (p["line_id"], p["article_id"])
            for p in papers
            if p["article_id"] is not None
        ],
    )
    for name in (*SPLITS, "rejected"):
        expected = [
            as_written(p)
            for p in papers
            if assignments.get(p["line_id"], "rejected") == name
        ]
        assert_same_rows(read_output(tmp_path / "splits" / name), expected)

    id_splits = sorted({(row.article_id, row["split"]) for row in rows})
    if lower_half := [
        split == "train" for _, split in id_splits[: len(id_splits) // 2]
    ]:
        assert abs(sum(lower_half) / len(lower_half) - 0.8) <= 2 / math.sqrt(
            len(id_splits)
        )


def test_cleaned_splits_output_preserves_other_columns(spark, awkward, tmp_path):
    rows = preparation.cleaned_splits(spark, awkward.folder, tmp_path).collect()
    cleaned = {row.line_id: row.section_names for row in rows}
    for split, papers in brute_force.group_rows(
        awkward.rows("papers"), "orig_split"
    ).items():
        expected = [
            as_written(p | {"section_names": cleaned[p["line_id"]]}) for p in papers
        ]
        assert_same_rows(read_output(tmp_path / "cleaned" / split), expected)


def test_curate_corpus(spark, corpus, tmp_path):
    for recipe in (Recipe(), SMALL_BUDGET_RECIPE):
        result = preparation.curate_corpus(spark, corpus.folder, tmp_path, recipe)
        selected = brute_force.selection(
            corpus.pooled, corpus.keywords, recipe.budget, recipe.papers
        )
        assert_same_rows(
            result.drop("split"), [p for p in selected if p["article_id"] is not None]
        )
        rows = result.collect()
        assert_exact_split(rows)

        assignments = {row.line_id: row["split"] for row in rows}
        for name in (*SPLITS, "rejected"):
            expected = [
                p for p in selected if assignments.get(p["line_id"], "rejected") == name
            ]
            written = read_output(tmp_path / "curated" / f"{name}.txt")
            assert_same_rows(
                written,
                [as_written(paper, COUNT_AND_RANK_COLUMNS) for paper in expected],
            )
            assert_uncorrelated(
                range(len(written)), [paper["line_id"] for paper in written]
            )


@pytest.mark.parametrize(
    "query", [preparation.selected_samples, preparation.curate_corpus]
)
def test_selection_too_large_to_broadcast_gives_same_rows_and_files(
    spark, awkward, tmp_path, monkeypatch, query
):
    def run_query(output_dir):
        rows = query(spark, awkward.folder, output_dir, SMALL_BUDGET_RECIPE).collect()
        return sorted(rows), {
            file.name: file.read_bytes() for file in output_dir.rglob("*.txt")
        }

    expected = run_query(tmp_path / "bounded")
    for module in (joins, ranking):
        monkeypatch.setattr(module, "MAX_BOUNDED_K", 10)
    assert run_query(tmp_path / "unbounded") == expected


def test_curate_from_files(spark, corpus, tmp_path):
    result = preparation.curate_from_files(
        spark, corpus.folder, str(tmp_path), SMALL_BUDGET_RECIPE
    )
    papers, bad_lines = split_valid_and_bad_lines(corpus.pooled_lines)
    counted = [corpus.count(paper) for paper in papers]
    selected = brute_force.selection(
        counted, corpus.keywords, SMALL_BUDGET_RECIPE.budget, SMALL_BUDGET_RECIPE.papers
    )
    flat_papers = [
        p
        | {
            name: brute_force.joined(p[name])
            for name in ("article_text", "abstract_text")
        }
        for p in selected
        if p["article_id"] is not None
    ]
    assert_same_rows(result.drop("split"), flat_papers)
    rows = result.collect()
    assert_exact_split(rows)

    assert_same_rows(read_output(tmp_path / "counted/quarantine"), bad_lines)
    rejected = [paper["line_id"] for paper in read_output(tmp_path / "splits/rejected")]
    assert sorted(rejected) == sorted(
        p["line_id"] for p in selected if p["article_id"] is None
    )
    for split in SPLITS:
        line_ids = {row.line_id for row in rows if row["split"] == split}
        summaries = [p["abstract_text"] for p in selected if p["line_id"] in line_ids]
        max_tokens = max(
            (corpus.led(brute_force.untagged(s)) for s in summaries), default="null"
        )
        report = (
            (tmp_path / f"analysis/analysis_split_{split}.txt").read_text().splitlines()
        )
        assert len(report) == 18
        assert report[0] == f"Total entries:{len(line_ids)}"
        assert report[5] == f"LED: Max Summary Tokens:{max_tokens}"


def test_curate_short_context(spark, corpus, tmp_path):
    expected = []
    for split, papers in brute_force.group_rows(corpus.counted, "orig_split").items():
        flat_papers = []
        for paper in papers:
            body = brute_force.untagged(paper["article_text"])
            summary = brute_force.untagged(paper["abstract_text"])
            counts = {"led_tokens": corpus.led(body), "px_tokens": corpus.px(body)}
            flat_papers.append(
                paper | counts | {"split": split, "body": body, "summary": summary}
            )
        expected += brute_force.selection(flat_papers, corpus.keywords, 1_024, 65)
    assert_same_rows(
        preparation.curate_short_context(spark, corpus.folder, tmp_path), expected
    )
