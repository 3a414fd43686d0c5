"""Tests that new releases preserve held-out splits and recounts report selection changes."""

from collections import Counter

import pytest

from longfolio.plans.recipe import Recipe
from longfolio.plans.releases import ExtendedSplit
from longfolio.plans.stages import split_papers
from longfolio.queries import releases
from longfolio.sources.tables import read_table, write_table
from tests import brute_force
from tests.helpers import as_written, assert_same_rows, read_output

HELD_IDS_SCHEMA = "article_id string, held_by string"


def make_sequential_ids(spark, count):
    return spark.range(count).selectExpr("string(id) AS article_id")


def test_extend_splits_respects_pins_and_sizes_and_writes_outputs(
    spark, corpus, tmp_path
):
    held_rows = corpus.rows("held_ids")
    pinned_splits = {
        row["article_id"]: split
        for split in ("val", "test")
        for row in held_rows
        if (row["held_by"] or "").endswith(f"/{split}")
    }
    rows = releases.extend_splits(
        spark, corpus.folder, str(tmp_path), release="v9"
    ).collect()
    splits = {row.article_id: row["split"] for row in rows}
    assert_same_rows(
        rows,
        [
            (
                p["line_id"],
                id_,
                pinned_splits.get(id_, splits[id_]),
                id_ in pinned_splits,
            )
            for p in corpus.rows("papers")
            if (id_ := p["article_id"]) is not None
        ],
    )
    holdout_size = len(splits) - round(0.8 * len(splits))
    sizes = Counter(splits.values())
    pinned_counts = Counter(
        pinned_splits[id_] for id_ in splits if id_ in pinned_splits
    )
    assert sizes["val"] == max(pinned_counts["val"], round(holdout_size / 2))
    assert sizes["test"] == max(
        pinned_counts["test"], holdout_size - round(holdout_size / 2)
    )

    for name in ("train", "val", "test", "rejected"):
        papers = [
            p
            for p in corpus.rows("papers")
            if splits.get(p["article_id"], "rejected") == name
        ]
        assert_same_rows(
            read_output(tmp_path / "splits" / name), map(as_written, papers)
        )
    expected_held = [
        (id_, f"v9/{split}") for id_, split in splits.items() if split != "train"
    ]
    assert_same_rows(read_table(spark, str(tmp_path), "held_ids"), expected_held)


@pytest.mark.parametrize(
    ("held", "sizes"),
    [
        (
            [(0, "a/val"), (0, "b/test"), (1, "a/train"), (2, None), (99, "a/val")],
            (16, 2, 2, 1),
        ),
        ([(n, "a/test") for n in range(5)], (13, 2, 5, 5)),
        ([(n, "a/val") for n in range(19)], (0, 19, 1, 19)),
    ],
)
def test_unpinned_ids_fill_test_then_val_until_exhausted(spark, held, sizes):
    held_df = spark.createDataFrame(
        [(str(n), held_by) for n, held_by in held], HELD_IDS_SCHEMA
    )
    rows = ExtendedSplit(make_sequential_ids(spark, 20), held_df).papers().collect()
    counts = Counter(row["split"] for row in rows)
    assert (
        counts["train"],
        counts["val"],
        counts["test"],
        sum(row.pinned for row in rows),
    ) == sizes


def test_first_release_matches_plain_split_and_next_has_no_leakage(spark):
    first_release = ExtendedSplit(
        make_sequential_ids(spark, 100), spark.createDataFrame([], HELD_IDS_SCHEMA)
    )
    plain_split = split_papers(make_sequential_ids(spark, 100)).collect()
    assert_same_rows(first_release.papers().drop("pinned"), plain_split)
    next_release = ExtendedSplit(
        make_sequential_ids(spark, 300), first_release.held_ids("v1"), Recipe(seed=7)
    )
    splits = dict(next_release.papers().drop("pinned").collect())
    assert Counter(splits.values()) == {"train": 240, "val": 30, "test": 30}
    assert all(splits[id_] == split for id_, split in plain_split if split != "train")


def test_recount_reports_selection_changes_and_is_idempotent(
    spark, corpus, tokenizers, tmp_path
):
    before = corpus.rows("counted_papers")
    recipe = Recipe(papers=30)
    after = [
        corpus.count(paper) | {"section_names": paper["section_names"]}
        for paper in before
    ]
    old_ids, new_ids = (
        {
            paper["line_id"]
            for paper in brute_force.selection(papers, corpus.keywords, k=30)
        }
        for papers in (before, after)
    )

    def build_expected_row(stored, recounted):
        was_selected = recounted["line_id"] in old_ids
        is_selected = recounted["line_id"] in new_ids
        row = recounted | {
            "movement": ["outside", "entered", "left", "kept"][
                2 * was_selected + is_selected
            ]
        }
        for name in ("led", "px"):
            count = stored[f"{name}_tokens"]
            row[f"{name}_change"] = (
                None if count is None else recounted[f"{name}_tokens"] - count
            )
        return row

    result_df = releases.recount_and_reselect(
        spark, corpus.folder, str(tmp_path), recipe=recipe
    )
    assert_same_rows(result_df, map(build_expected_row, before, after))
    assert_same_rows(read_table(spark, str(tmp_path), "counted_papers"), after)
    selected = [
        as_written(p, ["led_tokens", "px_tokens"])
        for p in after
        if p["line_id"] in new_ids
    ]
    assert_same_rows(read_output(tmp_path / "selectedSamples.txt"), selected)

    keywords_df = read_table(spark, corpus.folder, "section_keywords")
    write_table(keywords_df, str(tmp_path), "section_keywords")
    rerun_df = releases.recount_and_reselect(
        spark, str(tmp_path), None, tokenizers, recipe
    )
    assert {row[4:] for row in rerun_df.collect()} <= {
        (0, 0, "kept"),
        (0, 0, "outside"),
    }


@pytest.mark.parametrize(
    "query", [releases.extend_splits, releases.recount_and_reselect]
)
def test_release_refuses_to_overwrite_input(spark, awkward, query):
    with pytest.raises(ValueError, match="would change the input"):
        query(spark, awkward.folder, awkward.folder)
