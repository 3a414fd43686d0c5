"""Tests for revision upserts and atomic updates to stored tables."""

import pytest
from pyspark.sql.functions import col, lit

from longfolio.operators.counting import body_counter
from longfolio.plans.revisions import merge_revisions
from longfolio.queries.revisions import counted_corpus_upsert
from longfolio.sources.filesystem import FileSystem
from longfolio.sources.stored_table import StoredTable
from longfolio.sources.tables import read_table
from tests.brute_force import get_latest_revisions
from tests.helpers import as_written, assert_same_rows, read_output


def make_versions_df(spark, *rows):
    return spark.createDataFrame(rows, "article_id string, version int")


def test_upsert_applies_latest_revisions_and_is_idempotent(spark, corpus, tmp_path):
    revisions = corpus.rows("paper_revisions")
    latest_revisions = get_latest_revisions(revisions)
    unchanged_papers = [
        p for p in corpus.counted if p["article_id"] not in latest_revisions
    ]
    expected = [
        p | {"origin": "paper", "row_id": p["line_id"]} for p in unchanged_papers
    ]
    expected += [
        corpus.count(revision)
        | {"origin": "revision", "row_id": revision["revision_id"]}
        for revision in latest_revisions.values()
    ]
    for _ in range(2):
        assert_same_rows(
            counted_corpus_upsert(spark, corpus.folder, tmp_path), expected
        )
        rejected = [as_written(r) for r in revisions if r["article_id"] is None]
        assert_same_rows(read_output(tmp_path / "rejected"), rejected)


def test_unrevised_rows_keep_stored_counts(spark, awkward, tokenizers, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    sentinel_counts = dict.fromkeys(["led_tokens", "px_tokens"], lit(-1).cast("bigint"))
    table.replace(
        read_table(spark, awkward.folder, "papers").withColumns(sentinel_counts)
    )
    revisions_df = read_table(spark, awkward.folder, "paper_revisions")
    merge_revisions(
        table, revisions_df, body_counter(tokenizers), f"{tmp_path}/rejected"
    )
    flags_df = (
        table.read().selectExpr("revision_id IS NULL", "led_tokens = -1").distinct()
    )
    assert_same_rows(flags_df, [(True, True), (False, False)])


def test_interrupt_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_versions_df(spark, ("a", 0), ("a", 0), (None, 0)))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "publish", raise_interrupt)
        table.upsert(make_versions_df(spark, ("a", 1)))
    reopened = StoredTable(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [("a", 0), ("a", 0), (None, 0)])
    assert len(reopened.unused_folders()) == 1


def test_upsert_compacts_patches_and_removes_replaced_folders(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_patches=2)
    table.replace(make_versions_df(spark, ("a", 0), (None, 0)))
    expected = {"a": 0, None: 0}
    for version in range(1, 5):
        changes = {"a": version, f"new{version}": version}
        table.upsert(make_versions_df(spark, *changes.items()))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert len(list(tmp_path.glob("rows-*"))) == 2


def test_empty_upsert_is_noop_and_small_patches_do_not_rewrite_large_base(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), max_patches=1)
    table.replace(
        spark.range(5_000).selectExpr("md5(string(id)) AS article_id", "0 AS version")
    )
    base_folders = list(tmp_path.glob("rows-*"))
    table.upsert(make_versions_df(spark))
    assert list(tmp_path.glob("rows-*")) == base_folders
    for version in range(1, 4):
        table.upsert(make_versions_df(spark, ("a", version)))
    assert list(tmp_path.glob("rows-000000-*")) == base_folders
    assert_same_rows(table.read().groupBy("version").count(), [(0, 5_000), (3, 1)])


def test_restarts_reuse_replaced_folders_but_keep_previous_snapshot_readable(
    spark, tmp_path
):
    StoredTable(spark, str(tmp_path)).replace(make_versions_df(spark, ("a", 0)))
    for version in range(1, 7):
        table = StoredTable(spark, str(tmp_path))
        previous_df = table.read()
        table.replace(previous_df.withColumn("version", col("version") + 1))
        assert_same_rows(
            previous_df.union(table.read()), [("a", version - 1), ("a", version)]
        )
    assert len(list(tmp_path.glob("rows-*"))) == 3
