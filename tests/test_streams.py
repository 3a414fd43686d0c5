"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import random

import pytest

from longfolio.functions import tokens
from longfolio.operators.dictionary import MAX_INLINE_KEYWORDS, load_dictionary
from longfolio.plans.recipe import Recipe
from longfolio.queries import ids, streams
from longfolio.sources.tables import read_table, stream_table
from longfolio.streaming.appending import counted_corpus_job
from longfolio.streaming.merging import longest_eligible_job, revision_upsert_job
from tests import brute_force
from tests.corpora import add_file, write_corpus
from tests.helpers import (
    as_written,
    assert_same_rows,
    read_output,
    split_valid_and_bad_lines,
)


def expected_from_sql(statement):
    return lambda corpus: corpus.sql(statement).to_pylist()


def counted_and_marked(corpus):
    eligible = brute_force.selection(
        corpus.pooled, corpus.keywords, k=len(corpus.pooled)
    )
    eligible_line_ids = {paper["line_id"] for paper in eligible}
    return [
        paper | {"eligible": paper["line_id"] in eligible_line_ids}
        for paper in corpus.pooled
    ]


def latest_counted(corpus):
    return map(
        corpus.count,
        brute_force.get_latest_revisions(corpus.rows("paper_revisions")).values(),
    )


STREAM_CASES = {
    streams.stream_basic_dataset: (
        "paper_lines",
        expected_from_sql(streams.FLAT_LINES_SQL),
    ),
    streams.stream_counted_corpus: ("papers", counted_and_marked),
    streams.stream_longest_eligible: (
        "counted_papers",
        expected_from_sql(streams.LONGEST_ELIGIBLE_SQL),
    ),
    streams.stream_daily_token_stats: (
        "counted_papers",
        expected_from_sql(streams.DAILY_TOKEN_STATS_SQL),
    ),
    streams.stream_id_counts: ("papers", expected_from_sql(ids.SPLIT_ID_COUNTS_SQL)),
    streams.stream_revision_upsert: ("paper_revisions", latest_counted),
}


def delete_last_commit(output_dir):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    commits_dir = output_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query", [streams.stream_counted_corpus, streams.stream_revision_upsert]
)
def test_token_counting_streams_match_brute_force(spark, corpus, query):
    assert_same_rows(query(spark, corpus.folder), STREAM_CASES[query][1](corpus))


@pytest.mark.parametrize("query", STREAM_CASES)
def test_batch_replay_after_restart_does_not_lose_or_duplicate_rows(
    spark, awkward, tmp_path, query
):
    table, get_expected = STREAM_CASES[query]
    rows = awkward.rows(table)
    random.Random(3).shuffle(rows)
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    write_corpus(input_dir, awkward, {})
    for batch_index in range(3):
        add_file(input_dir, awkward, table, rows[batch_index::3])
        result_df = query(spark, str(input_dir), str(output_dir))
        if batch_index == 1:
            delete_last_commit(output_dir)
    assert_same_rows(result_df, get_expected(awkward))

    if table == "paper_lines":
        quarantined = [
            r
            for path in output_dir.glob("flat/status=bad/*")
            for r in read_output(path)
        ]
        assert_same_rows(quarantined, split_valid_and_bad_lines(rows)[1])
    if table == "paper_revisions":
        rejected = [
            r
            for folder in output_dir.glob("rejected/batch=*")
            for r in read_output(folder)
        ]
        assert_same_rows(
            rejected, [as_written(r) for r in rows if r["article_id"] is None]
        )


def test_later_batches_evict_papers_from_top_k(spark, awkward, tmp_path):
    counted_df = stream_table(
        spark, awkward.folder, "counted_papers", files_per_batch=1
    )
    job = longest_eligible_job(counted_df, str(tmp_path), recipe=Recipe(papers=20))
    expected = brute_force.selection(
        awkward.rows("counted_papers"), awkward.keywords, k=20
    )
    assert_same_rows(job.catch_up(), expected)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3


def test_batch_skips_write_when_top_k_is_unchanged(spark, awkward, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "out"
    rows = awkward.rows("counted_papers")
    write_corpus(input_dir, awkward, {"counted_papers": rows})
    expected = streams.stream_longest_eligible(
        spark, str(input_dir), str(output_dir)
    ).collect()
    files_before = set(output_dir.glob("selection/*/part-*"))
    add_file(
        input_dir,
        awkward,
        "counted_papers",
        [rows[0] | {"line_id": 1, "led_tokens": None}],
    )
    assert_same_rows(
        streams.stream_longest_eligible(spark, str(input_dir), str(output_dir)),
        expected,
    )
    assert set(output_dir.glob("selection/*/part-*")) == files_before


def test_stream_supports_dictionary_too_large_to_inline(
    spark, awkward, tokenizers, tmp_path
):
    filler_df = spark.range(MAX_INLINE_KEYWORDS).selectExpr("'filler' || id", "'m'")
    keywords_df = read_table(spark, awkward.folder, "section_keywords")
    dictionary = load_dictionary(keywords_df.union(filler_df))
    papers_df = stream_table(spark, awkward.folder, "papers").filter(
        "orig_split <> 'train'"
    )
    counted_df = counted_corpus_job(
        papers_df, str(tmp_path), tokenizers, dictionary
    ).catch_up()
    assert_same_rows(counted_df, counted_and_marked(awkward))


def test_tokenizers_are_broadcast_once_for_all_batches(
    spark, awkward, tokenizers, tmp_path, monkeypatch
):
    calls, broadcast = [], tokens.broadcast_with_code
    monkeypatch.setattr(
        tokens, "broadcast_with_code", lambda v: calls.append(v) or broadcast(v)
    )
    revisions_df = stream_table(
        spark, awkward.folder, "paper_revisions", files_per_batch=1
    )
    revision_upsert_job(revisions_df, str(tmp_path), tokenizers).catch_up()
    assert len(calls) == 1 and len(list(tmp_path.glob("rejected/batch=*"))) == 3
