"""Estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from longfolio.operators import sketches
from longfolio.operators.sampled_means import sampled_token_means
from longfolio.queries import estimates
from longfolio.queries.inputs import read_papers_with_split
from tests.brute_force import replace_punctuation, group_rows, words


def test_approx_quantiles_are_within_rank_error(spark, corpus):
    rows = estimates.approx_token_quantiles(spark, corpus.folder).collect()
    assert len({(row.tokenizer, row.pct) for row in rows}) == len(rows) == 12
    for row in rows:
        stored = corpus.table("counted_papers")[f"{row.tokenizer}_tokens"]
        counts = sorted(stored.drop_null().to_pylist())
        assert row.n_papers == len(counts)
        if not counts:
            assert row.tokens is None
            continue
        min_rank = bisect_left(counts, row.tokens) + 1
        max_rank = bisect_right(counts, row.tokens)
        tolerance = 0.001 * len(counts) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(counts) * row.pct / 100
            <= max_rank + tolerance
        )


def test_distinct_ids_per_day_and_overall(spark, corpus):
    papers = [p | {"day": str(p["loaded_at"].date())} for p in corpus.rows("papers")]
    periods = group_rows(papers, "day") | {"all": papers}
    rows = estimates.approx_id_counts(spark, corpus.folder).collect()
    assert sorted(row.period for row in rows) == sorted(periods)
    for row in rows:
        ids = [
            p["article_id"] for p in periods[row.period] if p["article_id"] is not None
        ]
        assert row.total_entries == len(ids)
        assert row.distinct_ids == pytest.approx(len(set(ids)), rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_count_empty_string_id(spark):
    id_expr = (
        "CASE id WHEN 0 THEN '' WHEN 1 THEN NULL ELSE string(id) END AS article_id"
    )
    date_expr = "DATE'2024-03-01' + int(least(id, 2)) AS loaded_at"
    papers = spark.range(300_002).selectExpr(id_expr, date_expr)
    daily = sketches.daily_id_sketches(papers)
    assert daily.agg(F.max(length("sketch"))).first()[0] < 40_000
    actual = {
        row.period: row.distinct_ids for row in sketches.id_estimates(daily).collect()
    }
    assert (actual["2024-03-01"], actual["2024-03-02"]) == (1, 0)
    assert actual["all"] == pytest.approx(300_001, rel=0.03)


def assert_frequency_estimates(rows, true_counts):
    total = true_counts.total()
    reported = {row.heading: row.estimated_count for row in rows}
    assert {row.total_headings for row in rows} <= {total}
    assert {h for h, n in true_counts.items() if n >= 0.005 * total} <= set(reported)
    for heading, estimate in reported.items():
        assert true_counts[heading] >= 0.004 * total
        assert abs(estimate - true_counts[heading]) <= 0.001 * total


def test_frequent_headings(spark, corpus):
    headings = (
        h for paper in corpus.rows("papers") for h in paper["section_names"] or []
    )
    true_counts = Counter(
        filter(None, (" ".join(words(replace_punctuation(h))) for h in headings))
    )
    assert_frequency_estimates(
        estimates.approx_frequent_headings(spark, corpus.folder).collect(), true_counts
    )


def test_frequent_headings_when_cardinality_exceeds_sketch_capacity(spark):
    heading_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    papers = spark.range(260_000).selectExpr(f"array({heading_expr}) AS section_names")
    (row,) = sketches.frequent_headings(papers).collect()
    assert (row.heading, row.total_headings) == ("in", 260_000)
    assert abs(row.estimated_count - 1_300) <= 260


def assert_mean_estimates(rows, corpus, max_sample_size):
    splits = group_rows(corpus.counted, "orig_split")
    assert len(rows) == 2 * len(splits)
    for row in rows:
        counts = [paper[f"{row.tokenizer}_tokens"] for paper in splits[row["split"]]]
        assert row.n_papers == len(counts)
        assert 1 <= row.n_sampled <= max_sample_size(len(counts))
        assert row.mean_tokens == pytest.approx(sum(counts) / len(counts), rel=0.05)


def test_sampled_means(spark, corpus):
    rows = estimates.sampled_token_means(spark, corpus.folder).collect()
    assert_mean_estimates(rows, corpus, lambda n: max(1_000, n / 10))


def test_small_sample_means_are_accurate_and_independent_of_partitioning(
    spark, sample, tokenizers
):
    papers = read_papers_with_split(spark, sample.folder)
    baseline, repartitioned = (
        sorted(sampled_token_means(df, tokenizers, min_sample=100).collect())
        for df in (papers, papers.repartition(5))
    )
    assert_mean_estimates(baseline, sample, lambda n: 100)
    assert [row.mean_tokens for row in baseline] == pytest.approx(
        [row.mean_tokens for row in repartitioned]
    )


def test_large_split_is_sampled_at_ten_percent(spark, tokenizers):
    body_expr = "array(repeat('the ', 1 + id % 9)) AS article_text"
    papers = spark.range(300_000).selectExpr(
        "id AS line_id", "'train' AS split", body_expr
    )
    for row in sampled_token_means(papers, tokenizers).collect():
        assert 29_900 <= row.n_sampled <= 30_000
