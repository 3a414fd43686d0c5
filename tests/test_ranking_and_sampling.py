"""Ranks are exact; samples and splits are exactly sized and independent of partitioning."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from longfolio.functions.ordering import longest_first, fraction_to_count
from longfolio.operators import joins, ranking, sampling
from longfolio.operators.selection import rank_longest, rank_longest_fraction
from longfolio.operators.statistics import length_ratios, token_statistics
from longfolio.plans.recipe import Recipe
from longfolio.plans.stages import select_samples
from longfolio.queries import selection
from longfolio.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    as_written,
    assert_exact_split,
    assert_same_rows,
    assert_uncorrelated,
    get_physical_plan,
    read_output,
)


@pytest.fixture
def uncoalesced(spark):
    """A session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def skewed(uncoalesced):
    """Papers with a hot key: a third of the rows share the same article ID and token counts."""
    return uncoalesced.range(30_000, numPartitions=5).selectExpr(
        "id AS line_id",
        "IF(id % 3 = 0, 'hot', nullif(string(id DIV 2), '7')) AS article_id",
        "IF(id % 3 = 0, 950, pmod(hash(id), 1000)) AS led_tokens",
        "IF(id % 3 = 0, 1, id % 4) AS px_tokens",
        "nullif(id % 4, 3) AS split",
    )


def with_split(papers, **options):
    return papers.withColumn("split", sampling.split_by_id(papers, **options))


def test_split_sizes_round_half_to_even():
    expected = {
        0: (0, 0, 0),
        1: (1, 0, 0),
        3: (2, 0, 1),
        5: (4, 0, 1),
        10: (8, 1, 1),
        13: (10, 2, 1),
        25: (20, 2, 3),
        35: (28, 4, 3),
        5000: (4000, 500, 500),
    }
    assert {n: sampling.split_sizes(n) for n in expected} == expected
    assert [fraction_to_count(n, 0.1) for n in (25, 35)] == [2, 4]
    assert fraction_to_count(45, 0.7) == 32


@given(st.integers(0, 10**12), st.floats(0, 1), st.floats(0, 1))
def test_split_sizes_sum_to_total(total, train_share, val_share):
    sizes = sampling.split_sizes(total, train_share, val_share)
    assert sum(sizes) == total and min(sizes) >= 0


def test_out_of_range_settings_raise_value_error():
    for invalid_call in (
        lambda: fraction_to_count(1, 1.5),
        lambda: Recipe(papers=0),
        lambda: Recipe(train_share=80),
    ):
        with pytest.raises(ValueError):
            invalid_call()


@pytest.mark.parametrize("bound", [ranking.MAX_BOUNDED_K, 10])
def test_top_k_is_exact_below_and_above_max_bounded_k(skewed, monkeypatch, bound):
    monkeypatch.setattr(ranking, "MAX_BOUNDED_K", bound)
    papers = [row.asDict() for row in skewed.collect()]
    assert_same_rows(rank_longest(skewed, 2_000), brute_force.longest(papers, 2_000))
    assert_same_rows(
        rank_longest_fraction(skewed, 0.4), brute_force.longest(papers, 12_000)
    )

    order = longest_first()
    groups = brute_force.group_rows(papers, "split").values()
    assert_same_rows(
        ranking.first_k_per_group(skewed, "split", order, 700, "length_rank"),
        [paper for group in groups for paper in brute_force.longest(group, 700)],
    )


@pytest.mark.parametrize("n", [0, 1, 3, 25, 35])
def test_small_splits(spark, n):
    papers = spark.range(2 * n).selectExpr("string(id DIV 2) AS article_id")
    assert_exact_split(with_split(papers).collect())


def test_split_depends_only_on_distinct_ids_and_seed(skewed):
    def collect_assignments(papers, seed=42):
        return set(
            with_split(papers, seed=seed).select("article_id", "split").collect()
        )

    baseline = collect_assignments(skewed)
    assert (None, None) in baseline
    assert_exact_split(baseline - {(None, None)})
    assert (
        collect_assignments(skewed.select("article_id").distinct().repartition(7))
        == baseline
    )
    assert len(collect_assignments(skewed, seed=43) & baseline) / len(
        baseline
    ) == pytest.approx(0.66, abs=0.02)


def test_split_is_unchanged_when_buckets_exceed_single_task_limit(skewed, monkeypatch):
    expected = with_split(skewed).collect()
    monkeypatch.setattr(ranking, "MAX_BOUNDED_K", 10)
    assert_same_rows(with_split(skewed), expected)


def test_split_sizes_are_exact_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "draw", lambda key, seed: pmod(xxhash64(key), lit(3)))
    assert_exact_split(with_split(spark.range(50).toDF("article_id")).collect())


@pytest.mark.parametrize(("fraction", "taken"), [(0, 0), (0.1, 2), (0.3, 8), (1, 25)])
def test_sample_sizes_are_exact(spark, fraction, taken):
    assert (
        sampling.with_sample_flag(spark.range(25), fraction, "id")
        .filter("taken")
        .count()
        == taken
    )


def test_take_fraction(spark, corpus):
    rows = sorted(selection.take_fraction(spark, corpus.folder).collect())
    papers = corpus.rows("papers")
    assert_same_rows(
        [row[:2] for row in rows], [(p["line_id"], p["article_id"]) for p in papers]
    )
    assert sum(row.taken for row in rows) == round(0.8 * len(rows))
    if lower_half := [row.taken for row in rows[: len(rows) // 2]]:
        assert abs(sum(lower_half) / len(lower_half) - 0.8) <= 2 / math.sqrt(len(rows))
    ids_df = read_table(spark, corpus.folder, "papers").select("line_id", "article_id")
    assert_same_rows(sampling.with_sample_flag(ids_df.repartition(7), 0.8), rows)


def test_shuffled_output_is_ordered_by_position(spark, corpus, tmp_path):
    rows = (
        selection.seeded_shuffle(spark, corpus.folder, tmp_path)
        .orderBy("position")
        .collect()
    )
    papers = {paper["line_id"]: as_written(paper) for paper in corpus.rows("papers")}
    assert [row.position for row in rows] == list(range(1, len(papers) + 1))
    assert read_output(tmp_path / "shuffled") == [papers[row.line_id] for row in rows]
    assert_uncorrelated(range(len(rows)), [row.line_id for row in rows])


def test_shuffle_order_depends_only_on_seed(skewed):
    def collect_shuffled_ids(df, **options):
        shuffled = sampling.shuffle(df.select("line_id"), **options)
        return [row.line_id for row in shuffled.collect()]

    baseline = collect_shuffled_ids(skewed, partitions=1)
    assert collect_shuffled_ids(skewed.repartition(7), partitions=13) == baseline
    assert_uncorrelated(baseline, collect_shuffled_ids(skewed, seed=43))


def test_selected_sample_order_is_independent_of_partitioning(spark, awkward):
    counted = read_table(spark, awkward.folder, "counted_papers")
    repartitioned = select_samples(counted.repartition(7), partitions=1)
    assert select_samples(counted).collect() == repartitioned.collect()


@pytest.mark.parametrize("hot_is_taken", [True, False])
def test_exclude_ids_without_broadcast_is_correct_and_avoids_skew(skewed, hot_is_taken):
    excluded_ids = ["11", "11", None, *(["hot"] * 3 if hot_is_taken else [])]
    excluded_df = skewed.sparkSession.createDataFrame(
        zip(excluded_ids), "article_id string"
    )
    result = joins.exclude_ids(skewed, excluded_df, max_broadcast_bytes=0)
    assert "Broadcast" not in get_physical_plan(result)
    expected = [
        row
        for row in skewed.collect()
        if row.article_id not in filter(None, excluded_ids)
    ]
    assert_same_rows(result, expected)
    if not hot_is_taken:
        partition_counts = result.groupBy(spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < 10_000


def test_medians_are_exact_and_average_the_middle_pair(spark):
    counts = [(1, None), (2, None), (3, None), (10, None), (None, None)]
    counted = spark.createDataFrame(counts, "led_tokens bigint, px_tokens bigint")
    assert_same_rows(
        token_statistics(counted, budget=3),
        [
            ("led", 4, 16, 4.0, 2.5, 1, 10, 1),
            ("px", 0, None, None, None, None, None, 0),
        ],
    )


def test_median_ratio_is_exact_within_and_across_buckets(spark):
    groups = {
        "across": [1, 2, 50, 90],
        "within": [100_001, 100_002, 100_003, 100_004, 100_005, 100_006],
        "tied": [1, 7, 7, 7],
        "odd": [3, 4, 9],
        "single": [5],
    }
    rows = [
        (name, length, 2)
        for name, body_lengths in groups.items()
        for length in body_lengths
    ]
    counted = spark.createDataFrame(rows, "name string, body bigint, summary bigint")
    medians = length_ratios(counted, "body", "summary", "name").select(
        "name", "median_ratio"
    )
    assert_same_rows(
        medians, [(name, brute_force.figures(b)[1] / 2) for name, b in groups.items()]
    )


@pytest.mark.parametrize(
    ("ids", "train_share"), [(25, 0.8), (35, 0.8), (5, 0.7), (9, 1 / 3)]
)
def test_single_window_split_matches_distributed_split(spark, ids, train_share):
    papers = spark.range(-2, 2 * ids).selectExpr(
        "IF(id < 0, NULL, string(id div 2)) AS article_id"
    )
    expected = papers.withColumn(
        "split", sampling.split_by_id(papers, train_share)
    ).collect()
    assert_same_rows(
        papers.withColumn("split", sampling.split_bounded_by_id(train_share)), expected
    )
