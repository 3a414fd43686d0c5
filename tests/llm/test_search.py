"""Test that top-k search with block pruning exactly matches brute-force search."""

import math
import random

import numpy as np
import pytest

from longfolio.llm.search import BlockIndex, quantize, top_k
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.rows import with_colliding_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def search(spark, queries, rows, k, **options):
    input_dfs = (
        with_colliding_columns(spark.createDataFrame(data, SCHEMA))
        for data in (queries, rows)
    )
    return top_k(*input_dfs, k, weights_col="vector", **options)


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = (
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        )
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    ("spread", "options"),
    [(1, {"block_rows": 4, "shard_rows": 30}), (200, {}), (10**8, {})],
)
def test_results_match_brute_force(spark, spread, options):
    rng = random.Random(spread)
    lengths = rng.choices([0, 3, 6, 6, 6], k=200)
    vectors = (
        [rng.randint(-spread, spread) for _ in range(length)] for length in lengths
    )
    rows = list(enumerate(vectors, start=-50))
    assert_same_rows(
        search(spark, rows[::3], rows, 5, **options),
        brute_force_top_k(rows[::3], rows, 5),
    )


def test_prunes_most_blocks_for_clustered_documents():
    rng = np.random.default_rng(0)
    topics = np.repeat(np.eye(50, dtype=np.int64), 64, axis=0)
    weights = 100 * topics + rng.integers(0, 3, topics.shape)
    queries = weights[::100]
    _, scores, blocks_scored = BlockIndex(weights, 32).search(
        queries, 5, np.full(len(queries), -1)
    )
    assert (scores == -np.sort(-(queries @ weights.T))[:, :5]).all()
    assert blocks_scored <= 2 * len(queries)


def test_cross_shard_score_threshold_prunes_blocks_and_keeps_ties():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 10, (3200, 50))
    queries = rng.integers(0, 10, (20, 50))
    index = BlockIndex(weights, 32)
    no_exclusions = np.full(len(queries), -1)
    rows, scores, blocks_scored = index.search(queries, 5, no_exclusions)
    assert blocks_scored == 100 * len(queries)
    assert (
        index.search(queries, 5, no_exclusions, floors=10 * queries.sum(axis=1))[2] == 0
    )
    assert (
        index.search(queries, 5, no_exclusions, floors=scores[:, -1])[0] == rows
    ).all()


def test_block_reads_are_shared_across_queries():
    blocks_per_read = []

    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, blocks):
            blocks_per_read.append(np.size(blocks))
            return np.asarray(self)[blocks]

    rng = np.random.default_rng(2)
    weights, queries = (
        rng.integers(-9, 10, (num_rows, 32)) for num_rows in (8192, 500)
    )
    index = BlockIndex(weights, 32)
    index._forward = index._forward.view(ReadTrackingArray)
    _, _, blocks_scored = index.search(queries, 5, np.full(len(queries), -1))
    assert blocks_scored == 256 * len(queries)
    assert sum(blocks_per_read) < blocks_scored / 5


@pytest.mark.parametrize("k", [1, 5, 400])
@pytest.mark.parametrize("spread", [0, 1, 50])
def test_handles_ties_and_excluded_rows_across_blocks(spread, k):
    weights = np.random.default_rng(spread).integers(-spread, spread + 1, (301, 4))
    weights[::5] = weights[0]
    row_ids = np.arange(len(weights))
    rows, scores, _ = BlockIndex(weights, 3).search(weights, k, excluded=row_ids)
    ranks = range(min(k, len(weights) - 1))
    actual = [
        (n, rank + 1, rows[n, rank], scores[n, rank]) for n in row_ids for rank in ranks
    ]
    indexed_vectors = list(enumerate(weights.tolist()))
    assert actual == list(brute_force_top_k(indexed_vectors, indexed_vectors, k))


@pytest.mark.parametrize("size", [2**11, 2**13, 2**25, 2**27])
def test_distinguishes_large_scores_that_differ_by_one(spark, size):
    rows = [(n, [size + 1, n]) for n in range(1, 40)]
    result_df = search(spark, rows[:1], rows, 3, block_rows=1)
    assert_same_rows(result_df, brute_force_top_k(rows[:1], rows, 3))


def test_shards_with_fewer_than_k_rows_set_no_score_threshold(spark):
    rows = [(n, [n % 7 - 3, n % 4]) for n in range(24)]
    result_df = search(spark, rows, rows[:12], 5, block_rows=1, shard_rows=3)
    assert_same_rows(result_df, brute_force_top_k(rows, rows[:12], 5))


def test_skips_rows_with_nulls_and_deduplicates_ids(spark):
    rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (2, [1, 0]),
        (2, [3, 0]),
        (3, None),
        (4, [None]),
        (None, [9]),
    ]
    assert_same_rows(search(spark, rows, rows, 5), [(1, 1, 2, 3), (2, 1, 1, 3)])
    with_self_match_df = search(spark, rows[:1], rows, 5, skip_own_id=False)
    assert_same_rows(with_self_match_df, [(1, 1, 2, 3), (1, 2, 1, 2)])


def test_handles_nulls_and_duplicate_ids_consistently_across_shards(spark):
    valid_rows = [(n, [n % 5 - 2, n % 3][: n % 4]) for n in range(60)]
    superseded_rows = [(n, [-9]) for n, vector in valid_rows if vector]
    invalid_rows = [
        (n, vector) for n in range(50, 70) for vector in (None, [99, None], [None])
    ]
    rows = [
        *invalid_rows,
        *valid_rows,
        *valid_rows[::2],
        *superseded_rows,
        (None, [9, 9]),
        (None, None),
    ]
    result_df = search(spark, rows, rows, 3, block_rows=2, shard_rows=25)
    assert_same_rows(result_df, brute_force_top_k(valid_rows, valid_rows, 3))


def test_clamps_scores_that_overflow_int64(spark):
    rows = [(1, [2**62]), (2, [2**62]), (3, [1])]
    assert_same_rows(
        search(spark, rows[:1], rows, 5), [(1, 1, 2, 2**63 - 1), (1, 2, 3, 2**62)]
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    assert search(spark, [], [(1, [1])], 5).collect() == []
    assert search(spark, [(1, [1])], [], 5).collect() == []


def test_computes_weights_once_per_input(spark, monkeypatch):
    embeddings = [(1, [0.5]), (2, [0.25]), (3, [math.nan])]
    embeddings_df = spark.createDataFrame(embeddings, "vec_id bigint, v array<float>")
    quantized_df = embeddings_df.select("vec_id", quantize("v", 8).alias("weights"))
    plans = []
    checkpoint = type(embeddings_df).checkpoint
    with monkeypatch.context() as patch:
        patch.setattr(
            type(embeddings_df),
            "checkpoint",
            lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
        )
        result_df = top_k(quantized_df, quantized_df, 5)
    assert [plan.count("FLOOR(") for plan in plans] == [1, 1]
    assert_same_rows(result_df, [(1, 1, 2, 8), (2, 1, 1, 8)])


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in df.select(quantize("v", 256)).collect()]
    assert actual == [[128, -1], [], None, None, None, None]
