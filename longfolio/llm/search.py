"""Exact top-k search by integer inner product, with block-max pruning (Mallia et al. 2024).

Documents are split into blocks of adjacent ids, and each block stores the minimum and maximum
weight of every term. Weighted by a query, these give an upper bound on the block's scores. A query
visits blocks in descending order of bound, scores each through its forward index, and stops at the
first bound below its k-th best score. That threshold is updated after 1, 4, 16, ... blocks. Within
each such wave, a block is scored in one batch for all queries that visit it.

Spark cogroups size-limited document shards with size-limited query groups and merges the top k of
each pair. Neither side is broadcast or collected. Each query first searches only the shard its own
id maps to. The k-th score there is a lower bound (``floor``) for all shards, so those with no
competitive documents can be pruned on their block bounds alone.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from longfolio.shipping import register_module_by_value
from longfolio.workspace import materialize

register_module_by_value(__name__)

DEFAULT_BLOCK_ROWS = 32
DEFAULT_SHARD_ROWS = 8192

_WAVE_GROWTH = 4

# Prefer floats, as they are the only types with fast matrix multiplication.
_EXACT_INTEGER_LIMITS = {np.float32: 2**24, np.float64: 2**52, np.int64: 2**62}

_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    values = (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(values, lambda x: floor(x * float(scale))))


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    id_col: str = "vec_id",
    weights_col: str = "weights",
    skip_own_id: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    shard_rows: int = DEFAULT_SHARD_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, one-based ``rank``, document id and ``score``.

    Both inputs have integer ids and integer weight arrays. Ties are broken by the smaller id.
    Shorter vectors are zero-padded and scores are clamped to 64 bits. Rows with a null id, vector
    or weight are dropped, and duplicate ids keep the greatest vector. Queries without candidates
    produce no rows. Other columns are ignored. ``block_rows`` and ``shard_rows`` affect only the
    execution plan, not the result.
    """
    if min(k, block_rows, shard_rows) < 1:
        raise ValueError("k and the sizes of blocks and shards must be positive")
    queries, documents = (
        _prepare_vectors(df, id_col, weights_col) for df in (queries, documents)
    )
    num_groups, num_shards = (
        max(1, math.ceil(df.count() / shard_rows)) for df in (queries, documents)
    )

    def search_shard(query_table: pa.Table, doc_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(doc_table):
            return pa.table(
                list(np.zeros((3, 0), np.int64)), ["query_id", "id", "score"]
            )
        doc_table = doc_table.sort_by("id")
        query_ids = query_table["id"].to_numpy()
        doc_ids = doc_table["id"].to_numpy()
        self_indices = (
            pc.index_in(query_table["id"], doc_table["id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        query_matrix, doc_matrix = _to_padded_matrices(
            query_table["weights"], doc_table["weights"]
        )
        excluded = self_indices if skip_own_id else np.full(len(self_indices), -1)
        floors = query_table["floor"].fill_null(_NO_SCORE).to_numpy()
        rows, scores, _ = BlockIndex(doc_matrix, block_rows).search(
            query_matrix, k, excluded, floors
        )
        query_indices, ranks = np.nonzero(scores != _NO_SCORE)
        hits = [
            query_ids[query_indices],
            doc_ids[rows[query_indices, ranks]],
            scores[query_indices, ranks],
        ]
        return pa.table(hits, ["query_id", "id", "score"])

    # Co-locate each id range. A range holds about one block of rows, so partitions stay balanced.
    range_hash = xxhash64(expr(f"id div {block_rows}"))
    shard_id = pmod(range_hash, lit(num_shards))
    documents = documents.withColumn("shard", shard_id)
    queries = queries.withColumns(
        {"shard": shard_id, "floor": lit(None).cast("bigint")}
    )
    if num_shards > 1:
        queries = _with_score_lower_bounds(
            queries, documents, search_shard, k, math.ceil(num_groups / num_shards)
        )
    grouped_queries = _replicate_and_group(
        queries.withColumn("group", pmod(range_hash, lit(num_groups))),
        "shard",
        num_shards,
    )
    grouped_docs = _replicate_and_group(documents, "group", num_groups)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        grouped_queries.cogroup(grouped_docs)
        .applyInArrow(search_shard, _HITS_SCHEMA)
        .select("query_id", rank.alias("rank"), col("id").alias(id_col), "score")
        .filter(col("rank") <= k)
    )


class BlockIndex:
    """Index of matrix rows in blocks, with each block's maximum and minimum weight per term."""

    def __init__(self, weights: np.ndarray, block_rows: int):
        self._rows = len(weights)
        num_blocks = math.ceil(len(weights) / block_rows)
        self._members = np.arange(num_blocks * block_rows).reshape(
            num_blocks, block_rows
        )
        self._forward = weights.take(self._members, axis=0, mode="clip")
        self._extremes = np.hstack(
            [self._forward.max(axis=1), self._forward.min(axis=1)]
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded: np.ndarray,
        floors: np.ndarray | None = None,
    ) -> tuple:
        """Return each query's top ``k`` rows, their scores, and the number of blocks scored.

        All queries process each wave of blocks together. Per query, ``excluded`` can specify one
        row to skip and ``floors`` a minimum score.
        """
        min_scores = np.full(len(queries), _NO_SCORE + 1)
        thresholds = min_scores if floors is None else np.maximum(min_scores, floors)
        upper_bounds = self._bounds(queries)
        block_scores = np.full(upper_bounds.shape, _NO_SCORE)
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        num_scored = 0
        for cutoff in _wave_cutoffs(upper_bounds):
            should_score = upper_bounds >= np.maximum(cutoff, thresholds)
            if not should_score.any():
                continue
            num_scored += np.count_nonzero(should_score)
            upper_bounds[should_score] = _NO_SCORE
            for block in np.flatnonzero(should_score.any(axis=1)):
                query_indices = np.flatnonzero(should_score[block])
                block_scores[block, query_indices] = self._top_scores(
                    block, queries.take(query_indices, axis=0)
                )
            # The top k rows are in the top k blocks, plus one in case a block ranks high due to the
            # excluded row. On ties, argmax picks the first block, which has the lower row indices.
            for _ in range(k + 1):
                max_scores = block_scores.max(axis=0)
                active = np.flatnonzero(max_scores >= thresholds)
                if not len(active):
                    break
                blocks = (block_scores == max_scores)[:, active].argmax(axis=0)
                block_scores[blocks, active] = _NO_SCORE
                candidate_rows = self._members[blocks]
                candidate_scores = _to_int64(
                    self._forward[blocks] @ queries[active, :, None]
                )[..., 0]
                candidate_scores[
                    (candidate_rows >= self._rows)
                    | (candidate_rows == excluded[active, None])
                ] = _NO_SCORE
                candidate_scores[candidate_scores < thresholds[active, None]] = (
                    _NO_SCORE
                )
                rows[active], scores[active] = _select_top_k(
                    np.hstack([rows[active], candidate_rows]),
                    np.hstack([scores[active], candidate_scores]),
                    k,
                )
                thresholds[active] = np.maximum(thresholds[active], scores[active, -1])
        return rows, scores, num_scored

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        split_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        return _to_int64(self._extremes @ split_by_sign.T)

    def _top_scores(self, block: int, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum score in a block, using one matrix multiplication."""
        return _to_int64((self._forward[block] @ queries.T).max(axis=0))


def _wave_cutoffs(upper_bounds: np.ndarray) -> np.ndarray:
    """Return the lowest block bound that each query visits in each wave.

    Small early waves raise the pruning threshold. Larger later waves then batch many queries
    against the same block.
    """
    wave_ends = [1]
    while wave_ends[-1] < len(upper_bounds):
        wave_ends.append(min(wave_ends[-1] * _WAVE_GROWTH, len(upper_bounds)))
    return np.sort(upper_bounds, axis=0)[[-end for end in wave_ends]]


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` rows and scores, breaking ties by the lower row index."""
    top_indices = np.lexsort((rows, ~scores))[:, :k]
    return np.take_along_axis(rows, top_indices, axis=1), np.take_along_axis(
        scores, top_indices, axis=1
    )


def _prepare_vectors(df: DataFrame, id_col: str, weights_col: str) -> DataFrame:
    vectors_df = df.select(
        col(id_col).cast("bigint").alias("id"),
        col(weights_col).cast("array<bigint>").alias("weights"),
    )
    # If this were a filter, predicate pushdown would duplicate the expression for the weights.
    valid_weights = when(forall("weights", isnotnull), col("weights"))
    deduped_df = (
        vectors_df.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.max(valid_weights).alias("weights"))
    )
    return materialize(deduped_df.filter(isnotnull("weights")))


def _with_score_lower_bounds(
    queries: DataFrame,
    documents: DataFrame,
    search_fn: Callable,
    k: int,
    num_groups: int,
) -> DataFrame:
    """Set each query's ``floor`` to its k-th score in its own ``shard``; null if there is none."""
    with_group_df = queries.withColumn("group", pmod(xxhash64("id"), lit(num_groups)))
    cogrouped = with_group_df.groupBy("group", "shard").cogroup(
        _replicate_and_group(documents, "group", num_groups)
    )
    floors_df = (
        cogrouped.applyInArrow(search_fn, _HITS_SCHEMA)
        .groupBy(col("query_id").alias("id"))
        .agg(when(count("*") == k, F.min("score")).alias("floor"))
    )
    return materialize(queries.drop("floor").join(floors_df, "id", "left"))


def _replicate_and_group(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Replicate each row to every partition of the other side and group by the cogroup keys."""
    partition_ids = sequence(lit(0), lit(num_partitions - 1)).cast("array<bigint>")
    return df.withColumn(partition_col, explode(partition_ids)).groupBy(
        "group", "shard"
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad two vector columns to equal width, using the fastest dtype with exact products."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    num_terms = max(1, *(int(length.max()) for length in lengths))
    matrices, score_bound = [], float(num_terms)
    for column, length in zip(columns, lengths):
        matrix = np.zeros((len(length), num_terms), np.int64)
        matrix[np.arange(num_terms) < length[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        score_bound *= max(1.0, float(matrix.max()), -float(matrix.min()))
        matrices.append(matrix)
    exact_dtype = next(
        (
            dtype
            for dtype, limit in _EXACT_INTEGER_LIMITS.items()
            if score_bound < limit
        ),
        object,
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]


def _to_int64(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = products.clip(_NO_SCORE + 1, -(_NO_SCORE + 1))
    return products.astype(np.int64)
