"""Exact ranking and top-k for tables too large to sort in a single task.

Sort keys must define a total order, which a unique last column ensures; ties on the other columns
then cause no skew. Pass only the sort key columns, and join wide rows back to the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from longfolio.functions.constants import constant
from longfolio.session import overridden
from longfolio.workspace import materialize

MAX_BOUNDED_K = 100_000
"""Maximum number of narrow rows that may be ranked in a single task and broadcast."""

_MAX_SALT_BUCKETS = 1024
_MAX_CANDIDATE_ROWS = 2_000_000

# For k up to this threshold (default 1,000), Spark limits a window to k rows before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a 1-based global rank by ``order`` as column ``name``.

    Rows are numbered within each partition of a range-partitioned sort, then offset by the sizes
    of the preceding partitions. The sort is checkpointed because its range boundaries are sampled.
    """
    rank_columns = {"_part": spark_partition_id(), name: _row_number_in_partition()}
    numbered = materialize(df.orderBy(*order).withColumns(rank_columns))
    partition_sizes = dict(numbered.groupBy("_part").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset = get(constant(offsets, "array<bigint>"), "_part")
    return numbered.withColumn(name, col(name) + offset).drop("_part")


def with_bounded_rank(
    df: DataFrame, order: Sequence[Column], at_most: int, name: str
) -> DataFrame:
    """Like :func:`with_rank`, but cheaper when the row count bound ``at_most`` is small."""
    if at_most > MAX_BOUNDED_K:
        return with_rank(df, order, name)
    return df.withColumn(name, row_number().over(Window.orderBy(*order)).cast("bigint"))


def first_k(df: DataFrame, order: Sequence[Column], k: int, name: str) -> DataFrame:
    """Return the top ``k`` rows by ``order``, with a 1-based rank in column ``name``.

    Spark's built-in top-k sends ``k`` rows per input split to one task, which can be billions for a
    large table. An intermediate top-k over a bounded number of salt buckets caps that task's input.
    """
    if k > MAX_BOUNDED_K:
        # Materialize first: sorting scans its input twice, which could rerun the tokenizers.
        return with_rank(materialize(df), order, name).filter(col(name) <= k)
    local_top_k = df.sortWithinPartitions(*order).filter(
        _row_number_in_partition() <= k
    )
    salted = (
        local_top_k.withColumn("_heat", _heat(k)).repartition("_heat").drop("_heat")
    )
    return with_bounded_rank(salted.orderBy(*order).limit(k), order, k, name)


def first_k_per_group(
    df: DataFrame, group_column: str, order: Sequence[Column], k: int, name: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked and checkpointed.

    To avoid skew from large groups, rows are ranked per salt bucket first and then per group.
    """
    if k > MAX_BOUNDED_K:
        ranked = with_rank(materialize(df), [col(group_column), *order], name)
        min_ranks = ranked.groupBy(col(group_column).alias("_group")).agg(
            F.min(name).alias("_start")
        )
        return (
            ranked.join(min_ranks, col(group_column).eqNullSafe(col("_group")))
            .withColumn(name, col(name) - col("_start") + 1)
            .filter(col(name) <= k)
            .drop("_group", "_start")
        )
    ranked = df.withColumn("_heat", _heat(k))
    for partition_keys in ([group_column, "_heat"], [group_column]):
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        ranked = ranked.withColumn(name, rank).filter(col(name) <= k)
    with overridden(df.sparkSession, {_WINDOW_GROUP_LIMIT_CONF: str(k)}):
        return materialize(
            ranked.drop("_heat").withColumn(name, col(name).cast("bigint"))
        )


def _row_number_in_partition() -> Column:
    """Return the 1-based row number in the partition, from the lower 33 bits of Spark's row id."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1


def _heat(k: int) -> Column:
    """Assign one salt bucket per input split, so that rows can be pruned before the shuffle."""
    return spark_partition_id() % min(
        _MAX_SALT_BUCKETS, _MAX_CANDIDATE_ROWS // max(k, 1)
    )
