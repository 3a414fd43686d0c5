"""Add group aggregates to each row without shuffling all rows of a hot key to a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from longfolio.workspace import materialize

# Each slice of the key space has its own sketch, so no single task has to merge them all.
SLICES = 64
DEFAULT_COUNTERS = 256


def aggregate_hot_keys(
    df: DataFrame,
    key_col: str,
    aggregates: Mapping[str, Column],
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Return the hot keys with their exact ``aggregates``. Scans ``df`` twice.

    Spark's ``approx_top_k`` is a mergeable Misra-Gries sketch (Anderson et al. 2017): it finds
    every key whose share of its slice exceeds a small multiple of ``1 / counters``. A second pass
    verifies these candidates. There are at most ``SLICES * counters``, so they can be broadcast.
    """
    sketch = call_function("approx_top_k", col(key_col), lit(counters), lit(counters))
    candidates_df = (
        df.groupBy(pmod(xxhash64(key_col), lit(SLICES)))
        .agg(sketch.alias("summary"))
        .select(explode("summary.item").alias(key_col))
    )
    aggregated_df = (
        df.join(broadcast(candidates_df), key_col)
        .groupBy(key_col)
        .agg(
            count("*").alias("_rows"),
            *(agg.alias(name) for name, agg in aggregates.items())
        )
    )
    return materialize(aggregated_df.filter(col("_rows") > 1).drop("_rows"))


def with_group_aggregates(
    df: DataFrame,
    key_col: str,
    aggregates: Mapping[str, Column],
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Add ``aggregates`` to each row, grouped by ``key_col``, which must not contain nulls.

    Rows with hot keys get their aggregates through a broadcast join; only the remaining rows are
    shuffled. ``df`` is scanned several times and should be materialized.
    """
    hot_keys_df = aggregate_hot_keys(df, key_col, aggregates, counters)
    window = Window.partitionBy(key_col)
    non_skewed_df = df.join(
        broadcast(hot_keys_df.select(key_col)), key_col, "left_anti"
    )
    windowed_df = non_skewed_df.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    return windowed_df.unionByName(df.join(broadcast(hot_keys_df), key_col))
