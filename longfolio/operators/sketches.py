"""Approximate corpus statistics, computed cheaply from fixed-size sketches.

Sketches are merged in two stages, so that no task receives one from every input split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from longfolio.functions.headings import canonical_heading
from longfolio.operators.reshaping import unpivot_columns
from longfolio.schema import COUNT_COLUMNS

PERCENTS = (25, 50, 75, 90, 95, 99)

_MERGE_GROUPS = 1024

# 2**15 registers: at most 32 KB per sketch, for a standard error of 0.6%.
_ID_SKETCH_BITS = 15

# About 400 KB per sketch, for a rank error below 0.02% of the papers.
_QUANTILE_SKETCH_SIZE = 2**14


def _merge_group_id() -> Column:
    """Assign each input split to a group for the first merge stage."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("lane")


def token_quantiles(
    counted: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate quantiles of the stored token counts with a KLL sketch, without interpolation."""
    names = COUNT_COLUMNS.values()
    partial_sketches = counted.groupBy(_merge_group_id()).agg(
        *(
            kll_sketch_agg_bigint(name, _QUANTILE_SKETCH_SIZE).alias(name)
            for name in names
        )
    )
    sketches = partial_sketches.agg(
        *(
            kll_merge_agg_bigint(name, _QUANTILE_SKETCH_SIZE).alias(name)
            for name in names
        )
    )
    n_papers = kll_sketch_get_n_bigint("sketch")
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return (
        unpivot_columns(sketches, COUNT_COLUMNS, value="sketch")
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .select(
            "tokenizer",
            "pct",
            n_papers.alias("n_papers"),
            when(n_papers > 0, get(quantiles, "index")).alias("tokens"),
        )
    )


def daily_id_sketches(papers: DataFrame, time_column: str = "loaded_at") -> DataFrame:
    """Return the exact count and a HyperLogLog sketch of each day's non-null article ids."""
    # Hash the ids first: empty strings are valid ids, but the sketch would skip them.
    id_hash = when(col("article_id").isNotNull(), xxhash64("article_id"))
    partial_sketches = papers.groupBy(
        col(time_column).cast("date").alias("day"), _merge_group_id()
    ).agg(
        count("article_id").alias("n"),
        hll_sketch_agg(id_hash, _ID_SKETCH_BITS).alias("sketch"),
    )
    return partial_sketches.groupBy("day").agg(
        F.sum("n").alias("total_entries"), hll_union_agg("sketch").alias("sketch")
    )


def id_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct id counts from stored sketches, per day and overall (period ``all``)."""
    aggregates = (
        coalesce(F.sum("total_entries"), lit(0)).alias("total_entries"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_ids"),
    )
    daily = sketches.groupBy(col("day").cast("string").alias("period")).agg(*aggregates)
    return daily.unionByName(sketches.agg(lit("all").alias("period"), *aggregates))


def frequent_headings(
    papers: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find headings with a relative frequency of at least ``min_support``.

    Runs in one pass with fixed memory. The count error is below ``tolerance`` times the total
    number of headings, and no heading rarer than ``min_support - tolerance`` is reported.
    """
    threshold = min_support - tolerance / 2
    # The sketch error is at most 3.5 / n_counters of all items, which is below half the tolerance.
    n_counters = int(10 / tolerance)
    max_candidates = int(1 / (min_support - tolerance)) + 1
    headings = papers.select(
        explode(transform("section_names", canonical_heading)).alias("h")
    )
    return (
        headings.filter(col("h") != "")
        .groupBy(_merge_group_id())
        .agg(
            expr(f"approx_top_k_accumulate(h, {n_counters}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant: a global aggregate fails to combine sketches on an empty partition.
        .groupBy(lit(0).alias("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("n").alias("total"),
        )
        .withColumn("top", expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
        .select(inline("top").alias("heading", "estimated_count"), "total")
        .filter(col("estimated_count") >= threshold * col("total"))
        .withColumnRenamed("total", "total_headings")
    )
