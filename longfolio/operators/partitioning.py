"""Derive partition counts from the size of a file scan, so they need no manual tuning."""

import logging

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from longfolio.functions.constants import constant
from longfolio.functions.ordering import DEFAULT_SEED, uniform_hash

# Part files are numbered with five digits; beyond that their names no longer sort numerically.
MAX_ORDERED_PARTS = 100_000

_SAMPLES_PER_RANGE = 20

# Sampling takes one pass unless a partition's row count exceeds this multiple of the average.
_MAX_SKEW_FACTOR = 3

logger = logging.getLogger(__name__)


def spread(scan: DataFrame, min_partitions: int) -> DataFrame:
    """Repartition a scan to ``min_partitions`` unless it already has at least that many splits."""
    num_splits = _num_partitions(scan)
    if num_splits > min_partitions:
        logger.info(
            "Keeping the input's %d splits rather than shuffling to %d",
            num_splits,
            min_partitions,
        )
    return scan if num_splits >= min_partitions else scan.repartition(min_partitions)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small Parquet scan across all cores, as it may have only one row group."""
    return (
        scan
        if _num_partitions(scan) >= 4 * _default_parallelism(scan)
        else scan.repartition(_default_parallelism(scan))
    )


def num_sort_partitions(scan: DataFrame) -> int:
    """Return the partition count for sorting and writing a full scan: about one per input split."""
    return min(
        max(_num_partitions(scan), _default_parallelism(scan)), MAX_ORDERED_PARTS
    )


def cap_ordered_parts(requested: int) -> int:
    """Cap the number of part files at ``MAX_ORDERED_PARTS``, warning if it is exceeded."""
    if requested > MAX_ORDERED_PARTS:
        logger.warning(
            "Only %d parts, not %d, can be kept in order", MAX_ORDERED_PARTS, requested
        )
    return min(requested, MAX_ORDERED_PARTS)


def range_partition_id(key: Column, reference_df: DataFrame, num_ranges: int) -> Column:
    """Return the zero-based range id of a struct ``key`` among ``num_ranges`` roughly equal ranges.

    Spark's built-in range partitioning samples the same rows it shuffles, so it reads them twice.
    This samples 20 keys per range from ``reference_df`` instead, reading only the key columns.
    """
    keys = reference_df.select(key.alias("key"))
    sample = _sample_keys(keys, num_ranges * _SAMPLES_PER_RANGE)
    boundaries = [
        sample[len(sample) * n // num_ranges].asDict()
        for n in range(1, num_ranges)
        if sample
    ]
    boundaries = constant(
        boundaries, f"array<{keys.schema['key'].dataType.simpleString()}>"
    )

    def bisect(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= key, index + step).otherwise(
            index
        )

    steps = lit([2**bit for bit in reversed(range(num_ranges.bit_length()))])
    return aggregate(steps, lit(0), bisect)


def _sample_keys(keys: DataFrame, sample_size: int) -> list[Row]:
    """Return the ``sample_size`` keys with the lowest hashes (a bottom-k sample), sorted by key.

    The hash cutoff decreases as the key count grows. To avoid a separate count, each task makes a
    low estimate of the total from the rows it has read so far. Only a heavily skewed partition
    overestimates and drops keys that belong in the sample, which triggers a second pass.
    """
    # The lower 33 bits of Spark's row id are the row's index in its partition.
    rows_read = monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    sample = _collect_lowest_hashes(
        keys, sample_size, rows_read * _num_partitions(keys) / _MAX_SKEW_FACTOR
    )
    max_hash = max(row.draw for row in sample) if len(sample) == sample_size else 1
    if any(row.chance < max_hash for row in sample):
        estimated_count = sum(1 / min(row.chance, max_hash) for row in sample)
        sample = _collect_lowest_hashes(
            keys, sample_size, lit(estimated_count / _MAX_SKEW_FACTOR)
        )
    return [row.key for row in sample]


def _collect_lowest_hashes(
    keys: DataFrame, sample_size: int, estimated_count: Column
) -> list[Row]:
    """Collect each sampled ``key``, its hash (``draw``) and partition sampling rate (``chance``)."""
    columns = {
        "draw": uniform_hash("key", DEFAULT_SEED),
        "chance": sample_size / estimated_count,
    }
    is_sampled = col("draw") < col("chance")
    candidates = keys.withColumns({**columns, "split": spark_partition_id()}).filter(
        is_sampled
    )
    # A partition's last estimate is its most accurate, so apply that rate to its earlier keys too.
    final_rate = F.min("chance").over(Window.partitionBy("split"))
    sample_df = (
        candidates.withColumn("chance", final_rate)
        .filter(is_sampled)
        .orderBy("draw")
        .limit(sample_size)
    )
    return sample_df.agg(sort_array(collect_list(struct("key", *columns)))).first()[0]


def _num_partitions(scan: DataFrame) -> int:
    return scan.rdd.getNumPartitions()


def _default_parallelism(scan: DataFrame) -> int:
    return scan.sparkSession.sparkContext.defaultParallelism
