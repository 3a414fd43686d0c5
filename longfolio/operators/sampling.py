"""Deterministic shuffling, and random samples and splits of exact size.

All of these order rows by a seeded hash of a key. A sample or split is a contiguous range of that
order, so only its boundary keys need to be found. Each row is then labelled by comparing it with
the boundaries. Papers are never joined or shuffled for this, and hot keys cause no skew.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    bround,
    col,
    dense_rank,
    desc,
    least,
    lit,
    shiftright,
    when,
)

from longfolio.functions.ordering import (
    DEFAULT_SEED,
    draw,
    fraction_to_count,
    uniform_hash,
)
from longfolio.operators.partitioning import cap_ordered_parts, num_sort_partitions
from longfolio.operators.ranking import with_rank, with_bounded_rank

TRAIN_FRACTION = 0.8
VAL_FRACTION_OF_REST = 0.5

_BUCKET_BITS = 8


def random_order(key: str, seed: int = DEFAULT_SEED) -> list[Column]:
    """Return the sort keys for a seeded pseudo-random ordering of ``key``."""
    return [draw(key, seed), col(key)]


def with_random_position(
    rows: DataFrame, key: str = "line_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position``: each row's 1-based rank in the order produced by :func:`shuffle`."""
    return with_rank(rows, random_order(key, seed), "position")


def shuffle(
    rows: DataFrame,
    key: str = "line_id",
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Sort the rows in seeded random order, both across and within partitions.

    The hash is uniform, so equal-width hash ranges give balanced partitions. This avoids the extra
    scan that a global sort needs to sample its range boundaries.
    """
    partitions = cap_ordered_parts(partitions or num_sort_partitions(rows))
    partition = least(
        (uniform_hash(key, seed) * partitions).cast("int"), lit(partitions - 1)
    )
    return rows.repartitionById(partitions, partition).sortWithinPartitions(
        random_order(key, seed)
    )


def with_sample_flag(
    rows: DataFrame, fraction: float, key: str = "line_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``taken``, true for exactly ``fraction`` of the rows. ``key`` must be unique."""
    (is_sampled,) = _build_cutoff_conditions(
        rows.select(key), seed, lambda total: [fraction_to_count(total, fraction)]
    )
    return rows.withColumn("taken", is_sampled)


def split_sizes(
    total: int,
    train_share: float = TRAIN_FRACTION,
    val_share_of_rest: float = VAL_FRACTION_OF_REST,
) -> tuple[int, int, int]:
    """Return the train, val and test sizes for ``total`` ids."""
    train_size = fraction_to_count(total, train_share)
    val_size = fraction_to_count(total - train_size, val_share_of_rest)
    return train_size, val_size, total - train_size - val_size


def split_by_id(
    papers: DataFrame,
    train_share: float = TRAIN_FRACTION,
    val_share_of_rest: float = VAL_FRACTION_OF_REST,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a column assigning exact fractions of the distinct ids to train, val and test.

    Rows with the same id get the same split, which prevents leakage between splits. The result
    depends only on the set of ids. Rows with a null id get a null split.
    """
    ids = papers.select("article_id").dropna().distinct()
    return split_by_sizes(
        ids, lambda n: split_sizes(n, train_share, val_share_of_rest)[:2], seed
    )


def split_bounded_by_id(
    train_share: float = TRAIN_FRACTION,
    val_share_of_rest: float = VAL_FRACTION_OF_REST,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Like :func:`split_by_id`, but as a window expression, for tables known to be small."""
    has_id = col("article_id").isNotNull()
    order = random_order("article_id", seed)
    rank = dense_rank().over(Window.partitionBy(has_id).orderBy(*order))
    total = (
        rank
        - 1
        + dense_rank().over(Window.partitionBy(has_id).orderBy(*map(desc, order)))
    )
    train_size = bround(total * Decimal(str(train_share)))
    val_size = bround(
        (total - train_size).cast("int") * Decimal(str(val_share_of_rest))
    )
    split = (
        when(rank <= train_size, "train")
        .when(rank <= train_size + val_size, "val")
        .otherwise("test")
    )
    return when(has_id, split)


def split_by_sizes(
    ids: DataFrame, get_sizes: Callable[[int], Sequence[int]], seed: int = DEFAULT_SEED
) -> Column:
    """Split distinct ``ids``; ``get_sizes`` maps their count to the train and val sizes."""
    in_train, in_train_or_val = _build_cutoff_conditions(
        ids.select("article_id"), seed, lambda total: list(accumulate(get_sizes(total)))
    )
    split = when(in_train, "train").when(in_train_or_val, "val").otherwise("test")
    return when(col("article_id").isNotNull(), split).alias("split")


def _build_cutoff_conditions(
    keys: DataFrame, seed: int, get_sizes: Callable[[int], Sequence[int]]
) -> list[Column]:
    """Return, for each size n, a predicate matching the first n keys in seeded random order.

    ``keys`` has one column of distinct values, and ``get_sizes`` receives their count. A fixed-size
    histogram locates the hash bucket containing each cutoff; only those buckets are sorted.
    """
    (key,) = keys.columns
    hashed = keys.select(col(key).alias("key"), draw(key, seed).alias("draw"))
    hashed = hashed.withColumn("bucket", shiftright("draw", 64 - _BUCKET_BITS))
    histogram = dict(hashed.groupBy("bucket").count().collect())
    sizes = get_sizes(sum(histogram.values()))
    cutoffs = _find_keys_at_ranks(
        hashed, histogram, ranks=[size for size in sizes if size]
    )

    def is_within_cutoff(cutoff: Row) -> Column:
        key_hash = draw(key, seed)
        return (key_hash < cutoff.draw) | (
            (key_hash == cutoff.draw) & (col(key) <= cutoff.key)
        )

    return [is_within_cutoff(cutoffs[size]) if size else lit(False) for size in sizes]


def _find_keys_at_ranks(
    hashed: DataFrame, histogram: dict[int, int], ranks: list[int]
) -> dict[int, Row]:
    """Find the key at each 1-based rank, sorting only the buckets that contain those ranks."""
    buckets = sorted(histogram)
    cumulative_counts = list(accumulate(histogram[bucket] for bucket in buckets))
    bucket_by_rank = {
        rank: buckets[bisect_left(cumulative_counts, rank)] for rank in ranks
    }
    target_buckets = set(bucket_by_rank.values())
    local_ranks = {
        rank: rank
        - sum(
            histogram[bucket]
            for bucket in set(buckets) - target_buckets
            if bucket < target
        )
        for rank, target in bucket_by_rank.items()
    }
    ranked = with_bounded_rank(
        hashed.filter(col("bucket").isin(target_buckets)),
        order=[col("draw"), col("key")],
        at_most=sum(histogram[bucket] for bucket in target_buckets),
        name="place",
    )
    matched_rows = ranked.filter(col("place").isin(*local_ranks.values())).collect()
    row_by_local_rank = {row.place: row for row in matched_rows}
    return {
        rank: row_by_local_rank[local_rank] for rank, local_rank in local_ranks.items()
    }
