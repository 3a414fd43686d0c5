"""Join and union helpers that handle key skew and avoid shuffling wide rows where possible.

A DataFrame is broadcast only if its size has a known bound or has been measured.
"""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from longfolio.operators.ranking import MAX_BOUNDED_K
from longfolio.schema import make_unique_column_name

MAX_BROADCAST_BYTES = 64 * 2**20

MIN_BYTES_TO_SKIP = 2**30
"""Minimum table size for file pruning. Below this, a full scan costs about as much as pruning."""

_BYTES_PER_VALUE = 24
_BYTES_PER_NESTED_CHARACTER = 16

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SALT_BUCKETS = 1024


def pool(*tables: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast, using a conservative size estimate."""
    row_bytes = lit(_BYTES_PER_VALUE * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            weight = (
                1
                if isinstance(field.dataType, StringType)
                else _BYTES_PER_NESTED_CHARACTER
            )
            length = octet_length(df[field.name].cast("string")).cast("bigint")
            row_bytes += coalesce(length, lit(0)) * weight
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to the distinct rows of ``lookup``.

    A small lookup table is broadcast. Otherwise both sides are shuffled, and hot keys (including
    null) are salted across many tasks. ``how`` must be inner or one of the left join types.
    """
    if fits_broadcast(lookup, max_broadcast_bytes):
        return df.join(broadcast(lookup.distinct()), key, how)

    key_hash = xxhash64(key)
    key_counts = (
        df.groupBy(key_hash.alias("hash")).count().filter(col("count") > _SALT_BUCKETS)
    )
    is_hot = key_hash.isin(
        [row.hash for row in key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
    )
    row_salt = when(is_hot, spark_partition_id() % _SALT_BUCKETS).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, _SALT_BUCKETS - 1).otherwise(0))
    salt_col = make_unique_column_name(df, "_salt")
    salted_lookup = lookup.distinct().withColumn(salt_col, explode(all_salts))
    return (
        df.withColumn(salt_col, row_salt)
        .join(salted_lookup, [key, salt_col], how)
        .drop(salt_col)
    )


def exclude_ids(
    df: DataFrame,
    taken: DataFrame,
    key: str = "article_id",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Anti join ``df`` against ``taken`` on ``key``. Rows with a null key are always kept."""
    ids = taken.select(key).filter(col(key).isNotNull())
    return join_lookup(df, ids, key, "left_anti", max_broadcast_bytes).select(
        *df.columns
    )


def join_selected(
    df: DataFrame,
    selected_df: DataFrame,
    key: str,
    at_most: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``selected_df``, a narrow selection of its rows, adding only new columns.

    ``key`` must be unique. ``selected_df`` is broadcast if its row bound ``at_most`` is small
    enough. Without a bound its size is measured, so it should be materialized.
    """
    selected_df = selected_df.select(
        key, *(name for name in selected_df.columns if name not in df.columns)
    )
    return df.join(
        (
            broadcast(selected_df)
            if _is_broadcastable(selected_df, at_most)
            else selected_df
        ),
        key,
        how,
    )


def join_selected_with_file_pruning(
    df: DataFrame, selected_df: DataFrame, key: str, at_most: int | None = None
) -> DataFrame:
    """Run an inner :func:`join_selected`, pruning a large table's files that have no selected rows.

    A few thousand papers span only a small fraction of a large table's files. Scanning just the
    stored ``key`` column finds those files, and text is read only from them. ``selected_df`` should
    be materialized.
    """
    path = _file_path(df) if is_large_scan(df) else None
    if path is not None and _is_broadcastable(selected_df, at_most):
        file_index = df.select(key, path.alias("_file"))
        files = (
            file_index.join(broadcast(selected_df), key, "left_semi")
            .select("_file")
            .distinct()
        )
        df = df.filter(path.isin([file for (file,) in files.collect()]))
    return join_selected(df, selected_df, key, at_most)


def is_large_scan(df: DataFrame) -> bool:
    """Return whether the estimated scan size is large enough to benefit from file pruning."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        >= MIN_BYTES_TO_SKIP
    )


def _is_broadcastable(df: DataFrame, at_most: int | None) -> bool:
    return fits_broadcast(df) if at_most is None else at_most <= MAX_BOUNDED_K


def _file_path(df: DataFrame) -> Column | None:
    """Return the source file path column, or None if ``df`` is not from a single file scan."""
    try:
        return df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return None
