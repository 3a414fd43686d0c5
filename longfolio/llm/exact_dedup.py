"""Exact deduplication that avoids shuffling very large duplicate groups.

Misra-Gries summaries find candidate hot digests. An exact aggregation verifies them and selects the
id to keep for each. The result is broadcast, so their duplicates are resolved map-side. Only the
remaining digests, which all belong to small groups, are shuffled.

Texts are duplicates if they match after ASCII lower-casing. Null text is treated as empty, and long
texts are hashed in full. The largest id in each group is kept, with null ids ranked last. Empty
input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    row_number,
    sha2,
)

from longfolio.llm.columns import lower_ascii, text_or_empty, with_column_computed_once
from longfolio.llm.skew import (
    DEFAULT_COUNTERS,
    aggregate_hot_keys,
    with_group_aggregates,
)
from longfolio.schema import make_unique_column_name
from longfolio.workspace import materialize


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the normalised text in lower-case hex."""
    return sha2(lower_ascii(text_or_empty(text)), 256)


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows with the same id and text each count towards ``group_size`` and get the same ``kept`` flag.
    Other columns are ignored. ``counters`` affects only the query plan, never the result.
    """
    digests = materialize(_digests(docs, id_col, text_col))
    aggregates = {"keep_id": F.max("id"), "group_size": count("*")}
    return with_group_aggregates(digests, "digest", aggregates, counters).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Keep exactly one full row per distinct text, even when rows share both id and text."""
    digest_col, keep_id_col, rank_col = (
        make_unique_column_name(docs, name) for name in ("digest", "winner", "rank")
    )
    digests = materialize(_digests(docs, id_col, text_col)).withColumnRenamed(
        "digest", digest_col
    )
    hot_keys = aggregate_hot_keys(
        digests, digest_col, {keep_id_col: F.max("id")}, counters
    )
    dedup_window = Window.partitionBy(digest_col).orderBy(desc_nulls_last(id_col))
    return (
        with_column_computed_once(docs, digest_col, text_digest(text_col))
        .join(broadcast(hot_keys), digest_col, "left")
        .filter(col(keep_id_col).isNull() | (col(keep_id_col) == col(id_col)))
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .drop(digest_col, keep_id_col, rank_col)
    )


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(col(id_col).alias("id"), text_digest(text_col).alias("digest"))
