"""Audit article ids for duplicates and for overlap between dataset splits.

Every job partially aggregates by id before the shuffle, so a hot id yields one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from longfolio.functions.text import join_sentences


def id_counts(papers: DataFrame) -> DataFrame:
    """Count rows, non-null ids and distinct ids per ``split`` and for ``all``, in one scan."""
    counts = papers.groupBy("article_id", "split").agg(count("*").alias("n"))
    metrics = (
        zeroifnull(F.sum("n")).alias("n_rows"),
        zeroifnull(F.sum(when(isnotnull("article_id"), col("n")))).alias(
            "total_entries"
        ),
    )
    per_split = counts.groupBy("split").agg(
        *metrics, count("article_id").alias("distinct_ids")
    )
    overall = counts.agg(*metrics, count_distinct("article_id").alias("distinct_ids"))
    return per_split.unionByName(overall.withColumn("split", lit("all")))


def find_duplicate_ids(papers: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of distinct splits and distinct bodies.

    Bodies are compared by SHA-256 digest, so no text is shuffled.
    """
    body_hash = unhex(sha2(join_sentences("article_text"), 256))
    return (
        papers.filter(col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("split").alias("n_splits"),
            count_distinct(body_hash).alias("n_bodies"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(col("n_rows") > 1)
    )


def split_overlap(papers: DataFrame) -> DataFrame:
    """Count shared ids and affected rows for each ordered pair of different splits.

    Ids are grouped by the set of splits they occur in, which reduces the data to a few rows and
    avoids joining splits to each other.
    """
    split_counts_by_id = (
        papers.groupBy("article_id", "split")
        .agg(count("*").alias("n"))
        .groupBy("article_id")
        .agg(sort_array(collect_list(struct("split", "n"))).alias("shares"))
    )
    id_splits = when(col("article_id").isNotNull(), col("shares.split")).alias(
        "found_in"
    )
    membership_counts = (
        split_counts_by_id.select(id_splits, inline("shares"))
        .groupBy("split", "found_in")
        .agg(count("*").alias("ids"), F.sum("n").alias("rows"))
        .withColumn("splits", papers.select(collect_set("split")).scalar())
        .withColumn("other_split", explode(array_remove("splits", col("split"))))
    )
    is_shared = array_contains("found_in", col("other_split"))
    affected_rows = F.sum(when(is_shared, col("rows")).otherwise(0))
    return membership_counts.groupBy("split", "other_split").agg(
        F.sum(when(is_shared, col("ids")).otherwise(0)).alias("shared_ids"),
        affected_rows.alias("affected_rows"),
        (affected_rows / F.sum("rows")).alias("affected_share"),
    )
