"""Streaming jobs that maintain a small table of running totals.

None uses a watermark, so late rows are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    when,
)

from longfolio.operators.reshaping import unpivot_columns
from longfolio.operators.selection import TOKEN_BUDGET
from longfolio.schema import COUNT_COLUMNS
from longfolio.sources.stored_table import StoredTable
from longfolio.streaming.job import StreamJob

# Every state partition commits files in every batch, so use few partitions when state is small.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def daily_token_stats_job(
    counted_df: DataFrame, root: str, budget: int = TOKEN_BUDGET
) -> StreamJob:
    """Track paper counts, token statistics and budget overruns by ``counted_at`` date.

    The state holds two rows per day, one per tokenizer.
    """
    dated_df = counted_df.withColumn("day", col("counted_at").cast("date"))
    totals_df = (
        unpivot_columns(dated_df, COUNT_COLUMNS, by=["day"])
        .groupBy("day", "tokenizer")
        .agg(
            count("*").alias("n_papers"),
            count("tokens").alias("n_counted"),
            avg("tokens").alias("mean_tokens"),
            F.min("tokens").alias("min_tokens"),
            F.max("tokens").alias("max_tokens"),
            count_if(col("tokens") > budget).alias("over_budget"),
        )
    )
    spark = counted_df.sparkSession
    table = StoredTable(spark, f"{root}/totals").create_if_missing(totals_df.schema)
    writer = totals_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda batch_df, _: table.replace(batch_df))
    return StreamJob(spark, writer, root, table.read, _SMALL_STATE_SETTINGS)


def id_counts_job(papers_df: DataFrame, root: str) -> StreamJob:
    """Track exact counts of rows, non-null ids and distinct ids per ``split``.

    A single aggregation keeps one state row per id, plus one for the whole split under the null id.
    Partial aggregation reduces hot keys before the shuffle, and the state is stored on disk. An id
    is new if its first-seen timestamp equals the current batch's timestamp.
    """
    spark = papers_df.sparkSession
    has_id = col("article_id").isNotNull()
    group_keys = array_distinct(array(lit(None), "article_id"))
    updates_df = (
        papers_df.select(
            "split", has_id.alias("has_id"), explode(group_keys).alias("article_id")
        )
        .withColumn("now", current_timestamp())
        .groupBy("split", "article_id")
        .agg(
            count("*").alias("n_rows"),
            count_if("has_id").alias("total_entries"),
            (has_id & (F.min("now") == F.max("now")))
            .cast("bigint")
            .alias("distinct_ids"),
        )
        .drop("article_id")
    )
    schema = updates_df.withColumn("batch", lit(0).cast("bigint")).schema
    table = StoredTable(spark, f"{root}/totals").create_if_missing(schema)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = table.read().unionByName(batch_df, allowMissingColumns=True)
        # Reuse the stored count for a replayed batch to avoid double-counting its new ids.
        stored_count = F.max(when(col("batch") == batch_id, col("distinct_ids")))
        totals_df = combined_df.groupBy("split").agg(
            F.max("n_rows").alias("n_rows"),
            F.max("total_entries").alias("total_entries"),
            coalesce(stored_count, F.sum("distinct_ids")).alias("distinct_ids"),
        )
        table.replace(totals_df.withColumn("batch", lit(batch_id).cast("bigint")))

    writer = updates_df.writeStream.outputMode("update").foreachBatch(update_totals)
    return StreamJob(
        spark, writer, root, lambda: table.read().drop("batch"), _ROCKSDB_STATE_SETTINGS
    )
