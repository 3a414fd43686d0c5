"""Shard the raw lines of each split by article id, preserving their content.

Valid lines are written to ``status=ok/split=NAME/shard=N``. Malformed lines are written as
quarantine records under ``status=bad``. Blank lines are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, when

from longfolio.plans.stages import read_dataset_lines
from longfolio.schema import BAD_LINE, SPLITS
from longfolio.sources.codec import (
    STRICT_JSON_OPTIONS,
    extract_line_origin,
    validate_lines,
)
from longfolio.sources.jsonl import limit_listing_parallelism
from longfolio.sources.sinks import DEFAULT_SHARDS, compute_shard_id, write_rebalanced

_PARTITION_COLUMNS = ("status", "split", "shard")


def write_sharded_lines(
    lines: DataFrame, root: str, num_shards: int = DEFAULT_SHARDS
) -> None:
    """Shard lines that have a ``split`` column, overwriting everything under ``root``.

    An id has the same shard number in every split.
    """
    is_malformed = col(BAD_LINE).isNotNull()
    partition_exprs = {
        "status": when(is_malformed, "bad").otherwise("ok"),
        "shard": when(is_malformed, 0).otherwise(
            compute_shard_id("article_id", num_shards)
        ),
    }
    sharded = validate_lines(lines).withColumns(partition_exprs)
    write_rebalanced(
        sharded.select(*_PARTITION_COLUMNS, "raw_line"), root, _PARTITION_COLUMNS
    )


def run_shard(
    spark: SparkSession, data_root: str, num_shards: int = DEFAULT_SHARDS
) -> str:
    """Shard the train, val and test datasets under ``data_root`` into ``{data_root}/sharded``."""
    output = f"{data_root}/sharded"
    write_sharded_lines(
        read_dataset_lines(spark, data_root, SPLITS, output), output, num_shards
    )
    return output


def read_sharded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return each valid line as ``paper_json``, with its line id, split, article id and shard."""
    reader = spark.read.schema("value string, status string, split string, shard int")
    with limit_listing_parallelism(spark):
        lines = reader.text(root)
    return lines.filter(col("status") == "ok").select(
        extract_line_origin("value")["line_id"].alias("line_id"),
        # An empty partition value is read back as null.
        coalesce("split", lit("")).alias("split"),
        from_json("value", "article_id string", STRICT_JSON_OPTIONS)[
            "article_id"
        ].alias("article_id"),
        "shard",
        col("value").alias("paper_json"),
    )
