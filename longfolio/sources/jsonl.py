"""Read JSON lines into DataFrames from plain files, per-split directories or shards."""

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from longfolio.operators.joins import pool
from longfolio.schema import PAPER_LINE_SCHEMA
from longfolio.session import overridden
from longfolio.sources.codec import STRICT_JSON_OPTIONS, parse_lines
from longfolio.sources.lines import read_lines
from longfolio.sources.sets import list_dataset_dirs

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_jsonl(
    spark: SparkSession, paths: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON lines that are expected to be valid; a malformed line fails the job.

    Without ``schema``, every field becomes a column, at the cost of a schema inference pass.
    """
    return spark.read.options(mode="FAILFAST", **STRICT_JSON_OPTIONS).json(
        paths, schema=schema
    )


def read_papers(
    spark: SparkSession, paths: Sequence[str], schema: StructType = PAPER_LINE_SCHEMA
) -> DataFrame:
    """Read JSON lines, preserving malformed lines and undeclared fields for the writers."""
    return parse_lines(read_lines(spark, paths), schema).drop("file_name")


def read_splits(
    spark: SparkSession,
    root: str,
    schema: StructType | str,
    splits: Collection[str] = (),
) -> DataFrame:
    """Union the directories under ``root``, or only those in ``splits``, adding a ``split`` column.

    A filter on ``split`` prunes the other directories from the query plan.
    """
    split_dirs = list_dataset_dirs(spark, root)
    return pool(
        *(
            read_jsonl(spark, split_dirs[split], schema).withColumn("split", lit(split))
            for split in splits or split_dirs
        )
    )


def read_shards(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read shard directories into one DataFrame with a ``shard`` partition column."""
    with limit_listing_parallelism(spark):
        return read_jsonl(spark, root, StructType([*schema]).add("shard", "integer"))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap partition discovery parallelism to avoid one listing task per directory."""
    return overridden(
        spark, {_LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)}
    )
