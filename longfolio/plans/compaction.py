"""Compact each split into one sorted file, for tools that require single-file input.

Lines are sorted by article id, nulls last, then line id. The sort is range-partitioned on the full
key, so neither a large split nor a hot id causes skew. Each task writes its own small part file,
and the parts are concatenated in order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnull, struct

from longfolio.operators.partitioning import range_partition_id, num_sort_partitions
from longfolio.schema import LINE_KEY
from longfolio.sources.codec import STRICT_JSON_OPTIONS, drop_blank_lines
from longfolio.sources.filesystem import validate_no_path_overlap
from longfolio.sources.lines import read_lines_by_split, read_numbered_lines
from longfolio.sources.sets import DATASET_COLUMN, decode_file_name, list_dataset_dirs
from longfolio.sources.sinks import write_dataset_files


def compact_splits(
    spark: SparkSession,
    splits_root: str,
    output_root: str,
    ids: DataFrame | None = None,
) -> list[str]:
    """Compact each directory in ``splits_root`` into ``output_root/NAME.txt``; return the paths.

    Part files may be in any order, and their lines are copied verbatim. Computing balanced range
    boundaries takes an extra scan, unless ``ids`` provides the lines' ``split``, ``article_id`` and
    ``line_id`` from a source that is cheaper to read.
    """
    split_dirs = list_dataset_dirs(spark, splits_root)
    names = [split_dir.rpartition("/")[2] for split_dir in split_dirs.values()]
    validate_no_path_overlap(
        spark, split_dirs.values(), *(f"{output_root}/{name}.txt" for name in names)
    )
    lines = drop_blank_lines(read_lines_by_split(spark, split_dirs))
    keyed = lines.select("split", "raw_line", LINE_KEY, _parse_line_ids()).select(
        "*", "ids.*"
    )
    num_partitions = num_sort_partitions(lines)
    if ids is None:
        partitioned = keyed.repartitionByRange(
            num_partitions, "split", *_id_order(), LINE_KEY
        )
    else:
        partitioned = keyed.repartitionById(
            num_partitions,
            range_partition_id(struct("split", *_id_order()), ids, num_partitions),
        )
    ordered = partitioned.withColumnRenamed(
        "split", DATASET_COLUMN
    ).sortWithinPartitions(DATASET_COLUMN, *_id_order(), LINE_KEY)
    files = write_dataset_files(
        ordered.select(DATASET_COLUMN, "raw_line"), output_root, names
    )
    return list(files.values())


def read_line_locations(spark: SparkSession, files: list[str]) -> DataFrame:
    """Return each paper's location: ``line_id``, ``file_name``, ``line_no`` and ``article_id``."""
    lines = read_numbered_lines(spark, files, _parse_line_ids())
    file_name = decode_file_name("file_name").alias("file_name")
    return lines.select("ids.line_id", file_name, "line_no", "ids.article_id")


def _id_order() -> list[Column]:
    return [isnull("article_id"), col("article_id"), col("line_id")]


def _parse_line_ids() -> Column:
    return from_json(
        "raw_line", "line_id bigint, article_id string", STRICT_JSON_OPTIONS
    ).alias("ids")
