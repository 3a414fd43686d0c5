"""Read text files into DataFrames of lines, with stable lookup keys or line numbers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from longfolio.functions.text import percent_decode
from longfolio.operators.joins import is_large_scan, join_lookup, join_selected, pool
from longfolio.operators.ranking import MAX_BOUNDED_K
from longfolio.schema import LINE_KEY
from longfolio.sources.sets import decode_file_name
from longfolio.workspace import materialize

MAX_BROADCAST_BLOCKS = 2_000_000


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as ``file_name``, ``raw_line`` and ``LINE_KEY``.

    The key hashes the line and its file path, so it is stable across scans regardless of how Spark
    partitions the files. Only duplicate lines within a file share a key. The key sorts by content
    first, so using it as a final tiebreaker keeps an ordering independent of line position.
    """
    key = struct(
        xxhash64("value").alias("content"),
        F.hash("value").alias("check"),
        xxhash64("_metadata.file_path").alias("file"),
    )
    text_df = spark.read.text(list(paths))
    return text_df.select(
        _file_name(), col("value").alias("raw_line"), key.alias(LINE_KEY)
    )


def read_lines_by_split(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each path with :func:`read_lines`, adding its mapping key as the ``split`` column."""
    return pool(
        *(read_lines(spark, [paths[s]]).withColumn("split", lit(s)) for s in paths)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream ``split``, ``file_name`` and ``raw_line`` from files that arrive under a folder.

    The split comes from the parent folder name for part files, and from the file name otherwise.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    text_df = reader.text(folder, recursiveFileLookup=True)
    parent = percent_decode(element_at(F.split("_metadata.file_path", "/"), -2))
    is_part = col("_metadata.file_name").startswith("part-")
    split = when(is_part, decode_file_name(parent)).otherwise(
        split_from_file_name(_file_name())
    )
    return text_df.select(
        split.alias("split"), _file_name(), col("value").alias("raw_line")
    )


def split_from_file_name(file_name: Column | str) -> Column:
    """Derive the split name by removing a trailing ``.txt`` from the file name."""
    return regexp_replace(file_name, r"\.txt\z", "")


def fetch_lines(lines: DataFrame, selected: DataFrame, at_most: int) -> DataFrame:
    """Join ``raw_line`` by ``LINE_KEY`` onto ``selected``, which has up to ``at_most`` rows.

    Lines are not parsed, and large scans are pruned to the files containing a selected line when
    the selection is small enough. Each selected row is returned once, even if its line has
    duplicates. ``selected`` should be materialized.
    """
    if at_most <= MAX_BOUNDED_K and is_large_scan(lines):
        file_hash = col(LINE_KEY)["file"]
        selected_file_hashes = selected.select(file_hash).distinct().collect()
        lines = lines.filter(
            file_hash.isin([digest for (digest,) in selected_file_hashes])
        )
    matched = join_lookup(lines, selected.select(LINE_KEY), LINE_KEY, "left_semi")
    return join_selected(
        matched.select(LINE_KEY, "raw_line").distinct(), selected, LINE_KEY, at_most
    )


def read_numbered_lines(
    spark: SparkSession, files: Sequence[str], content: Column | str = "raw_line"
) -> DataFrame:
    """Return ``file_name``, a 1-based ``line_no`` and ``content``, an expression over ``raw_line``.

    Large files are still read in parallel blocks. Lines are numbered within each block and
    checkpointed, and a running sum of the block row counts gives each block's offset.
    """
    text_df = spark.read.text(list(files))
    position_cols = {
        "file_name": _file_name(),
        "_file": xxhash64("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_serial": monotonically_increasing_id(),
    }
    with_positions = text_df.withColumns(position_cols).withColumnRenamed(
        "value", "raw_line"
    )
    lines = materialize(with_positions.select(*position_cols, content))
    blocks = lines.groupBy("_file", "_block").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("_file").orderBy("_block"))
    offsets = blocks.select(
        "_file", "_block", (last_line_no - col("last")).alias("_shift")
    )
    if len(files) + lines.rdd.getNumPartitions() <= MAX_BROADCAST_BLOCKS:
        offsets = broadcast(offsets)
    line_no = (col("_serial") + col("_shift")).alias("line_no")
    return lines.join(offsets, ["_file", "_block"]).select(
        "file_name", line_no, lines.columns[-1]
    )


def _file_name() -> Column:
    """Return the decoded input file name. Spark reports it percent-encoded."""
    return percent_decode("_metadata.file_name").alias("file_name")
