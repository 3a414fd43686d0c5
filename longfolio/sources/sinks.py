"""Write papers as JSON lines: part-file directories, single ordered files, datasets and shards.

Every writer overwrites its previous output.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from longfolio.schema import BAD_LINE, QUARANTINE, REJECTED, SPLITS
from longfolio.session import overridden
from longfolio.sources.codec import encode_lines
from longfolio.sources.filesystem import FileSystem, get_parent_dir
from longfolio.sources.merging import merge_parts
from longfolio.sources.sets import (
    DATASET_COLUMN,
    STAGING_DIR_PREFIX,
    decode_dataset_name,
    encode_dataset_name,
    contains_only_datasets,
    get_final_dir_name,
    write_dataset_manifest,
    list_manifest_datasets,
)

DEFAULT_SHARDS = 500

# Concurrent writers let a task write a few partitions without sorting and spilling whole papers.
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8

# Part files may be concatenated into a plain text file, so disable any default compression.
_PLAIN_TEXT_OPTIONS = {"format": "text", "compression": "none"}

logger = logging.getLogger(__name__)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str | list[str],
    keep_order: bool = False,
    **options: str,
) -> None:
    """Write ``df`` partitioned by ``by``, overwriting all existing partitions under ``path``.

    ``keep_order`` preserves row order, provided the rows are sorted by ``by`` first.
    """
    max_open_files = 0 if keep_order else _MAX_OPEN_FILES
    with overridden(df.sparkSession, {_MAX_OPEN_FILES_SETTING: str(max_open_files)}):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(by).save(path, **options)


def write_folder(df: DataFrame, path: str) -> None:
    """Write a directory of part files that preserve row order when read in file name order."""
    encode_lines(df).write.mode("overwrite").save(path, **_PLAIN_TEXT_OPTIONS)


def write_file(df: DataFrame, path: str) -> None:
    """Write part files in parallel and merge them into a single file, preserving row order."""
    fs = FileSystem(df.sparkSession, path)
    with fs.staging(get_parent_dir(path)) as staging_dir:
        write_folder(df, f"{staging_dir}/parts")
        merge_parts(df.sparkSession, fs, {f"{staging_dir}/parts": path})


def write_datasets(
    df: DataFrame,
    root: str,
    by: Column | str = "split",
    expected: Sequence[str] = SPLITS,
    merge: bool = False,
    order: Sequence[Column] = (),
) -> dict[str, str]:
    """Write one dataset per value of ``by`` in a single pass and return their paths by name.

    Datasets are written to directories ``root/NAME`` or, with ``merge``, files ``root/NAME.txt``;
    see :func:`overwrite_datasets`. The ``expected`` datasets are written even when empty. Malformed
    lines go to the ``quarantine`` dataset. For file output, ``order`` sorts lines within each
    partition. If ``by`` is a column name, that column is omitted from the output.
    """
    dataset_name = df[by] if isinstance(by, str) else by
    if BAD_LINE in df.columns:
        dataset_name = when(col(BAD_LINE).isNull(), dataset_name).otherwise(QUARANTINE)
        expected = [*expected, QUARANTINE]
    routed_df = df.withColumn(DATASET_COLUMN, dataset_name)
    if order:
        routed_df = routed_df.sortWithinPartitions(DATASET_COLUMN, *order)
    lines_df = encode_lines(
        routed_df.drop(by) if isinstance(by, str) else routed_df, DATASET_COLUMN
    )
    return overwrite_datasets(lines_df, root, expected, merge)


def overwrite_datasets(
    lines_df: DataFrame, root: str, expected: Sequence[str] = (), merge: bool = False
) -> dict[str, str]:
    """Write each ``raw_line`` to the dataset named by ``DATASET_COLUMN``, leaving no stale data.

    A manifest in ``root`` tracks the output of previous calls. All of it is overwritten, including
    a layout (directories or files) not requested this time and datasets that are now empty. Other
    entries in ``root`` are untouched unless their names collide with a dataset's.
    """
    fs = FileSystem(lines_df.sparkSession, root)
    existing_dirs, existing_files = list_manifest_datasets(fs, root)
    dirs = files = {}
    if existing_dirs or not merge:
        dirs = _write_dataset_dirs(lines_df, root, [*expected, *existing_dirs])
        write_dataset_manifest(fs, root, dirs, existing_files)
    if existing_files or merge:
        files = write_dataset_files(lines_df, root, [*expected, *existing_files])
        write_dataset_manifest(fs, root, dirs, files)
    paths = files if merge else dirs
    for name in {QUARANTINE, REJECTED} & set(paths):
        warn_if_not_empty(fs, paths[name])
    return {decode_dataset_name(name): path for name, path in paths.items()}


def _write_dataset_dirs(
    lines_df: DataFrame, root: str, expected: Sequence[str]
) -> dict[str, str]:
    """Write each line once to its dataset directory and return the paths by directory name."""
    spark = lines_df.sparkSession
    fs = FileSystem(spark, root)
    if contains_only_datasets(fs, root, expected):
        datasets = _write_parts(fs, lines_df, root, expected)
        for name, staging_dir in datasets.items():
            fs.move(staging_dir, f"{root}/{name}")
    else:
        # A partitioned overwrite would delete unrelated entries, so write each dataset separately.
        name_rows = lines_df.select(DATASET_COLUMN).distinct().collect()
        datasets = sorted(
            {*expected, *(encode_dataset_name(spark, name) for (name,) in name_rows)}
        )
        for name in datasets:
            subset_df = lines_df.filter(
                coalesce(DATASET_COLUMN, lit("")) == decode_dataset_name(name)
            )
            subset_df.drop(DATASET_COLUMN).write.mode("overwrite").save(
                f"{root}/{name}", **_PLAIN_TEXT_OPTIONS
            )
    return {name: f"{root}/{name}" for name in datasets}


def write_dataset_files(
    lines_df: DataFrame, root: str, expected: Sequence[str] = ()
) -> dict[str, str]:
    """Write each ``raw_line`` to the file under ``root`` named by ``DATASET_COLUMN``.

    Order is preserved if the lines are sorted by that column first. An existing file is kept until
    its replacement is complete.
    """
    fs = FileSystem(lines_df.sparkSession, root)
    with fs.staging(root) as staging_dir:
        dirs = _write_parts(
            fs, lines_df, f"{staging_dir}/parts", expected, keep_order=True
        )
        files = {name: f"{root}/{name}.txt" for name in dirs}
        merge_parts(
            lines_df.sparkSession, fs, {dirs[name]: files[name] for name in dirs}
        )
    return files


def _write_parts(
    fs: FileSystem,
    lines_df: DataFrame,
    root: str,
    expected: Sequence[str],
    keep_order: bool = False,
) -> dict[str, str]:
    """Write lines partitioned by dataset and return the staging directories by final name."""
    write_partitioned(lines_df, root, DATASET_COLUMN, keep_order, **_PLAIN_TEXT_OPTIONS)
    entries = fs.entries(root)
    dirs = {
        get_final_dir_name(e.name): e.path
        for e in entries
        if e.name.startswith(STAGING_DIR_PREFIX)
    }
    for name in sorted(set(expected) - set(dirs)):
        dirs[name] = f"{root}/{STAGING_DIR_PREFIX}{name}"
        fs.make_folder(dirs[name])
    return dirs


def warn_if_not_empty(fs: FileSystem, path: str) -> None:
    """Log a warning if a file or directory of quarantined or rejected lines is not empty."""
    if fs.is_folder(path):
        size = sum(
            entry.size for entry in fs.entries(path) if entry.name.startswith("part-")
        )
    else:
        size = fs.total_size(path)
    if size:
        logger.warning("Some lines were set aside in %s", path)


def compute_shard_id(article_id: Column | str, shards: int = DEFAULT_SHARDS) -> Column:
    """Hash an article id to a zero-based shard id. All null ids map to the same shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    return pmod(xxhash64(article_id), lit(shards)).cast("int")


def write_shards(papers_df: DataFrame, root: str, shards: int = DEFAULT_SHARDS) -> None:
    """Write papers to ``root/shard=N``, hash-partitioned by article id."""
    lines_df = encode_lines(
        papers_df.withColumn("_shard", compute_shard_id("article_id", shards)), "_shard"
    )
    write_rebalanced(lines_df.withColumnRenamed("_shard", "shard"), root, ["shard"])


def write_rebalanced(lines_df: DataFrame, root: str, by: Sequence[str]) -> None:
    """Write ``raw_line`` partitioned by the ``by`` columns, rebalancing to avoid small files.

    Rebalancing splits a skewed partition across several tasks and files, so a hot key doesn't
    stall the job.
    """
    write_partitioned(
        lines_df.hint("rebalance", *by), root, list(by), **_PLAIN_TEXT_OPTIONS
    )
