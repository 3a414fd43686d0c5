"""Merge Spark part files into single output files.

Regardless of size, data is moved by executors or by the file system itself, never by the driver.
Multiple parts can't be merged on file systems that support neither approach.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from longfolio.shipping import register_module_by_value
from longfolio.sources.filesystem import FileEntry, FileSystem

register_module_by_value(__name__)

BLOCK_BYTES = 32 * 2**20

_TEMP_FILE_NAME = "merged"


class _CopySegment(NamedTuple):
    """``size`` bytes to copy from offset ``skipped`` in ``part`` to offset ``place`` in ``file``."""

    part: str
    file: str
    skipped: int
    place: int
    size: int

    def copy(self) -> int:
        """Copy the segment and return the byte count. Idempotent, so task retries are safe."""
        with open(self.part, "rb") as source, open(self.file, "r+b") as target:
            source.seek(self.skipped)
            target.seek(self.place)
            return target.write(source.read(self.size))


def can_merge_parts(spark: SparkSession, location: str) -> bool:
    """Check whether the file system at ``location`` supports merging multiple part files."""
    fs = FileSystem(spark, location)
    return fs.is_mounted or fs.can_concatenate(location)


def merge_parts(
    spark: SparkSession, fs: FileSystem, targets: Mapping[str, str]
) -> None:
    """Merge the parts of each staging directory in ``targets`` into its target file, in task order.

    On a mounted file system, which Spark's own writer already requires all executors to share,
    tasks copy the parts to their offsets in parallel. Other file systems use native concat. Files
    are renamed to their final paths only after all of them match the total size of their parts.
    """
    temp_paths, expected_sizes, blocks = {}, {}, []
    for staging_dir, target in targets.items():
        parts = _list_sorted_parts(fs, staging_dir)
        temp_paths[target], expected_sizes[target] = (
            f"{staging_dir}/{_TEMP_FILE_NAME}",
            sum(part.size for part in parts),
        )
        if len(parts) == 1:
            temp_paths[target] = parts[0].path
        elif parts and not fs.is_mounted:
            fs.concatenate([part.path for part in parts], temp_paths[target])
        else:
            fs.create_empty(temp_paths[target])
            blocks += _plan_block_segments(parts, fs.mounted_path(staging_dir))
    if blocks:
        _copy_blocks_in_parallel(spark, blocks)
    for target, temp_path in temp_paths.items():
        if (size := fs.total_size(temp_path)) != expected_sizes[target]:
            raise OSError(
                f"{target} came out with {size:,} bytes instead of {expected_sizes[target]:,}"
            )
    for target, temp_path in temp_paths.items():
        fs.publish(temp_path, target)


def _list_sorted_parts(fs: FileSystem, directory: str) -> list[FileEntry]:
    parts = [
        part
        for part in fs.entries(directory)
        if part.name.startswith("part-") and part.size
    ]
    return sorted(
        parts,
        key=lambda part: (int(part.name.split("-")[1]), len(part.name), part.name),
    )


def _plan_block_segments(
    parts: list[FileEntry], directory: str
) -> list[list[_CopySegment]]:
    """Split the parts into segments at the output file's block boundaries, grouped by block.

    Each block is written by a single task, so no two machines write to the same page, which could
    corrupt data on a network file system.
    """
    blocks, part_start = defaultdict(list), 0
    for part in parts:
        part_end = part_start + part.size
        paths = (f"{directory}/{part.name}", f"{directory}/{_TEMP_FILE_NAME}")
        for block_start in range(
            part_start - part_start % BLOCK_BYTES, part_end, BLOCK_BYTES
        ):
            offset = max(part_start, block_start)
            size = min(part_end, block_start + BLOCK_BYTES) - offset
            blocks[block_start].append(
                _CopySegment(*paths, offset - part_start, offset, size)
            )
        part_start = part_end
    return list(blocks.values())


def _copy_blocks_in_parallel(
    spark: SparkSession, blocks: list[list[_CopySegment]]
) -> None:
    def copy_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = (
            block_id for batch in batches for block_id in batch["id"].to_pylist()
        )
        bytes_copied = sum(
            segment.copy() for block_id in block_ids for segment in blocks[block_id]
        )
        yield pa.record_batch({"bytes": [bytes_copied]})

    num_tasks = min(len(blocks), spark.sparkContext.defaultParallelism)
    byte_counts = spark.range(len(blocks), numPartitions=num_tasks).mapInArrow(
        copy_blocks, "bytes bigint"
    )
    expected_bytes = sum(segment.size for block in blocks for segment in block)
    if (
        bytes_copied := sum(row.bytes for row in byte_counts.collect())
    ) != expected_bytes:
        raise OSError(
            f"the tasks copied {bytes_copied:,} bytes instead of {expected_bytes:,}"
        )
