"""Bin-pack chunks into as few sequences as possible with best-two-fit (Friesen and Langston 1991).

Each sequence is filled greedily with the longest chunk that fits. If capacity remains, its shortest
chunk is swapped for the two unpacked chunks that best fill the resulting space.

Chunks are distributed randomly into bounded buffers, which tasks pack independently. Each buffer
has the same length distribution as the corpus, so it adds at most about one extra sequence.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from longfolio.llm.batches import lengths_to_offsets
from longfolio.shipping import register_module_by_value

register_module_by_value(__name__)

DEFAULT_BUFFER_CHUNKS = 100_000

_BUFFER_BYTES = 64 * 2**20
_SEQUENCE_BITS = 36


def pack(
    df: DataFrame, capacity: int, pool_pieces: int = DEFAULT_BUFFER_CHUNKS
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and a contiguous, zero-based ``offset``.

    Each row, including duplicates, is assigned exactly once; empty input gives empty output. Any
    existing ``sequence_id`` and ``offset`` columns are replaced and the rest are preserved. A null
    length is treated as 0. A length above ``capacity`` is an error, as it would require splitting.
    """
    df = df.drop("sequence_id", "offset")
    aliases = [
        name if name == "length" else f"column_{i}" for i, name in enumerate(df.columns)
    ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for buffer in _buffer_batches(batches, pool_pieces):
            lengths = buffer["length"].fill_null(0).to_numpy()
            sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
            for indices in best_two_fit(lengths.tolist(), capacity):
                sequence_ids[indices], offsets[indices] = (
                    sequence_id,
                    lengths_to_offsets(lengths[indices])[:-1],
                )
                sequence_id += 1
            packed = buffer.append_column("sequence_id", [sequence_ids])
            yield from packed.append_column("offset", [offsets]).to_batches()

    # Round-robin partitioning spreads even identical rows. Sorting makes retries deterministic.
    rebalanced_df = (
        df.toDF(*aliases).hint("rebalance").sortWithinPartitions(xxhash64(*aliases))
    )
    schema = (
        StructType([*rebalanced_df.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return rebalanced_df.mapInArrow(pack_partition, schema).toDF(
        *df.columns, "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its chunks' ``documents`` and ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", id_col, "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts")[id_col].alias("documents"),
            col("parts.length").alias("lengths"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the indices of the items assigned to each bin."""
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    unpacked = _UnpackedItems(lengths)
    while unpacked.lengths:
        bin_items, remaining = [], capacity
        while (length := unpacked.longest_within(remaining)) is not None:
            bin_items.append(unpacked.take(length))
            remaining -= length
        shortest = lengths[bin_items[-1]]
        # Swapping out a bin's only item would just defer that item to another bin.
        if (
            remaining
            and len(bin_items) > 1
            and sum(pair := unpacked.best_pair(remaining + shortest)) > shortest
        ):
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put(bin_items.pop(), shortest)
            bin_items += replacements
        yield bin_items


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._items = defaultdict(list)
        for item, length in enumerate(lengths):
            self._items[length].append(item)
        self.lengths = sorted(self._items)

    def longest_within(self, capacity: int) -> int | None:
        index = bisect_right(self.lengths, capacity)
        return self.lengths[index - 1] if index else None

    def best_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the pair that best fills ``capacity``, or ``()`` if none fits."""
        best = ()
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, capacity // 2)]
        ):
            longer = self.longest_within(capacity - shorter)
            if (
                longer > shorter or len(self._items[shorter]) > 1
            ) and longer + shorter > sum(best):
                best = longer, shorter
                if longer + shorter == capacity:
                    break
        return best

    def take(self, length: int) -> int:
        item = self._items[length].pop()
        if not self._items[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return item

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], pool_pieces: int
) -> Iterator[pa.Table]:
    """Buffer batches into tables, flushing at ``pool_pieces`` rows or the memory limit."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer = [*buffer, batch]
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= pool_pieces or num_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)
