"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size token
blocks. Slot ``i`` of the mix is assigned to the source whose cumulative weight interval contains
the golden-ratio point ``i * 0.618... mod 1``, and a source's n-th slot receives its n-th block.
This maintains the target proportions throughout the mix, not just overall.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from longfolio.llm.columns import document_key, uniform, word_count
from longfolio.operators.joins import fits_broadcast
from longfolio.schema import make_unique_column_name
from longfolio.workspace import materialize

# Consecutive Fibonacci numbers approximate the golden ratio, and products stay exact in a long.
_GOLDEN_STEP = 1_836_311_903
_GOLDEN_PERIOD = 2_971_215_073

_GRID_CELLS = 4096
_MIN_BUCKETS = 256
_ROWS_PER_BUCKET = 100_000

Weights = Callable[[Column], Column]
"""Maps a source name to its weight. Evaluated on a DataFrame with one row per source."""


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name; the key ``None`` matches the null source."""
    return lambda source: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(float(default)),
    )


def cycled_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights from ``pattern`` round-robin to sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_idx = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(
            lit([float(weight) for weight in pattern]), source_idx % len(pattern)
        )

    return get_weight


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for a mix of ``share`` times the corpus's tokens, up to ``max_epochs`` per source."""

    weights: Weights
    share: float = 1.0
    max_epochs: float = 1.0
    block_tokens: int = 1024
    seed: int = 42

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 0 or self.block_tokens < 1:
            raise ValueError(
                "share and max_epochs can't be negative, and a block needs a token"
            )


class CorpusMix:
    """A weighted mix of documents. ``size`` is their token count and defaults to the word count.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled, nor
    are sources without a positive weight. Long texts span multiple blocks. Rows with the same id,
    source and text are counted and sampled separately, and other columns are ignored. Empty input
    gives an empty mix. The result is deterministic for the same rows and seed, regardless of
    partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        mixture: MixtureSettings,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        size: Column | None = None,
    ):
        self._docs = docs
        self._mixture = mixture
        self._id_col = id_col
        self._key = document_key(id_col, text_col, isnull(text_col), source_col)
        size = (
            word_count(text_col)
            if size is None
            else greatest(size.cast("bigint"), lit(0))
        )
        self._sized = materialize(
            docs.select(
                monotonically_increasing_id().alias("row"),
                self._key.alias("key"),
                struct(col(source_col).alias("name")).alias("source"),
                size.alias("size"),
            )
        )
        sources = materialize(compute_source_targets(self._sized, mixture))
        self._sources = broadcast(sources) if fits_broadcast(sources) else sources
        totals = sources.agg(F.sum("documents"), F.sum("blocks")).first()
        self._rows, self._slots = (total or 0 for total in totals)

    def schedule(self) -> DataFrame:
        """Return each ``slot`` with its ``source_no`` and ``block`` (its rank within the source)."""
        spark = self._docs.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            self._slots // (50 * _ROWS_PER_BUCKET),
        )
        slots = spark.range(self._slots, numPartitions=num_partitions).toDF("slot")
        point = (
            col("slot")
            % _GOLDEN_PERIOD
            * _GOLDEN_STEP
            % _GOLDEN_PERIOD
            / _GOLDEN_PERIOD
        )
        points = slots.withColumn("point", floor(point * self._slots))

        # Bin the cumulative weights so that the point-in-interval lookup becomes an equi-join.
        first = col("first_block")
        last = col("first_block") + col("blocks") - 1
        cell_width = max(1, self._slots // _GRID_CELLS)
        cells = sequence(floor(first / cell_width), floor(last / cell_width))
        grid = self._sources.filter(col("blocks") > 0).withColumn(
            "cell", explode(cells)
        )
        assigned_slots = (
            points.withColumn("cell", floor(col("point") / cell_width))
            .join(grid, "cell")
            .filter(col("point").between(first, last))
            .select("slot", "source_no")
        )
        bucket = floor(col("slot") / max(1, self._slots // _num_buckets(self._slots)))
        return _with_exclusive_prefix_sum(
            assigned_slots, "block", lit(1), bucket, ["slot"]
        )

    def pieces(self) -> DataFrame:
        """Return each document segment's ``slot``, ``start`` position and length in ``tokens``.

        ``offset`` is its position in the slot's block. A source's last block ends at its target.
        """
        columns = (
            "slot",
            "offset",
            col("key.id").alias(self._id_col),
            "epoch",
            "start",
            "tokens",
        )
        return self._pieces().select(*columns)

    def usage(self) -> DataFrame:
        """Return each row's ``size``, sampled tokens (``taken``) and source size and target."""
        usage_by_row = (
            self._pieces()
            .groupBy("row")
            .agg(F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot"))
        )
        joined = self._sized.join(usage_by_row, "row", "left").join(
            self._sources, "source"
        )
        return joined.select(
            col("key.id").alias(self._id_col),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return a document's full row once per epoch in which any of its tokens are sampled.

        Adds or replaces ``mix_epoch`` and ``mix_slot``, the document's first slot in that epoch.
        Rows with the same id, source and text all take their values from one representative row.
        """
        key_col = make_unique_column_name(self._docs, "key")
        doc_epochs = (
            self._pieces()
            .groupBy("row", "key", "epoch")
            .agg(F.min("slot").alias("mix_slot"))
            .select(
                col("key").alias(key_col), col("epoch").alias("mix_epoch"), "mix_slot"
            )
        )
        distinct_docs = self._docs.withColumn(key_col, self._key).dropDuplicates(
            [key_col]
        )
        return (
            distinct_docs.drop("mix_epoch", "mix_slot")
            .join(doc_epochs, key_col)
            .drop(key_col)
        )

    def _pieces(self) -> DataFrame:
        """Split the token streams at block boundaries and join each block to its slot."""
        block_tokens = self._mixture.block_tokens
        begin = col("begin")
        end = col("end")
        blocks = sequence(floor(begin / block_tokens), floor((end - 1) / block_tokens))
        block_begin = col("block") * block_tokens
        segment_begin = greatest(begin, block_begin)
        # A source may get slightly too few slots; append its remaining blocks to the end of the mix.
        overflow_slot = col("first_block") + col("block") + self._slots
        return (
            self._streams()
            .withColumn("block", explode(blocks))
            .join(self.schedule(), ["source_no", "block"], "left")
            .select(
                "row",
                "key",
                "epoch",
                coalesce("slot", overflow_slot).alias("slot"),
                (segment_begin - block_begin).alias("offset"),
                (segment_begin - begin).alias("start"),
                (least(end, block_begin + block_tokens) - segment_begin).alias(
                    "tokens"
                ),
            )
        )

    def _streams(self) -> DataFrame:
        """Concatenate each source's shuffled epochs, giving documents ``[begin, end)`` offsets."""
        num_epochs = ceil(col("quota") / col("source_size")).cast("int")
        doc_epochs = (
            self._sized.filter(col("size") > 0)
            .join(self._sources.filter(col("quota") > 0), "source")
            .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
            .select("row", "key", "size", "source_no", "quota", "first_block", "epoch")
            .withColumn("lot", uniform(lit(self._mixture.seed), "epoch", "key"))
        )
        num_buckets = _num_buckets(self._rows)
        bucket = col("epoch").cast("bigint") * num_buckets + floor(
            col("lot") * num_buckets
        )
        offsets_df = _with_exclusive_prefix_sum(
            doc_epochs, "begin", col("size"), bucket, ["lot", "key", "row"]
        )
        end = least(col("begin") + col("size"), col("quota"))
        return offsets_df.filter(col("begin") < col("quota")).withColumn("end", end)


def compute_source_targets(doc_sizes: DataFrame, mixture: MixtureSettings) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's capacity.

    Sources are sorted by capacity per unit of weight. Assuming a given prefix of them is exhausted
    yields a candidate number of tokens per unit of weight for the rest. The largest candidate is the
    solution, so no iteration is needed. The unpartitioned windows process only one row per source.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weight = col("weight")
    capacity = col("source_size") * float(mixture.max_epochs)
    usable_capacity = when(weight > 0, capacity).otherwise(0.0)
    by_capacity_ratio = Window.orderBy(try_divide(capacity, weight), "source")
    preceding_rows = by_capacity_ratio.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = by_capacity_ratio.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    budget = F.sum("source_size").over(all_rows) * float(mixture.share)
    remaining_weight = F.sum(weight).over(all_rows) - sum_preceding(weight)
    tokens_per_weight = try_divide(
        budget - sum_preceding(usable_capacity), remaining_weight
    )
    target = least(usable_capacity, F.max("level").over(all_rows) * weight)
    return (
        sources.withColumn(
            "weight", greatest(mixture.weights(col("source.name")), lit(0.0))
        )
        .withColumn("level", tokens_per_weight)
        .withColumn("target", target)
        .withColumn("quota", least(F.round("target"), floor(capacity)).cast("bigint"))
        .withColumn("blocks", ceil(col("quota") / mixture.block_tokens))
        .withColumn("first_block", sum_preceding(col("blocks")))
        .withColumn("source_no", row_number().over(by_capacity_ratio))
        .drop("level")
    )


def _num_buckets(num_rows: int) -> int:
    return max(_MIN_BUCKETS, math.ceil(num_rows / _ROWS_PER_BUCKET))


def _with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, value: Column, bucket: Column, order_cols: list[str]
) -> DataFrame:
    """Add a per-source exclusive prefix sum of ``value``, ordered by ``bucket`` and ``order_cols``.

    To avoid processing a whole source in one task, running sums are computed within each bucket and
    only the bucket totals are accumulated across the source.
    """
    df = df.withColumn("bucket", bucket)
    source_window = Window.partitionBy("source_no").orderBy("bucket")
    bucket_offsets = (
        df.groupBy("source_no", "bucket")
        .agg(F.sum(value).alias("total"))
        .select(
            "source_no",
            "bucket",
            (F.sum("total").over(source_window) - col("total")).alias("base"),
        )
    )
    bucket_window = Window.partitionBy("source_no", "bucket").orderBy(*order_cols)
    running_sum = F.sum(value).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(bucket_offsets, ["source_no", "bucket"])
    return joined.withColumn(output_col, col("base") + running_sum - value).drop(
        "bucket", "base"
    )
