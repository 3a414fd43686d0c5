"""Draw size-limited samples for fitting or warm-starting models."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from longfolio.llm.columns import uniform
from longfolio.operators.joins import join_lookup
from longfolio.workspace import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of ``texts`` and total ``bytes`` in a sample."""

    texts: int
    bytes: int


def sample_texts(df: DataFrame, limit: SampleLimit) -> pa.Table:
    """Collect a random sample of distinct ``text`` and ``label`` pairs, without truncating texts.

    The sample is balanced across labels as far as their row counts allow. Its contents and order
    depend only on the pairs, not on ids, duplicates or partitioning. Texts are selected by hash and
    size, so only the sampled ones are shuffled.
    """
    keyed_df = df.select("text", "label", xxhash64("text", "label").alias("key"))
    sizes_df = materialize(
        keyed_df.select("key", "label", octet_length("text").alias("n")).distinct()
    )
    # Approximates the row's rank in a random ordering of the rows with the same label.
    approx_rank = uniform("key") * col("count")
    with_counts_df = join_lookup(
        sizes_df, materialize(sizes_df.groupBy("label").count()), "label", "inner"
    )
    candidates_df = (
        with_counts_df.filter(approx_rank < limit.texts)
        .orderBy(approx_rank, "key")
        .limit(limit.texts)
    )
    keys, remaining_bytes = [], limit.bytes
    for row in candidates_df.collect():
        if row.n <= remaining_bytes:
            keys.append(row.key)
            remaining_bytes -= row.n
    keys_df = df.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample_df = keyed_df.join(broadcast(keys_df), "key", "left_semi").distinct()
    return sample_df.toArrow().sort_by("key")
