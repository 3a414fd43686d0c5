"""Estimate mean token counts while tokenizing only a sample of the papers.

A few very long papers account for much of the text, so this uses priority sampling (Duffield, Lund
and Thorup, 2007), weighted by size in bytes. Sampled papers contribute their exact token counts;
the rest are extrapolated from their size using the sample's weighted tokens-per-byte ratio.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    try_divide,
    when,
    zeroifnull,
)

from longfolio.functions.ordering import DEFAULT_SEED, uniform_hash
from longfolio.functions.text import join_sentences
from longfolio.operators.counting import Tokenizers, with_body_counts
from longfolio.operators.joins import join_selected_with_file_pruning, join_lookup
from longfolio.operators.reshaping import aggregate_into_rows
from longfolio.workspace import materialize

# Added to each paper's byte length to account for special tokens and to give empty papers a
# nonzero sampling probability.
_BASE_WEIGHT = 8

_BANDS_PER_DOUBLING = 1024


def sampled_token_means(
    papers: DataFrame,
    tokenizers: Tokenizers,
    fraction: float = 0.1,
    min_sample: int = 1_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the mean body token count of each ``split`` from a sample.

    The target sample size is the larger of ``fraction`` of the split and ``min_sample`` papers.
    """
    sample_size = greatest(col("n_papers") * fraction, lit(min_sample))
    sample = materialize(_priority_sample(papers, sample_size, seed))
    bodies = join_selected_with_file_pruning(
        papers.select("line_id", "article_text"), sample, "line_id"
    )
    row_specs = (
        {
            "tokenizer": lit(name),
            "n_papers": F.max("n_papers"),
            "n_sampled": count("*"),
            "mean_tokens": _estimated_total(col(f"{name}_tokens")) / F.max("n_papers"),
        }
        for name in tokenizers
    )
    return aggregate_into_rows(
        with_body_counts(bodies, tokenizers), row_specs, by=["split"]
    )


def _priority_sample(papers: DataFrame, sample_size: Column, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` papers per split.

    ``stands_for`` is the number of unsampled papers that each sampled paper represents. To avoid
    ranking rows, each split's priority threshold comes from a log-scale histogram with buckets
    about 0.1% wide; the window functions run only over these buckets.
    """
    weight = octet_length(join_sentences("article_text")) + _BASE_WEIGHT
    weights = materialize(papers.select("line_id", "split", weight.alias("weight")))
    candidates = weights.withColumn(
        "priority", col("weight") / uniform_hash("line_id", seed)
    )
    bucket = floor(log2("priority") * _BANDS_PER_DOUBLING)
    histogram = candidates.groupBy("split", bucket).agg(
        count("*").alias("n"),
        F.sum("weight").alias("weight"),
        F.max("priority").alias("best"),
    )
    split_window = Window.partitionBy("split")
    window_counts = {
        "n_papers": F.sum("n").over(split_window),
        "so_far": F.sum("n").over(split_window.orderBy(desc("best"))),
    }
    is_excluded = (col("so_far") > sample_size) & (col("so_far") > col("n"))
    thresholds = (
        histogram.withColumns(window_counts)
        .groupBy("split", "n_papers")
        .agg(
            F.sum("weight").alias("total_weight"),
            zeroifnull(F.max(when(is_excluded, col("best")))).alias("threshold"),
        )
    )
    extrapolation_factor = greatest(col("threshold") / col("weight") - 1, lit(0.0))
    return (
        join_lookup(candidates, materialize(thresholds), "split", "inner")
        .filter(col("priority") > col("threshold"))
        .withColumn("stands_for", extrapolation_factor)
        .drop("priority", "threshold")
    )


def _estimated_total(tokens: Column) -> Column:
    weight = col("weight")
    extrapolation_factor = col("stands_for")
    weighted_ratio = try_divide(
        F.sum(tokens * extrapolation_factor), F.sum(weight * extrapolation_factor)
    )
    tokens_per_byte = coalesce(weighted_ratio, F.sum(tokens) / F.sum(weight))
    return F.sum(tokens) + (F.max("total_weight") - F.sum(weight)) * tokens_per_byte
