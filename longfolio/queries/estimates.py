"""Approximate statistics for exploratory analysis of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from longfolio.functions.ordering import DEFAULT_SEED
from longfolio.operators import sampled_means, sketches
from longfolio.queries.inputs import load_led_and_px_tokenizers, read_papers_with_split
from longfolio.sources.tables import read_table
from longfolio.workspace import make_scratch_path


def approx_token_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of paper length to help choose a token budget."""
    return sketches.token_quantiles(read_table(spark, sf_dir, "counted_papers"))


def approx_id_counts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write one id sketch per load date and estimate daily and total distinct id counts.

    The sketches have a bounded size and can later be merged over any date range.
    """
    path = f"{output or make_scratch_path(spark, 'sketches')}/id_sketches"
    daily_sketches = sketches.daily_id_sketches(read_table(spark, sf_dir, "papers"))
    daily_sketches.write.mode("overwrite").parquet(path)
    return sketches.id_estimates(spark.read.schema(daily_sketches.schema).parquet(path))


def approx_frequent_headings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find headings with an estimated frequency of at least 0.5%, without counting rare ones."""
    return sketches.frequent_headings(read_table(spark, sf_dir, "papers"))


def sampled_token_means(
    spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each split's mean body token count for both tokenizers from a sample.

    Tokenizes at most 10% of each split or 1,000 papers, whichever is larger.
    """
    papers = read_papers_with_split(spark, sf_dir)
    return sampled_means.sampled_token_means(
        papers, load_led_and_px_tokenizers(spark, sf_dir), seed=seed
    )
