"""Shared helpers for loading query inputs from a directory of corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from longfolio.functions.tokenizers import Tokenizer
from longfolio.operators.dictionary import KeywordDictionary, load_dictionary
from longfolio.schema import POOLED_SPLITS
from longfolio.sources.tables import read_table
from longfolio.sources.vocabularies import load_corpus_tokenizers


def read_papers_with_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the papers table and copy ``orig_split`` into a ``split`` column."""
    return read_table(spark, sf_dir, "papers").withColumn("split", col("orig_split"))


def pooled(papers: DataFrame) -> DataFrame:
    """Filter to papers from the original validation and test splits."""
    return papers.filter(col("orig_split").isin(*POOLED_SPLITS))


def pooled_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw lines of the validation and test files."""
    file_names = [f"{split}.txt" for split in POOLED_SPLITS]
    return read_table(spark, sf_dir, "paper_lines").filter(
        col("file_name").isin(file_names)
    )


def keywords(spark: SparkSession, sf_dir: str) -> KeywordDictionary:
    """Load the corpus's dictionary of heading keywords."""
    return load_dictionary(read_table(spark, sf_dir, "section_keywords"))


def load_led_tokenizer(spark: SparkSession, sf_dir: str) -> dict[str, Tokenizer]:
    """Load the corpus's LED tokenizer, keyed by ``led``."""
    return load_corpus_tokenizers(spark, sf_dir, ["led"])


def load_led_and_px_tokenizers(
    spark: SparkSession, sf_dir: str
) -> dict[str, Tokenizer]:
    """Load the corpus's tokenizers, keyed by ``led`` and ``px``."""
    return load_corpus_tokenizers(spark, sf_dir)
