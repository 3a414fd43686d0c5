"""Add token count columns to a DataFrame."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from longfolio.functions.text import join_sentences
from longfolio.functions.tokenizers import Tokenizer
from longfolio.functions.tokens import token_counts

Tokenizers = Mapping[str, Tokenizer]
CountingStep = Callable[[DataFrame], DataFrame]


def token_counter(texts: Mapping[str, Column], tokenizers: Tokenizers) -> CountingStep:
    """Return a transform that adds or replaces ``{tokenizer}_{text}`` for each tokenizer and text.

    The tokenizers are broadcast once and reused for every DataFrame or batch.
    """
    count_cols = [f"{model}_{text}" for text in texts for model in tokenizers]
    counts = token_counts(texts, tokenizers)

    def add_counts(df: DataFrame) -> DataFrame:
        counts_df = df.withColumn("_counts", counts)
        return counts_df.drop(*count_cols).select("*", "_counts.*").drop("_counts")

    return add_counts


def body_counter(tokenizers: Tokenizers) -> CountingStep:
    """Return a transform that adds ``led_tokens`` and ``px_tokens`` for the body, tags included."""
    return token_counter({"tokens": join_sentences("article_text")}, tokenizers)


def with_token_counts(
    df: DataFrame, texts: Mapping[str, Column], tokenizers: Tokenizers
) -> DataFrame:
    """Apply a :func:`token_counter` to a single DataFrame."""
    return token_counter(texts, tokenizers)(df)


def with_body_counts(papers: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Apply a :func:`body_counter` to a single DataFrame."""
    return body_counter(tokenizers)(papers)
