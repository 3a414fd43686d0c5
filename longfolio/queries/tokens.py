"""Queries that extract plain text and count tokens for each paper."""

from pyspark.sql import DataFrame, SparkSession

from longfolio.functions.text import as_text
from longfolio.functions.tokenizers import Tokenizer
from longfolio.plans.report import with_field_counts
from longfolio.queries import sql_parts as sql
from longfolio.sources.tables import read_table
from longfolio.sources.vocabularies import (
    SPECIAL_TOKENS,
    byte_pair_tokenizer,
    default_tokenizer_path,
    load_tokenizer,
    load_tokenizers,
    unigram_tokenizer,
)

# Pretrained tokenizer files loaded from ``TOKENIZER_DIR`` when no path is given.
DEFAULT_LED_FILE = "byte_bpe_50k.json"
DEFAULT_PX_FILE = "piece_bpe_32k.model"


def strip_sentence_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each paper's sentences into body and summary text, stripping sentence tags."""
    papers = read_table(spark, sf_dir, "papers")
    return papers.select(
        "line_id",
        as_text(papers, "article_text").alias("body"),
        as_text(papers, "abstract_text").alias("summary"),
    )


STRIP_SENTENCE_TAGS_SQL = f"""
SELECT line_id, {sql.join_and_strip_tags("article_text")} AS body, {sql.join_and_strip_tags("abstract_text")} AS summary
FROM papers"""


def bpe_token_counts(
    spark: SparkSession,
    sf_dir: str,
    merges: DataFrame | None = None,
    special_tokens: int = SPECIAL_TOKENS["led"],
) -> DataFrame:
    """Count byte-level BPE tokens (LED-style) in each paper's full body and abstract.

    ``merges`` overrides the default vocabulary table. Counts include sentence tags.
    """
    merges = read_table(spark, sf_dir, "bpe_merges") if merges is None else merges
    return _count_papers(spark, sf_dir, byte_pair_tokenizer(merges, special_tokens))


BPE_TOKEN_COUNTS_SQL = f"""
WITH texts AS (
    SELECT line_id, true AS is_body, {sql.joined("article_text")} AS text FROM papers
    UNION ALL SELECT line_id, false, {sql.joined("abstract_text")} FROM papers)
SELECT line_id, max(tokens) FILTER (is_body) AS text_tokens,
       max(tokens) FILTER (NOT is_body) AS summary_tokens
FROM texts JOIN {sql.count_led_tokens("texts")} USING (text) GROUP BY line_id"""


def unigram_token_counts(
    spark: SparkSession,
    sf_dir: str,
    pieces: DataFrame | None = None,
    special_tokens: int = SPECIAL_TOKENS["px"],
) -> DataFrame:
    """Count unigram tokens (Pegasus-X-style) in each paper's full body and abstract.

    ``pieces`` overrides the default vocabulary table. Counts include sentence tags.
    """
    pieces = read_table(spark, sf_dir, "unigram_pieces") if pieces is None else pieces
    return _count_papers(spark, sf_dir, unigram_tokenizer(pieces, special_tokens))


def sentencepiece_token_counts(
    spark: SparkSession,
    sf_dir: str,
    model_path: str | None = None,
    special_tokens: int = SPECIAL_TOKENS["px"],
) -> DataFrame:
    """Count tokens in each full body and abstract with a pretrained SentencePiece model."""
    path = model_path or default_tokenizer_path(DEFAULT_PX_FILE)
    return _count_papers(spark, sf_dir, load_tokenizer(spark, path, special_tokens))


def pretrained_token_counts(
    spark: SparkSession,
    sf_dir: str,
    led_path: str | None = None,
    px_path: str | None = None,
    led_special_tokens: int | None = None,
    px_special_tokens: int | None = None,
) -> DataFrame:
    """Count tokens in each full body and abstract with both models' pretrained tokenizers.

    Each path points to a model directory or its tokenizer file. Counts include the special tokens
    that the tokenizer adds, unless their number is explicitly overridden.
    """
    tokenizers = load_tokenizers(
        spark,
        led_path or default_tokenizer_path(DEFAULT_LED_FILE),
        px_path or default_tokenizer_path(DEFAULT_PX_FILE),
        led_special_tokens,
        px_special_tokens,
    )
    counted_df = with_field_counts(
        read_table(spark, sf_dir, "papers"), tokenizers, strip_tags=False
    )
    count_cols = (
        f"{model}_{field}" for model in tokenizers for field in ("text", "summary")
    )
    return counted_df.selectExpr(
        "line_id", *(f"{name} AS {name}_tokens" for name in count_cols)
    )


def _count_papers(spark: SparkSession, sf_dir: str, tokenizer: Tokenizer) -> DataFrame:
    papers = read_table(spark, sf_dir, "papers")
    counted_df = with_field_counts(papers, {"n": tokenizer}, strip_tags=False)
    return counted_df.selectExpr(
        "line_id", "n_text AS text_tokens", "n_summary AS summary_tokens"
    )
