"""Run a streaming job over all available data in a table and return its persisted result.

When rerun with the same ``output``, a query processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from longfolio.queries import sql_parts as sql
from longfolio.queries.inputs import load_led_and_px_tokenizers, keywords, pooled
from longfolio.queries.selection import LENGTH_COLUMNS
from longfolio.sources.tables import stream_table
from longfolio.streaming.appending import counted_corpus_job, flat_dataset_job
from longfolio.streaming.merging import longest_eligible_job, revision_upsert_job
from longfolio.streaming.monitoring import daily_token_stats_job, id_counts_job
from longfolio.workspace import make_scratch_path


def stream_basic_dataset(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally parse and flatten raw lines, appending them to their split's flat dataset.

    Blank lines are skipped and malformed lines are quarantined.
    """
    lines = stream_table(spark, sf_dir, "paper_lines")
    flat_df = flat_dataset_job(
        lines, output or make_scratch_path(spark, "stream")
    ).catch_up()
    return flat_df.select(
        "line_id", "split", "article_id", "article_text", "abstract_text"
    )


FLAT_LINES_SQL = f"""
SELECT line_id, regexp_replace(file_name, '[.]txt$', '') AS split, article_id,
       {sql.joined("article_text")} AS article_text, {sql.joined("abstract_text")} AS abstract_text
FROM {sql.PARSED_LINES} WHERE doc IS NOT NULL"""


def stream_counted_corpus(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count tokens in validation and test papers and flag the eligible ones.

    A paper is eligible if both token counts are within budget and a heading contains a keyword.
    """
    job = counted_corpus_job(
        pooled(stream_table(spark, sf_dir, "papers")),
        output or make_scratch_path(spark, "stream"),
        load_led_and_px_tokenizers(spark, sf_dir),
        keywords(spark, sf_dir),
    )
    return job.catch_up().select(*LENGTH_COLUMNS, "eligible")


def stream_longest_eligible(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain the 5,000 longest eligible papers from ``counted_papers``."""
    counted_df = stream_table(spark, sf_dir, "counted_papers")
    output_dir = output or make_scratch_path(spark, "stream")
    job = longest_eligible_job(counted_df, output_dir, keywords(spark, sf_dir))
    return job.catch_up().select(*LENGTH_COLUMNS, "length_rank")


LONGEST_ELIGIBLE_SQL = f"SELECT * FROM {sql.RANKED_ELIGIBLE} WHERE length_rank <= 5000"


def stream_daily_token_stats(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily paper volume, token lengths and over-budget counts, including late data."""
    counted_df = stream_table(spark, sf_dir, "counted_papers")
    return daily_token_stats_job(
        counted_df, output or make_scratch_path(spark, "stream")
    ).catch_up()


DAILY_TOKEN_STATS_SQL = f"""
SELECT counted_at::DATE AS day, tokenizer, count(*) AS n_papers, count(tokens) AS n_counted,
       avg(tokens) AS mean_tokens, min(tokens) AS min_tokens, max(tokens) AS max_tokens,
       count(*) FILTER (tokens > 16384) AS over_budget
FROM {sql.STORED_COUNTS} GROUP BY ALL"""


def stream_id_counts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain exact row counts and distinct id counts per split."""
    papers = stream_table(spark, sf_dir, "papers").withColumnRenamed(
        "orig_split", "split"
    )
    return id_counts_job(
        papers, output or make_scratch_path(spark, "stream")
    ).catch_up()


def stream_revision_upsert(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert each paper's latest revision and its token counts.

    The latest revision is chosen by event time, regardless of late or duplicate delivery.
    """
    revisions = stream_table(spark, sf_dir, "paper_revisions")
    output_dir = output or make_scratch_path(spark, "stream")
    job = revision_upsert_job(
        revisions, output_dir, load_led_and_px_tokenizers(spark, sf_dir)
    )
    return job.catch_up().select("article_id", "revision_id", "led_tokens", "px_tokens")
