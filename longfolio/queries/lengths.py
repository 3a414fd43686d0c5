"""Token length reports for papers, summaries and sections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
)

from longfolio.functions.text import as_text, join_sentences
from longfolio.operators import statistics
from longfolio.operators.counting import with_token_counts
from longfolio.operators.partitioning import repartition_small_scan
from longfolio.operators.sections import classify_headings, explode_sections
from longfolio.plans.report import (
    compute_report_metrics,
    report_path,
    with_field_counts,
    write_report,
)
from longfolio.queries import sql_parts as sql
from longfolio.queries.inputs import (
    load_led_and_px_tokenizers,
    keywords,
    load_led_tokenizer,
    read_papers_with_split,
)
from longfolio.sources.tables import read_table
from longfolio.workspace import make_scratch_path

TOKEN_STAT_COLUMNS = ("mean_tokens", "median_tokens", "min_tokens", "max_tokens")


def corpus_report(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 18-line report for papers stored as sentence arrays and return its metrics.

    Sentence tags are not counted. :func:`longfolio.plans.report.run_report` does the same for a
    file.
    """
    metrics = compute_report_metrics(
        read_table(spark, sf_dir, "papers"), load_led_and_px_tokenizers(spark, sf_dir)
    )
    root = output or make_scratch_path(spark, "report")
    return write_report(metrics, report_path(root, "corpus", "papers.txt"))


def report_lines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus report and return its contents, one row per line."""
    root = output or make_scratch_path(spark, "report")
    corpus_report(spark, sf_dir, root)
    report_text = spark.read.text(
        report_path(root, "corpus", "papers.txt"), wholetext=True
    )
    lines = report_text.select(posexplode(regexp_extract_all("value", lit("(.*)\n"))))
    return lines.select((col("pos") + 1).cast("bigint"), "col").toDF("line_no", "line")


def flat_corpus_report(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    text_column: str = "body_text",
    summary_column: str = "summary_text",
) -> DataFrame:
    """Write the 18-line report for flattened papers, tokenizing strings as is, including tags.

    Either column may also be a sentence array. Other columns, such as leftover token ids, are not
    read.
    """
    flat_papers = read_table(spark, sf_dir, "flat_papers")
    metrics = compute_report_metrics(
        flat_papers,
        load_led_and_px_tokenizers(spark, sf_dir),
        text_column,
        summary_column,
    )
    root = output or make_scratch_path(spark, "report")
    return write_report(metrics, report_path(root, "flat", "flat_papers.txt"))


def token_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact mean, median, min and max of stored token counts without retokenizing."""
    stats = statistics.token_statistics(read_table(spark, sf_dir, "counted_papers"))
    return stats.selectExpr("tokenizer", "n AS n_papers", *TOKEN_STAT_COLUMNS)


TOKEN_STATS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS tokenizer, count(tokens) AS n_papers, avg(tokens) AS mean_tokens,
       median(tokens) AS median_tokens, min(tokens) AS min_tokens, max(tokens) AS max_tokens
FROM (SELECT {name}_tokens AS tokens FROM counted_papers)""" for name in ("led", "px"))


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of stored token counts in power-of-two buckets, with cumulative shares."""
    return statistics.length_histogram(read_table(spark, sf_dir, "counted_papers"))


TOKEN_LENGTH_HISTOGRAM_SQL = f"""
WITH bands AS (
    SELECT tokenizer,
           list_min([1::BIGINT << bit FOR bit IN range(62) IF (1::BIGINT << bit) >= tokens])
               AS upper_bound,
           count(*) AS n_papers, sum(tokens)::BIGINT AS total_tokens
    FROM {sql.STORED_COUNTS} WHERE tokens IS NOT NULL GROUP BY ALL)
SELECT *, sum(n_papers) OVER (PARTITION BY tokenizer ORDER BY upper_bound)
          / sum(n_papers) OVER (PARTITION BY tokenizer) AS cumulative_share
FROM bands"""


def split_token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute token statistics per split, to check that the distributions are similar.

    Returns one row per split, tokenizer and field (``summary`` or ``text``). Sentence tags are not
    counted.
    """
    tokenizers = load_led_and_px_tokenizers(spark, sf_dir)
    counted_papers = with_field_counts(
        read_papers_with_split(spark, sf_dir), tokenizers
    )
    count_columns = [
        f"{model}_{field}" for model in tokenizers for field in ("summary", "text")
    ]
    stats = statistics.token_statistics(
        counted_papers, dict(zip(count_columns, count_columns)), ["split"], "name"
    )
    return stats.selectExpr(
        "split",
        "substring_index(name, '_', 1) AS tokenizer",
        "substring_index(name, '_', -1) AS field",
        "n AS n_papers",
        *TOKEN_STAT_COLUMNS,
    )


def section_token_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute LED token statistics for sections, grouped by section class.

    Each section is assigned the class of the heading at the same position, or ``none``.
    """
    sections = explode_sections(read_table(spark, sf_dir, "papers"))
    sections = classify_headings(sections, keywords(spark, sf_dir))
    sections = sections.fillna({"section_class": "none"})
    text_columns = {"tokens": join_sentences("sentences")}
    counted_sections = with_token_counts(
        sections, text_columns, load_led_tokenizer(spark, sf_dir)
    )
    stats = statistics.token_statistics(
        counted_sections, {"led": "led_tokens"}, ["section_class"]
    )
    return stats.selectExpr(
        "section_class",
        "n AS n_sections",
        "total_tokens",
        "median_tokens",
        "max_tokens",
    )


SECTION_TOKEN_STATS_SQL = f"""
WITH texts AS (
    SELECT line_id, position, {sql.joined("sentences")} AS text
    FROM (SELECT line_id, unnest(sections) AS sentences,
                 generate_subscripts(sections, 1) AS position FROM papers)
    WHERE sentences IS NOT NULL)
SELECT coalesce(section_class, 'none') AS section_class, count(*) AS n_sections,
       sum(tokens)::BIGINT AS total_tokens, median(tokens) AS median_tokens,
       max(tokens) AS max_tokens
FROM texts JOIN {sql.count_led_tokens("texts")} USING (text)
LEFT JOIN {sql.DECIDING_KEYWORDS} USING (line_id, position) GROUP BY 1"""


def tag_token_overhead(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the token overhead of keeping sentence tags in flattened summaries."""
    papers = read_papers_with_split(spark, sf_dir)
    tokenizers = load_led_and_px_tokenizers(spark, sf_dir)
    variants = {
        "tagged_tokens": as_text(papers, "abstract_text", strip_tags=False),
        "stripped_tokens": as_text(papers, "abstract_text"),
    }
    sum_exprs = (
        struct(
            *(F.sum(f"{model}_{variant}").alias(variant) for variant in variants)
        ).alias(model)
        for model in tokenizers
    )
    totals = (
        with_token_counts(papers, variants, tokenizers).groupBy("split").agg(*sum_exprs)
    )
    return (
        totals.unpivot("split", list(tokenizers), "tokenizer", "sums")
        .select("split", "tokenizer", "sums.*")
        .withColumn(
            "overhead_share", expr("(tagged_tokens - stripped_tokens) / tagged_tokens")
        )
    )


def summary_length_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute body-to-summary length ratios per split, for papers where both are non-empty."""
    papers = read_papers_with_split(spark, sf_dir)
    text_columns = {
        "body": as_text(papers, "article_text"),
        "summary": as_text(papers, "abstract_text"),
    }
    tokenizers = load_led_tokenizer(spark, sf_dir)
    counted_papers = with_token_counts(papers, text_columns, tokenizers)
    # The tokenizer encodes every byte, so only empty text produces just the special tokens.
    non_empty_papers = counted_papers.filter(
        least("led_body", "led_summary") > tokenizers["led"].special_tokens
    )
    return statistics.length_ratios(
        non_empty_papers, "led_body", "led_summary", "split"
    )


def document_token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report token statistics and over-budget counts for documents, by language and tokenizer."""
    documents = repartition_small_scan(
        read_table(spark, sf_dir, "documents").select("lang", "text")
    )
    text_columns = {"tokens": col("text")}
    counted_documents = with_token_counts(
        documents, text_columns, load_led_and_px_tokenizers(spark, sf_dir)
    )
    stats = statistics.token_statistics(counted_documents, by=["lang"])
    return stats.selectExpr(
        "lang", "tokenizer", "n AS n_documents", *TOKEN_STAT_COLUMNS, "over_budget"
    )
