"""Build the 18-line corpus report of id counts and token statistics for both models."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from longfolio.functions.constants import constant
from longfolio.functions.text import as_text
from longfolio.operators.counting import Tokenizers, with_token_counts
from longfolio.operators.statistics import describe_tally, value_counts
from longfolio.schema import PAPER_SCHEMA, SPLITS
from longfolio.sources.filesystem import FileSystem
from longfolio.sources.jsonl import read_jsonl, read_splits

logger = logging.getLogger(__name__)


class ReportLine(NamedTuple):
    """The label, source column and display type of a report metric."""

    label: str
    figure: str
    shown_as: type


# Report lines in output order.
REPORT_LINES = (
    ReportLine("Total entries:", "total_entries", int),
    ReportLine("Distinct article_ids:", "distinct_ids", int),
    ReportLine("LED: Avg Summary Tokens:", "led_summary.mean_tokens", float),
    ReportLine("LED: Median Summary Tokens:", "led_summary.median_tokens", float),
    ReportLine("LED: Min Summary Tokens:", "led_summary.min_tokens", int),
    ReportLine("LED: Max Summary Tokens:", "led_summary.max_tokens", int),
    ReportLine("LED: Avg Text Tokens:", "led_text.mean_tokens", float),
    ReportLine("LED: Median Text Tokens:", "led_text.median_tokens", float),
    ReportLine("LED: Min Text Tokens:", "led_text.min_tokens", int),
    ReportLine("LED: Max Text Tokens:", "led_text.max_tokens", int),
    ReportLine("Pegasus-X Avg Summary Tokens:", "px_summary.mean_tokens", float),
    ReportLine("Pegasus-X Median Summary Tokens:", "px_summary.median_tokens", float),
    ReportLine("Pegasus-X Min Summary Tokens:", "px_summary.min_tokens", int),
    ReportLine("Pegasus-X Max Summary Tokens:", "px_summary.max_tokens", int),
    ReportLine("Pegasus-X Avg Text Tokens:", "px_text.mean_tokens", float),
    ReportLine("Pegasus-X Median Text Tokens:", "px_text.median_tokens", float),
    ReportLine("Pegasus-X Min Text Tokens:", "px_text.min_tokens", int),
    ReportLine("Pegasus-X Max Text Tokens:", "px_text.max_tokens", int),
)


def with_field_counts(
    corpus: DataFrame,
    tokenizers: Tokenizers,
    text_column: str = "article_text",
    summary_column: str = "abstract_text",
    strip_tags: bool = True,
) -> DataFrame:
    """Add the token count columns ``{tokenizer}_text`` and ``{tokenizer}_summary``.

    The input columns may be arrays or strings.
    """
    columns = {"summary": summary_column, "text": text_column}
    texts = {
        field: as_text(corpus, column, strip_tags) for field, column in columns.items()
    }
    return with_token_counts(corpus, texts, tokenizers)


def compute_report_metrics(
    corpus: DataFrame,
    tokenizers: Tokenizers,
    text_column: str = "article_text",
    summary_column: str = "abstract_text",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the report metrics in a single pass, as ``line_no``, ``label`` and ``value``."""
    count_columns = [
        f"{model}_{field}" for model in tokenizers for field in ("summary", "text")
    ]
    counted = with_field_counts(corpus, tokenizers, text_column, summary_column)
    metrics = (
        value_counts(counted, ["article_id", *count_columns], by)
        .groupBy(*by)
        .agg(
            expr(
                "coalesce(sum(n) FILTER (WHERE article_id IS NOT NULL), 0) AS total_entries"
            ),
            count("article_id").alias("distinct_ids"),
            *map(describe_tally, count_columns),
        )
    )
    stack_args = ", ".join(
        f"{line_no}, '{line.label}', double({line.figure})"
        for line_no, line in enumerate(REPORT_LINES, start=1)
    )
    unpivot_expr = (
        f"stack({len(REPORT_LINES)}, {stack_args}) AS (line_no, label, value)"
    )
    return metrics.selectExpr(*by, unpivot_expr)


def format_report(metrics: Iterable[Row]) -> str:
    """Format each metric as its label followed directly by its value.

    If ``metrics`` is empty, return the report for an empty corpus.
    """
    values = {1: 0, 2: 0} | {row.line_no: row.value for row in metrics}

    def format_value(line_no: int, line: ReportLine) -> object:
        value = values.get(line_no)
        return "null" if value is None else line.shown_as(value)

    lines = enumerate(REPORT_LINES, start=1)
    return "".join(
        f"{line.label}{format_value(line_no, line)}\n" for line_no, line in lines
    )


def report_path(root: str, report_type: str, file_name: str) -> str:
    """Return the report path for an input file. ``report_type`` only affects the file name."""
    return f"{root}/analysis/analysis_{report_type}_{file_name.strip('/').replace('/', '_')}"


def write_report(metrics: DataFrame, path: str) -> DataFrame:
    """Write the report and return the collected metrics as a DataFrame to avoid recomputation."""
    spark = metrics.sparkSession
    rows = metrics.collect()
    FileSystem(spark, path).write_text(path, format_report(rows))
    rows_literal = constant(
        [row.asDict() for row in rows], f"array<{metrics.schema.simpleString()}>"
    )
    return spark.tvf.inline(rows_literal)


def run_report(
    spark: SparkSession,
    data_root: str,
    file_name: str,
    report_type: str,
    tokenizers: Tokenizers,
    text_column: str = "article_text",
    summary_column: str = "abstract_text",
) -> str:
    """Write a report for a JSON Lines file or directory under ``data_root``.

    Text columns are read as variants to support both arrays and strings without schema inference.
    """
    types = {
        "article_id": StringType(),
        text_column: VariantType(),
        summary_column: VariantType(),
    }
    schema = StructType([StructField(*field) for field in types.items()])
    corpus = read_jsonl(spark, f"{data_root}/{file_name}", schema)
    for name in (text_column, summary_column):
        if corpus.filter(corpus[name].isNotNull()).isEmpty() and not corpus.isEmpty():
            logger.warning(
                "No line of %s has the field %s; it counts as empty", file_name, name
            )
    path = report_path(data_root, report_type, file_name)
    write_report(
        compute_report_metrics(corpus, tokenizers, text_column, summary_column), path
    )
    return path


def write_split_reports(
    spark: SparkSession, splits_root: str, output_root: str, tokenizers: Tokenizers
) -> None:
    """Write ``analysis_split_NAME.txt`` for each split, using a single pass over all splits."""
    corpus = read_splits(spark, splits_root, PAPER_SCHEMA, SPLITS)
    metrics = compute_report_metrics(corpus, tokenizers, by=["split"]).collect()
    fs = FileSystem(spark, output_root)
    for split in SPLITS:
        text = format_report(row for row in metrics if row["split"] == split)
        fs.write_text(report_path(output_root, "split", f"{split}.txt"), text)
