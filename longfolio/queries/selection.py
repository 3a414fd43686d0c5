"""Filter, rank and sample papers, and report on the selection results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from longfolio.functions.ordering import DEFAULT_SEED
from longfolio.operators import joins, sampling, selection, selection_reports
from longfolio.plans.stages import count_paper_tokens
from longfolio.queries import sql_parts as sql
from longfolio.queries.inputs import load_led_and_px_tokenizers, keywords
from longfolio.sources.sinks import write_folder
from longfolio.sources.tables import read_table
from longfolio.workspace import make_scratch_path

LENGTH_COLUMNS = ("line_id", "article_id", "led_tokens", "px_tokens")


def token_budget_filter(
    spark: SparkSession, sf_dir: str, limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Filter papers by per-column token limits, which default to both models' context window."""
    limits = limits or selection.limits_for_budget(selection.TOKEN_BUDGET)
    counted_papers = read_table(spark, sf_dir, "counted_papers")
    return selection.filter_within_budget(counted_papers, limits).select(
        *LENGTH_COLUMNS
    )


TOKEN_BUDGET_FILTER_SQL = (
    f"SELECT {', '.join(LENGTH_COLUMNS)} FROM counted_papers WHERE {sql.IN_BUDGET}"
)


def longest_k(
    spark: SparkSession, sf_dir: str, k: int = selection.SELECTED_PAPERS
) -> DataFrame:
    """Rank the ``k`` longest papers with both token counts, ignoring budget and heading filters."""
    counted_papers = read_table(spark, sf_dir, "counted_papers").dropna(
        subset=["led_tokens", "px_tokens"]
    )
    return selection.rank_longest(counted_papers, k).select(
        *LENGTH_COLUMNS, "length_rank"
    )


_RANKED_SQL = f"""
SELECT {", ".join(LENGTH_COLUMNS)}, row_number() OVER (ORDER BY {sql.LONGEST_FIRST_ORDER}) AS length_rank
FROM counted_papers WHERE led_tokens IS NOT NULL AND px_tokens IS NOT NULL"""

LONGEST_K_SQL = f"{_RANKED_SQL} QUALIFY length_rank <= 5000"


def longest_fraction(
    spark: SparkSession, sf_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Rank the top ``fraction`` of papers by token count (top-k with k scaled to corpus size)."""
    counted_papers = read_table(spark, sf_dir, "counted_papers")
    return selection.rank_longest_fraction(counted_papers, fraction).select(
        *LENGTH_COLUMNS, "length_rank"
    )


LONGEST_FRACTION_SQL = (
    f"{_RANKED_SQL} QUALIFY length_rank <= round_even(count(*) OVER () / 10, 0)"
)


def seeded_shuffle(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write all papers in a reproducible random order and return each paper's position.

    Reading the part files in name order yields rows sorted by ``position``.
    """
    papers = read_table(spark, sf_dir, "papers")
    output_dir = f"{output or make_scratch_path(spark, 'shuffle')}/shuffled"
    write_folder(sampling.shuffle(papers, seed=seed), output_dir)
    return sampling.with_random_position(
        papers.select("line_id", "article_id"), seed=seed
    )


def take_fraction(
    spark: SparkSession, sf_dir: str, fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag a reproducible random sample of exactly ``fraction`` of the papers as ``taken``.

    Sampling is by row, not by id; use the exact split to keep rows with the same id together.
    """
    papers = read_table(spark, sf_dir, "papers").select("line_id", "article_id")
    return sampling.with_sample_flag(papers, fraction, seed=seed)


def exclude_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Anti-join papers against the ids held out by earlier releases.

    Ids are compared exactly. Papers with a null id are kept.
    """
    papers = read_table(spark, sf_dir, "papers").select(
        "line_id", "article_id", "orig_split"
    )
    return joins.exclude_ids(papers, read_table(spark, sf_dir, "held_ids"))


EXCLUDE_IDS_SQL = """
SELECT line_id, article_id, orig_split FROM papers ANTI JOIN held_ids USING (article_id)"""


def selection_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the papers and tokens remaining after each selection step.

    Returns six rows: input, pooling, LED budget, PX budget, heading filter and top-k cutoff.
    """
    counted_papers = count_paper_tokens(
        read_table(spark, sf_dir, "papers"), load_led_and_px_tokenizers(spark, sf_dir)
    )
    return selection_reports.funnel(counted_papers, keywords(spark, sf_dir))


def selection_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each counted paper's selection status: selected, or the reason it was excluded.

    The ``verdict`` values are, in order of precedence, ``no_count``, ``over_both``, ``over_led``,
    ``over_px``, ``no_heading``, and then ``selected`` or ``below_cut``.
    """
    counted_papers = read_table(spark, sf_dir, "counted_papers")
    papers_with_status = selection_reports.with_selection_status(
        counted_papers, keywords(spark, sf_dir)
    )
    return papers_with_status.select("line_id", "article_id", "verdict")


SELECTION_VERDICTS_SQL = f"""
SELECT line_id, article_id,
       CASE WHEN led_tokens IS NULL OR px_tokens IS NULL THEN 'no_count'
            WHEN led_tokens > 16384 AND px_tokens > 16384 THEN 'over_both'
            WHEN led_tokens > 16384 THEN 'over_led'
            WHEN px_tokens > 16384 THEN 'over_px'
            WHEN length_rank IS NULL THEN 'no_heading'
            WHEN length_rank <= 5000 THEN 'selected'
            ELSE 'below_cut' END AS verdict
FROM counted_papers
LEFT JOIN (SELECT line_id, length_rank FROM {sql.RANKED_ELIGIBLE}) USING (line_id)"""


def budget_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the papers that fit each token budget and those that remain eligible.

    Returns one row per budget from 512 to 16,384 tokens, using one pass over the stored counts.
    """
    counted_papers = read_table(spark, sf_dir, "counted_papers")
    return selection_reports.budget_sweep(counted_papers, keywords(spark, sf_dir))


BUDGET_SWEEP_SQL = f"""
SELECT budget, count(*) FILTER (led_tokens <= budget) AS fits_led,
       count(*) FILTER (px_tokens <= budget) AS fits_px,
       count(*) FILTER (fits) AS fits_both, count(*) FILTER (fits AND known) AS eligible,
       coalesce(sum(led_tokens) FILTER (fits AND known), 0)::BIGINT AS eligible_led_total
FROM (SELECT *, led_tokens <= budget AND px_tokens <= budget AS fits
      FROM (SELECT unnest([512, 1024, 2048, 4096, 8192, 16384]) AS budget)
      LEFT JOIN (SELECT led_tokens, px_tokens, {sql.HAS_RECOGNISED_HEADING} AS known
                 FROM counted_papers) ON true)
GROUP BY budget"""
