"""Selection reports: rejection reasons, funnel counts and token budget sweeps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from longfolio.operators.dictionary import KeywordDictionary
from longfolio.operators.joins import join_selected
from longfolio.operators.reshaping import aggregate_into_rows
from longfolio.operators.sections import with_recognised
from longfolio.operators.selection import SELECTED_PAPERS, TOKEN_BUDGET, rank_longest
from longfolio.schema import POOLED_SPLITS
from longfolio.workspace import materialize

CONTEXT_BUDGETS = (512, 1024, 2048, 4096, 8192, 16384)

FUNNEL_STAGES = ("input", "pooled", "led_budget", "px_budget", "heading", "longest")


def with_selection_status(
    counted: DataFrame,
    dictionary: KeywordDictionary,
    budget: int = TOKEN_BUDGET,
    k: int = SELECTED_PAPERS,
) -> DataFrame:
    """Add ``verdict``: either ``selected`` or the paper's first rejection reason."""
    led, px = col("led_tokens"), col("px_tokens")
    rejection_reason = (
        when(led.isNull() | px.isNull(), "no_count")
        .when((led > budget) & (px > budget), "over_both")
        .when(led > budget, "over_led")
        .when(px > budget, "over_px")
        .when(~col("recognised"), "no_heading")
    )
    flagged = with_recognised(counted, dictionary).withColumn(
        "verdict", rejection_reason
    )
    selected = rank_longest(flagged.filter(col("verdict").isNull()), k)
    rank_status = when(col("length_rank").isNotNull(), "selected").otherwise(
        "below_cut"
    )
    return (
        join_selected(flagged, selected, "line_id", at_most=k, how="left")
        .withColumn("verdict", coalesce("verdict", rank_status))
        .drop("recognised", "length_rank")
    )


def funnel(
    counted: DataFrame,
    dictionary: KeywordDictionary,
    budget: int = TOKEN_BUDGET,
    k: int = SELECTED_PAPERS,
) -> DataFrame:
    """Count the papers and tokens remaining after each of :data:`FUNNEL_STAGES`.

    ``counted`` is evaluated once, so it can be uncached tokenizer output. Only an aggregate is
    materialized: the number of papers per pair of token counts and last stage passed.
    """
    last_stage = (
        when(~col("orig_split").isin(*POOLED_SPLITS), 1)
        .when(col("led_tokens") > budget, 2)
        .when(col("px_tokens") > budget, 3)
        .when(~col("recognised"), 4)
        .otherwise(5)
    )
    frequencies = materialize(
        with_recognised(counted, dictionary)
        .groupBy("led_tokens", "px_tokens", last_stage.alias("stage_no"))
        .agg(count("*").alias("n"))
    )
    passed = frequencies.withColumn("stage_no", explode(sequence(lit(1), "stage_no")))
    longest = _top_k_from_value_counts(frequencies.filter(col("stage_no") == 5), k)

    def build_row_spec(stage_no: int, stage: str) -> dict[str, Column]:
        n_papers = when(col("stage_no") == stage_no, col("n"))
        return {
            "stage_no": lit(stage_no),
            "stage": lit(stage),
            "n_papers": _sum_or_zero(n_papers),
            "led_total": _sum_or_zero(n_papers * col("led_tokens")),
            "px_total": _sum_or_zero(n_papers * col("px_tokens")),
        }

    stages = passed.unionByName(longest.withColumn("stage_no", lit(6)))
    return aggregate_into_rows(
        stages, (build_row_spec(*stage) for stage in enumerate(FUNNEL_STAGES, 1))
    )


def _top_k_from_value_counts(frequencies: DataFrame, k: int) -> DataFrame:
    """Limit a length frequency table to the ``k`` longest papers, which span at most ``k`` rows."""
    order = [desc("led_tokens"), desc("px_tokens")]
    remaining = k - (F.sum("n").over(Window.orderBy(*order)) - col("n"))
    return (
        frequencies.orderBy(*order)
        .limit(k)
        .withColumn("n", least("n", remaining))
        .filter(col("n") > 0)
    )


def budget_sweep(
    counted: DataFrame,
    dictionary: KeywordDictionary,
    budgets: Sequence[int] = CONTEXT_BUDGETS,
) -> DataFrame:
    """Count the papers within each token budget, and those that also have a recognised heading."""
    led = col("led_tokens")
    px = col("px_tokens")
    recognised = col("recognised")

    def build_row_spec(budget: int) -> dict[str, Column]:
        fits_led, fits_px = led <= budget, px <= budget
        is_eligible = fits_led & fits_px & recognised
        return {
            "budget": lit(budget),
            "fits_led": count_if(fits_led),
            "fits_px": count_if(fits_px),
            "fits_both": count_if(fits_led & fits_px),
            "eligible": count_if(is_eligible),
            "eligible_led_total": _sum_or_zero(when(is_eligible, led)),
        }

    return aggregate_into_rows(
        with_recognised(counted, dictionary), map(build_row_spec, budgets)
    )


def _sum_or_zero(values: Column) -> Column:
    return zeroifnull(F.sum(values))
