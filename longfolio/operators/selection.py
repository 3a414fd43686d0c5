"""Filter and rank papers by token count."""

from bisect import bisect_left
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2

from longfolio.functions.ordering import (
    LENGTH_COLUMNS,
    longest_first,
    fraction_to_count,
)
from longfolio.operators.dictionary import KeywordDictionary
from longfolio.operators.ranking import first_k
from longfolio.operators.sections import filter_recognised
from longfolio.schema import COUNT_FIELDS

# The context window of LED and Pegasus-X, and the size of the curated corpus.
TOKEN_BUDGET = 16_384
SELECTED_PAPERS = 5_000

_BANDS_PER_DOUBLING = 16


def limits_for_budget(budget: int) -> dict[str, int]:
    """Map both token count columns to the same limit, ``budget``."""
    return dict.fromkeys(COUNT_FIELDS, budget)


def is_within_limits(limits: Mapping[str, int]) -> Column:
    """Return whether every count column is at most its limit; null counts compare as null."""
    return reduce(
        and_, (col(name) <= limit for name, limit in limits.items()), lit(True)
    )


def filter_within_budget(counted: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Keep the rows within all limits (inclusive). Rows with a null count are dropped."""
    return counted.filter(is_within_limits(limits))


def eligible(
    counted: DataFrame, dictionary: KeywordDictionary, budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Keep the papers that fit the token budget and have a recognised heading."""
    return filter_recognised(
        filter_within_budget(counted, limits_for_budget(budget)), dictionary
    )


def rank_longest(
    counted: DataFrame, k: int = SELECTED_PAPERS, key: str = "line_id"
) -> DataFrame:
    """Return only the ids, token counts and ``length_rank`` of the ``k`` longest papers."""
    lengths = counted.select(*dict.fromkeys([key, *LENGTH_COLUMNS]))
    return first_k(lengths, [*longest_first(), col(key)], k, "length_rank")


def rank_longest_fraction(counted: DataFrame, fraction: float) -> DataFrame:
    """Like :func:`rank_longest`, for a fraction of the papers with both token counts non-null.

    A length histogram of at most about 1,000 buckets locates the bucket containing the cutoff, so
    that papers in lower buckets can be filtered out before sorting.
    """
    non_null = counted.dropna(subset=list(COUNT_FIELDS))
    bucket = floor(log2("led_tokens") * _BANDS_PER_DOUBLING)
    histogram = non_null.groupBy(bucket).agg(
        F.min("led_tokens").alias("shortest"), count("*").alias("n")
    )
    histogram = sorted(histogram.collect(), key=lambda row: -row.shortest)
    k = fraction_to_count(sum(row.n for row in histogram), fraction)
    if histogram:
        cutoff_bucket = histogram[
            bisect_left(list(accumulate(row.n for row in histogram)), k)
        ]
        non_null = non_null.filter(col("led_tokens") >= cutoff_bucket.shortest)
    return rank_longest(non_null, k)
