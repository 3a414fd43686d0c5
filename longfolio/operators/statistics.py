"""Exact statistics of token counts.

Rows are pre-aggregated into value counts. Token counts have low cardinality at any corpus size, so
the result is small, and exact medians need neither a global sort nor a whole group in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, log2, try_divide, when

from longfolio.operators.reshaping import unpivot_columns
from longfolio.operators.selection import TOKEN_BUDGET
from longfolio.schema import COUNT_COLUMNS
from longfolio.workspace import materialize

_BANDS_PER_DOUBLING = 1024


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the frequency ``n`` of each value of each column in a single pass.

    At most one of ``columns`` is non-null in each output row.
    """
    grouping_sets = [[*by, column] for column in columns]
    return df.groupingSets(grouping_sets, *by, *columns).agg(count("*").alias("n"))


def describe_tally(column: str, budget: int = TOKEN_BUDGET) -> Column:
    """Aggregate a column's value counts into a struct of summary statistics, ignoring nulls."""
    return expr(
        f"""named_struct(
            'n', coalesce(sum(n) FILTER (WHERE {column} IS NOT NULL), 0),
            'total_tokens', sum({column} * n),
            'mean_tokens', sum({column} * n) / sum(n) FILTER (WHERE {column} IS NOT NULL),
            'median_tokens', percentile({column}, 0.5, n),
            'min_tokens', min({column}),
            'max_tokens', max({column}),
            'over_budget', coalesce(sum(n) FILTER (WHERE {column} > {budget}), 0))"""
    ).alias(column)


def token_statistics(
    counted: DataFrame,
    columns: Mapping[str, str] = COUNT_COLUMNS,
    by: Sequence[str] = (),
    label: str = "tokenizer",
    budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Return one row per group and count column, with the fields of :func:`describe_tally`.

    ``columns`` maps each display name in ``label`` to a count column. Null counts are ignored.
    """
    names = list(columns.values())
    stats = value_counts(counted, names, by).groupBy(*by)
    stats = stats.agg(*(describe_tally(name, budget) for name in names))
    return unpivot_columns(stats, columns, by, label, "figures").select(
        *by, label, "figures.*"
    )


def length_histogram(counted: DataFrame) -> DataFrame:
    """Count papers and tokens per tokenizer in buckets with a power-of-two ``upper_bound``."""
    # Compute the next power of two from the bit length, which is exact, unlike a logarithm.
    upper_bound = expr("IF(tokens <= 1, 1L, shiftleft(1L, length(bin(tokens - 1))))")
    histogram = (
        unpivot_columns(counted, COUNT_COLUMNS)
        .filter(col("tokens").isNotNull())
        .groupBy("tokenizer", upper_bound.alias("upper_bound"))
        .agg(count("*").alias("n_papers"), F.sum("tokens").alias("total_tokens"))
    )
    window = Window.partitionBy("tokenizer")
    running_total = F.sum("n_papers").over(window.orderBy("upper_bound"))
    return histogram.withColumn(
        "cumulative_share", running_total / F.sum("n_papers").over(window)
    )


def length_ratios(
    counted: DataFrame, body_column: str, summary_column: str, by: str
) -> DataFrame:
    """Compute body-to-summary length ratio statistics for each non-null value of ``by``."""
    ratio = try_divide(body_column, summary_column).alias("ratio")
    ratios = materialize(counted.groupBy(by, ratio).agg(count("*").alias("n")).dropna())
    totals = ratios.groupBy(by).agg(
        F.sum("n").alias("n_papers"),
        (F.sum(col("ratio") * col("n")) / F.sum("n")).alias("mean_ratio"),
        F.sum(when(col("ratio") <= 1, col("n")).otherwise(0)).alias("n_not_shorter"),
    )
    medians = median_from_value_counts(ratios, "ratio", by).withColumnRenamed(
        "median", "median_ratio"
    )
    stats = totals.join(medians, by)
    return stats.select(by, "n_papers", "mean_ratio", "median_ratio", "n_not_shorter")


def median_from_value_counts(frequencies: DataFrame, column: str, by: str) -> DataFrame:
    """Return each group's exact ``median`` when there are too many distinct values for one task.

    Values must be positive. They are grouped into narrow log-scale buckets, and only the buckets
    containing a group's median are sorted.
    """

    def contains_median(count_column: str) -> Column:
        """Return whether the ``count_column`` rows at offset ``before`` include a median row."""
        return (col("group_size") / 2).between(
            col("before"), col("before") + col(count_column)
        )

    group_window = Window.partitionBy(by)
    bucket_window = Window.partitionBy(by, "band")
    bucketed = frequencies.withColumn("band", floor(log2(column) * _BANDS_PER_DOUBLING))
    median_buckets = (
        bucketed.groupBy(by, "band")
        .agg(F.sum("n").alias("band_size"))
        .withColumn("group_size", F.sum("band_size").over(group_window))
        .withColumn(
            "before",
            F.sum("band_size").over(group_window.orderBy("band")) - col("band_size"),
        )
        .filter(contains_median("band_size"))
    )
    offset_in_bucket = F.sum("n").over(bucket_window.orderBy(column)) - col("n")
    return (
        bucketed.join(median_buckets, [by, "band"])
        .withColumn("before", col("before") + offset_in_bucket)
        .filter(contains_median("n"))
        .groupBy(by)
        .agg(avg(column).alias("median"))
    )
