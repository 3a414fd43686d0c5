"""Reshape wide results into long format for reports."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def unpivot_columns(
    df: DataFrame,
    columns: Mapping[str, str],
    by: Sequence[str] = (),
    label: str = "tokenizer",
    value: str = "tokens",
) -> DataFrame:
    """Unpivot ``columns`` into ``label`` (the mapping key) and ``value``, keeping null values."""
    aliased = df.select(
        *by, *(col(name).alias(alias) for alias, name in columns.items())
    )
    return aliased.unpivot(list(by), list(columns), label, value)


def aggregate_into_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and spec; each spec maps column names to aggregates or literals.

    All rows come from a single aggregation. Without ``by``, they are returned even for empty input.
    """
    structs = (
        struct(*(expr.alias(name) for name, expr in spec.items())) for spec in row_specs
    )
    return (
        df.groupBy(*by).agg(array(*structs).alias("lines")).select(*by, inline("lines"))
    )
