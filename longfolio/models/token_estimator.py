"""Estimate token counts from cheap text features, to prefilter papers before tokenization."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    length,
    lit,
    octet_length,
    replace,
    struct,
    try_divide,
)

from longfolio.sources.filesystem import FileSystem

FEATURES = ("constant", "bytes", "extra_bytes", "spaces")


@dataclass(frozen=True)
class TokenEstimator:
    """One linear model per tokenizer, with a coefficient for each of :data:`FEATURES`."""

    coefficients: dict[str, dict[str, float]]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        text: Column,
        tokenizers: Sequence[str] = ("led", "px"),
    ) -> "TokenEstimator":
        """Fit models that predict the ``{tokenizer}_tokens`` columns from ``text``.

        Minimizes squared relative error so that a few very large papers don't dominate. All models
        share one aggregation, so the token counts need not be materialized first.
        """
        equations = (
            _build_normal_equations(col(f"{name}_tokens")) for name in tokenizers
        )
        systems = _with_features(training_df, text).agg(*equations).first()
        return cls(
            {
                name: _solve_normal_equations(system)
                for name, system in zip(tokenizers, systems)
            }
        )

    def with_estimates(self, df: DataFrame, text: Column) -> DataFrame:
        """Add non-negative ``{tokenizer}_estimate`` columns, with no Python UDF or vocabulary."""
        estimates = {}
        for name, weights in self.coefficients.items():
            estimate = sum(
                col("_measures")[feature] * weights[feature] for feature in FEATURES
            )
            estimates[f"{name}_estimate"] = greatest(estimate, lit(0.0))
        return _with_features(df, text).withColumns(estimates).drop("_measures")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a small JSON file."""
        FileSystem(spark, path).write_text(
            path, json.dumps(self.coefficients, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenEstimator":
        """Load a model written by :meth:`save`."""
        return cls(json.loads(FileSystem(spark, path).read_bytes(path)))


def _with_features(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``_measures`` struct of ``text`` features, using byte scans rather than regexes."""
    num_bytes = octet_length("_text")
    features = struct(
        lit(1).alias("constant"),
        num_bytes.alias("bytes"),
        # Non-Latin scripts produce more tokens and show up as more bytes than characters.
        (num_bytes - length("_text")).alias("extra_bytes"),
        (num_bytes - octet_length(replace("_text", lit(" ")))).alias("spaces"),
    )
    text_df = df.withColumn("_text", coalesce(text, lit("")))
    return text_df.withColumn("_measures", features).drop("_text")


def _build_normal_equations(token_count: Column) -> Column:
    """Aggregate the normal equations for estimate / token_count = 1 into an augmented matrix."""
    scaled = [
        try_divide(col("_measures")[feature], token_count) for feature in FEATURES
    ]
    return array(*(array(*(F.sum(x * y) for y in scaled), F.sum(x)) for x in scaled))


def _solve_normal_equations(equations: list[list[float | None]]) -> dict[str, float]:
    """Solve the normal equations, handling singular systems and empty training data."""
    system = np.nan_to_num(np.array(equations, float))
    solution = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-10)[0]
    return dict(zip(FEATURES, solution.tolist()))
