"""Validate papers for data quality errors that would break preprocessing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    exists,
    inline,
    isnull,
    lit,
    struct,
    when,
)

LIST_FIELDS = ("article_text", "abstract_text", "section_names")


def validation_errors() -> Column:
    """Return a paper's errors as an array of (``field``, ``fault``) structs; empty if valid."""
    errors = (
        when(
            condition, struct(lit(field).alias("field"), lit(error_type).alias("fault"))
        )
        for (field, error_type), condition in _error_conditions().items()
    )
    return array_compact(array(*errors))


def list_validation_errors(papers: DataFrame) -> DataFrame:
    """Return one row per paper and validation error."""
    return papers.select("line_id", inline(validation_errors()), "article_id")


def _error_conditions() -> dict[tuple[str, str], Column]:
    """Map each (field, error type) pair to the condition that detects it."""
    checks = {("article_id", "missing"): isnull("article_id")}
    for field in LIST_FIELDS:
        checks[field, "missing"] = isnull(field)
        checks[field, "empty"] = array_size(field) == 0
        checks[field, "null_item"] = exists(field, lambda item: item.isNull())
    checks["sections", "misaligned"] = array_size("sections") != array_size(
        "section_names"
    )
    return checks
