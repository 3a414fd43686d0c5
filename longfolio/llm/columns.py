"""Column expressions shared by the operators, for word matching and row keys."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def text_or_empty(text: Column | str) -> Column:
    """Return the text, replacing null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses Spark's much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace; a null text counts as 0."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def uniform(*values: Column | str) -> Column:
    """Hash values to a number in [0, 1) that is deterministic across runs and retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def document_key(id_col: str, *content: Column | str) -> Column:
    """Build an (id, content hash) key to handle null or duplicate ids. Sorts by id, nulls first."""
    return struct(col(id_col).alias("id"), xxhash64(*content).alias("content"))


def with_column_computed_once(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once per row.

    The optimizer inlines a plain column's expression into filters and lambda bodies, where it would
    be re-evaluated for every array element. A generator acts as an optimization barrier.
    """
    return df.withColumn(col_name, explode(array(value)))


def apply_preserving_columns(
    docs: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` and return only the input columns, aliasing extras to avoid collisions."""
    aliases = [
        n if n in DOCUMENT_COLUMNS else f"extra_{i}" for i, n in enumerate(docs.columns)
    ]
    return func(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
