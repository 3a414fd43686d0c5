"""Convert sentence arrays and percent-encoded paths to plain text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

# The tags that wrap each sentence of an abstract.
SENTENCE_TAG_PATTERN = "</?S>"


def join_sentences(sentences: Column | str) -> Column:
    """Join the non-null sentences with single spaces; a null array yields the empty string."""
    return concat_ws(" ", sentences)


def strip_sentence_tags(text: Column) -> Column:
    """Remove every ``<S>`` and ``</S>`` in one pass, preserving surrounding spaces."""
    # Few bodies contain a tag, and a substring check is far cheaper than the regex.
    return when(
        text.contains("S>"), regexp_replace(text, SENTENCE_TAG_PATTERN, "")
    ).otherwise(text)


def as_text(df: DataFrame, col_name: str, strip_tags: bool = True) -> Column:
    """Return the column ``col_name`` as text, whether it holds sentence arrays or strings.

    Arrays are joined and by default stripped of their tags. Strings are assumed to be clean and
    are returned unchanged. A variant column may hold both. Null becomes the empty string.
    """

    def flatten_sentences(sentences: Column) -> Column:
        text = join_sentences(sentences)
        return strip_sentence_tags(text) if strip_tags else text

    column = df[col_name]
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, ArrayType):
        return flatten_sentences(column)
    string_value = coalesce(column.cast("string"), lit(""))
    if isinstance(data_type, VariantType):
        sentences = column.try_cast("array<string>")
        return when(sentences.isNotNull(), flatten_sentences(sentences)).otherwise(
            string_value
        )
    return string_value


def percent_decode(path: Column | str) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
