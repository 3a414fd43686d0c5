"""Clean section headings and split them into words. Null headings stay null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Punctuation marks that are replaced with spaces in headings.
PUNCTUATION_MARKS = '.,;:!?*&()[]{}|"'

# Typesetting artifacts in headings, in order of removal.
SECTION_MARKER_PATTERN = r"\[sec\p{Nd}*\]"
LEVEL_MARKER_PATTERN = r"\[sec:level\p{Nd}*\]"
EMPHASIS_MARKER = "*"

# A run of characters other than Unicode whitespace and the separators U+001C to U+001F.
WORD_PATTERN = r"[^\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]+"

_PUNCTUATION_PATTERN = "[" + "".join("\\" + mark for mark in PUNCTUATION_MARKS) + "]"


def blank_punctuation(heading: Column) -> Column:
    """Replace each punctuation mark with one space, so that ``results:`` matches ``results``."""
    return regexp_replace(heading, _PUNCTUATION_PATTERN, " ")


def strip_markup(heading: Column) -> Column:
    """Remove markers like ``[sec2]``, then ``[sec:level1]``, then asterisks, one pass each."""
    stripped = regexp_replace(
        regexp_replace(heading, SECTION_MARKER_PATTERN, ""), LEVEL_MARKER_PATTERN, ""
    )
    # Few headings contain a marker, and a substring check is far cheaper than the regexes.
    stripped = when(heading.contains("[sec"), stripped).otherwise(heading)
    return replace(stripped, lit(EMPHASIS_MARKER))


def normalize_heading(heading: Column) -> Column:
    """Strip markup, then replace punctuation. The reverse order would erase the markup brackets."""
    return blank_punctuation(strip_markup(heading))


def heading_words(heading: Column) -> Column:
    """Return the lowercased words of a heading, in order; a null heading yields an empty array."""
    return regexp_extract_all(lower(coalesce(heading, lit(""))), lit(WORD_PATTERN), 0)


def plain_words(heading: Column) -> Column:
    """Return the words of a heading after replacing its punctuation with spaces."""
    return heading_words(blank_punctuation(heading))


def canonical_heading(heading: Column) -> Column:
    """Return a heading's canonical form, normalizing case, punctuation and whitespace."""
    return concat_ws(" ", plain_words(heading))


def concat_headings(headings: Column | str) -> Column:
    """Concatenate a paper's headings so that words can be matched against all of them at once."""
    return concat_ws(" ", headings)
