"""Clean the section headings of papers and match them against a keyword dictionary."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, get, lit, posexplode, transform

from longfolio.functions.headings import concat_headings, heading_words, plain_words
from longfolio.operators.dictionary import KeywordDictionary


def clean_headings(
    papers: DataFrame, clean_fn: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``clean_fn`` to every heading, preserving heading count and order."""
    return papers.withColumn("section_names", transform("section_names", clean_fn))


def with_recognised(papers: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Add a non-null ``recognised`` flag: whether any heading, as is, contains a keyword."""
    has_match = exists(
        "section_names", lambda name: dictionary.has_keyword(heading_words(name))
    )
    attached = dictionary.attach(
        papers, heading_words(concat_headings("section_names"))
    )
    return dictionary.detach(
        attached.withColumn("recognised", coalesce(has_match, lit(False)))
    )


def filter_recognised(papers: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Keep the papers with a keyword in at least one heading."""
    return with_recognised(papers, dictionary).filter("recognised").drop("recognised")


def explode_headings(papers: DataFrame) -> DataFrame:
    """Return one row per heading: ``line_id``, 1-based ``position`` and ``heading``."""
    headings = papers.select(
        "line_id", posexplode("section_names").alias("position", "heading")
    )
    return headings.withColumn("position", col("position") + 1)


def explode_sections(papers: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per non-null section, with its ``position``, ``sentences`` and ``heading``."""
    sections = papers.select(
        "line_id",
        *extra_columns,
        "section_names",
        posexplode("sections").alias("index", "sentences"),
    )
    return sections.filter(col("sentences").isNotNull()).select(
        "line_id",
        *extra_columns,
        (col("index") + 1).alias("position"),
        "sentences",
        get("section_names", "index").alias("heading"),
    )


def classify_headings(headings: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Add the matched ``keyword`` and its ``section_class`` to exploded headings or sections.

    Punctuation is ignored and the last keyword takes precedence, so "Results and Discussion" is
    classified as a conclusion.
    """
    words = plain_words(col("heading"))
    return dictionary.detach(
        dictionary.attach(headings, words)
        .withColumn("keyword", dictionary.last_keyword(words))
        .withColumn("section_class", dictionary.class_of(col("keyword")))
    )
