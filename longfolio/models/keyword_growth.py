"""Expand a keyword dictionary with words that occur frequently in headings of one class."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    get,
    lit,
    max_by,
    transform,
    try_element_at,
    when,
)

from longfolio.functions.headings import plain_words
from longfolio.operators.dictionary import (
    MAX_INLINE_KEYWORDS,
    KeywordDictionary,
    load_dictionary,
)
from longfolio.workspace import materialize

# To become a keyword, a word needs this minimum count and percentage of its headings in one class.
MIN_SUPPORT = 5
MIN_PERCENT_OF_CLASSIFIED = 80
MIN_PERCENT_OF_ALL = 25


def expand_dictionary(
    papers: DataFrame, seeds: DataFrame, max_inline: int = MAX_INLINE_KEYWORDS
) -> DataFrame:
    """Return ``seeds`` and the keywords learned from them, with ``added_round`` and ``support``.

    New keywords classify more headings, which can qualify more words; this repeats until nothing
    is added. The corpus is scanned once, and iterations run on distinct headings and their counts.
    """
    heading_counts = materialize(
        papers.select(explode("section_names").alias("heading"))
        .groupBy(plain_words(col("heading")).alias("words"))
        .agg(F.count("*").alias("n"))
    )
    entries = seeds.selectExpr(
        "keyword", "section_class", "0 AS added_round", "bigint(NULL) AS support"
    )
    dictionary = load_dictionary(entries, max_inline)
    for iteration in count(1):
        new_entries = _find_qualifying_words(
            _count_unknown_words(heading_counts, dictionary)
        )
        new_entries = new_entries.withColumn("added_round", lit(iteration))
        entries = materialize(entries.unionByName(new_entries).hint("rebalance"))
        previous = dictionary
        dictionary = load_dictionary(entries, max_inline)
        if dictionary.size() == previous.size():
            break
    return entries


def _count_unknown_words(
    heading_counts: DataFrame, dictionary: KeywordDictionary
) -> DataFrame:
    """Count headings per out-of-dictionary word and heading class (null if unclassified)."""
    unknown_words = F.filter("words", lambda _, index: get("classes", index).isNull())
    return (
        dictionary.attach(heading_counts, col("words"))
        .withColumn("classes", transform("words", dictionary.class_of))
        .withColumn("section_class", try_element_at(array_compact("classes"), lit(-1)))
        .withColumn("keyword", explode(array_distinct(unknown_words)))
        .groupBy("keyword", "section_class")
        .agg(F.sum("n").alias("n"))
    )


def _find_qualifying_words(counts: DataFrame) -> DataFrame:
    """Return the words whose most frequent class meets the support and percentage thresholds."""
    classified_count = when(col("section_class").isNotNull(), col("n"))
    support = col("support")
    return (
        counts.groupBy("keyword")
        .agg(
            max_by("section_class", classified_count).alias("section_class"),
            F.max(classified_count).alias("support"),
            F.sum(classified_count).alias("n_classified"),
            F.sum("n").alias("n_all"),
        )
        .filter(support >= MIN_SUPPORT)
        .filter(support * 100 >= col("n_classified") * MIN_PERCENT_OF_CLASSIFIED)
        .filter(support * 100 >= col("n_all") * MIN_PERCENT_OF_ALL)
        .select("keyword", "section_class", "support")
    )
