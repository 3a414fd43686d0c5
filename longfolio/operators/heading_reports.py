"""Report keyword dictionary coverage and the effect of heading cleanups on a corpus.

Per-paper logic, such as deduplication, runs within the paper's row. Only partial counts are
shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    asc,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from longfolio.functions.headings import (
    concat_headings,
    blank_punctuation,
    heading_words,
    normalize_heading,
    plain_words,
    strip_markup,
)
from longfolio.operators.dictionary import KeywordDictionary
from longfolio.operators.ranking import with_bounded_rank
from longfolio.operators.reshaping import aggregate_into_rows

CLEANUPS = {
    "none": lambda heading: heading,
    "markup": strip_markup,
    "punctuation": blank_punctuation,
    "both": normalize_heading,
}


def class_coverage(papers: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Count headings, and the papers containing them, per ``split`` and section class."""
    classes = transform(
        "section_names", lambda h: dictionary.heading_class(plain_words(h))
    )
    counts = _count_items(
        papers, dictionary, array_compact(classes), "section_class", "split"
    )
    all_classes = dictionary.table(papers.sparkSession).select(
        collect_set("section_class")
    )
    return (
        papers.groupBy("split")
        .agg(count("*").alias("split_size"))
        .withColumn("classes", all_classes.scalar())
        .withColumn("section_class", explode("classes"))
        .join(counts, ["split", "section_class"], "left")
        .fillna(0)
        .withColumn("paper_share", col("n_papers") / col("split_size"))
        .select("split", "section_class", "n_headings", "n_papers", "paper_share")
    )


def keyword_hits(papers: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Count, per keyword, matching headings, matching papers and papers with no other keyword."""
    hits = transform(
        "section_names",
        lambda h: array_distinct(dictionary.keywords_in(plain_words(h))),
    )
    counts = _count_items(papers, dictionary, flatten(hits), "keyword")
    return (
        dictionary.table(papers.sparkSession).join(counts, "keyword", "left").fillna(0)
    )


def unmatched_headings(
    papers: DataFrame, dictionary: KeywordDictionary, k: int = 100
) -> DataFrame:
    """Rank the ``k`` most frequent headings without a keyword, ignoring case and punctuation."""
    unmatched = F.filter(
        transform("section_names", plain_words),
        lambda words: (size(words) > 0) & ~dictionary.has_keyword(words),
    )
    normalized = transform(unmatched, lambda words: array_join(words, " "))
    order = [desc("n_headings"), asc("heading")]
    top_headings = (
        _count_items(papers, dictionary, normalized, "heading").orderBy(order).limit(k)
    )
    return with_bounded_rank(top_headings, order, k, "heading_rank").select(
        "heading", "n_headings", "n_papers", col("heading_rank").cast("int")
    )


def cleanup_effect(papers: DataFrame, dictionary: KeywordDictionary) -> DataFrame:
    """Count changed headings, and matched headings and papers, after each of :data:`CLEANUPS`."""

    def is_matched(heading: Column) -> Column:
        return dictionary.has_keyword(heading_words(heading))

    def is_changed(heading: Column, index: Column) -> Column:
        return heading != get("section_names", index)

    def is_matched_after_cleanup(heading: Column, index: Column) -> Column:
        raw_matched = get("known_as_stored", index)
        return when(is_changed(heading, index), is_matched(heading)).otherwise(
            raw_matched
        )

    def count_per_paper(cleanup: str) -> Column:
        return struct(
            array_size(F.filter(cleanup, is_changed)).alias("changed"),
            array_size(F.filter(cleanup, is_matched_after_cleanup)).alias("known"),
        )

    def build_report_row(cleanup: str) -> dict[str, Column]:
        return {
            "cleanup": lit(cleanup),
            "changed_headings": zeroifnull(F.sum(f"{cleanup}.changed")),
            "recognised_headings": zeroifnull(F.sum(f"{cleanup}.known")),
            "recognised_papers": count_if(col(f"{cleanup}.known") > 0),
        }

    cleaned_cols = {
        name: transform("section_names", cleanup) for name, cleanup in CLEANUPS.items()
    }
    all_words = heading_words(concat_headings(concat(*cleaned_cols)))
    per_paper_counts = (
        dictionary.attach(
            papers.select("section_names").withColumns(cleaned_cols), all_words
        )
        .withColumn("known_as_stored", transform("section_names", is_matched))
        .select(*(count_per_paper(name).alias(name) for name in CLEANUPS))
    )
    return aggregate_into_rows(per_paper_counts, map(build_report_row, CLEANUPS))


def _count_items(
    papers: DataFrame,
    dictionary: KeywordDictionary,
    items: Column,
    item_col: str,
    *group_cols: str,
) -> DataFrame:
    """Count each heading item's occurrences, its papers and the papers with no other item.

    Each paper emits its distinct items followed by all items, so one aggregation gives all three.
    """
    all_words = plain_words(concat_headings("section_names"))
    items_df = dictionary.attach(papers, all_words).select(
        *group_cols, items.alias("items")
    )
    items_df = items_df.withColumn("distinct", array_distinct("items"))
    exploded_df = items_df.select(
        *group_cols,
        size("distinct").alias("n_distinct"),
        posexplode_outer(concat("distinct", "items")).alias("index", item_col),
    )
    is_distinct = col("index") < col("n_distinct")
    return (
        exploded_df.filter(col("index").isNotNull())
        .groupBy(*group_cols, item_col)
        .agg(
            count_if(~is_distinct).alias("n_headings"),
            count_if(is_distinct).alias("n_papers"),
            count_if(is_distinct & (col("n_distinct") == 1)).alias("sole_papers"),
        )
    )
