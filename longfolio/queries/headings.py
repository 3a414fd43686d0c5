"""Clean, classify and audit section headings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from longfolio.functions import headings
from longfolio.operators import heading_reports
from longfolio.operators.dictionary import KeywordDictionary
from longfolio.operators.sections import (
    classify_headings,
    explode_headings,
    filter_recognised,
)
from longfolio.queries import sql_parts as sql
from longfolio.queries.inputs import keywords, read_papers_with_split
from longfolio.sources.tables import read_table


def _read_headings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explode_headings(read_table(spark, sf_dir, "papers"))


def heading_punctuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each heading before and after replacing punctuation with spaces."""
    cleaned = headings.blank_punctuation(col("heading"))
    return _read_headings(spark, sf_dir).withColumn("cleaned", cleaned)


HEADING_PUNCTUATION_SQL = f"""
SELECT line_id, position, heading, {sql.replace_punctuation("heading")} AS cleaned FROM {sql.HEADINGS}"""


def heading_markup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each heading before and after stripping section markup."""
    return _read_headings(spark, sf_dir).withColumn(
        "cleaned", headings.strip_markup(col("heading"))
    )


HEADING_MARKUP_SQL = f"""
SELECT line_id, position, heading, {sql.unmarked("heading")} AS cleaned FROM {sql.HEADINGS}"""


def heading_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each raw heading into the words used for keyword matching."""
    return _read_headings(spark, sf_dir).withColumn(
        "words", headings.heading_words(col("heading"))
    )


HEADING_WORDS_SQL = f"""
SELECT line_id, position, heading, {sql.words("heading")} AS words FROM {sql.HEADINGS}"""


def normalize_headings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip markup, replace punctuation with spaces and split each heading into words.

    Markup must be stripped first, because replacing punctuation removes its brackets. Returns one
    row per heading.
    """
    cleaned = headings.normalize_heading(col("heading"))
    return (
        _read_headings(spark, sf_dir)
        .select("line_id", "position", cleaned.alias("cleaned"))
        .withColumn("words", headings.heading_words(col("cleaned")))
    )


NORMALIZE_HEADINGS_SQL = f"""
SELECT line_id, position, {sql.replace_punctuation(sql.unmarked("heading"))} AS cleaned,
       {sql.words("cleaned")} AS words
FROM {sql.HEADINGS}"""


def section_classes(
    spark: SparkSession, sf_dir: str, dictionary: KeywordDictionary | None = None
) -> DataFrame:
    """Return each heading with its matched keyword and section class.

    Matching ignores case and punctuation and uses the last keyword in the heading. Both columns are
    null if nothing matches. ``dictionary`` overrides the corpus's keyword dictionary.
    """
    return classify_headings(
        _read_headings(spark, sf_dir), dictionary or keywords(spark, sf_dir)
    )


SECTION_CLASSES_SQL = f"""
SELECT line_id, position, heading, keyword, section_class
FROM {sql.HEADINGS} LEFT JOIN {sql.DECIDING_KEYWORDS} USING (line_id, position)"""


def section_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter to papers with a keyword in at least one raw heading."""
    matched_papers = filter_recognised(
        read_table(spark, sf_dir, "papers"), keywords(spark, sf_dir)
    )
    return matched_papers.select("line_id", "article_id", "orig_split")


SECTION_FILTER_SQL = f"""
SELECT line_id, article_id, orig_split FROM papers WHERE {sql.HAS_RECOGNISED_HEADING}"""


def section_class_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the papers per split that contain each section class (introduction, methods, etc.).

    Returns one row per split and dictionary class, with zero counts where nothing matches.
    """
    return heading_reports.class_coverage(
        read_papers_with_split(spark, sf_dir), keywords(spark, sf_dir)
    )


SECTION_CLASS_COVERAGE_SQL = f"""
WITH grid AS (
    SELECT orig_split, count(*) AS split_size,
           unnest((SELECT list(DISTINCT section_class) FROM section_keywords)) AS section_class
    FROM papers GROUP BY orig_split)
SELECT orig_split AS split, section_class, count(line_id) AS n_headings,
       count(DISTINCT line_id) AS n_papers, count(DISTINCT line_id) / split_size AS paper_share
FROM grid LEFT JOIN {sql.DECIDING_KEYWORDS} USING (orig_split, section_class)
GROUP BY orig_split, section_class, split_size"""


def unmatched_headings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most frequent unmatched headings, as candidates for new keywords."""
    papers = read_table(spark, sf_dir, "papers")
    return heading_reports.unmatched_headings(papers, keywords(spark, sf_dir))


UNMATCHED_HEADINGS_SQL = f"""
WITH spelled AS (
    SELECT line_id, {sql.joined(sql.words(sql.replace_punctuation("heading")))} AS heading FROM {sql.HEADINGS})
SELECT heading, count(*) AS n_headings, count(DISTINCT line_id) AS n_papers,
       row_number() OVER (ORDER BY count(*) DESC, heading)::INT AS heading_rank
FROM spelled WHERE heading <> '' AND NOT {sql.recognised("heading")}
GROUP BY heading QUALIFY heading_rank <= 100"""


def keyword_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each keyword's matches and the papers that would be filtered out without it.

    Returns one row per keyword. ``sole_papers`` counts the papers that match only that keyword.
    """
    papers = read_table(spark, sf_dir, "papers")
    return heading_reports.keyword_hits(papers, keywords(spark, sf_dir))


KEYWORD_HITS_SQL = f"""
WITH hits AS (
    SELECT *, count(DISTINCT keyword) OVER (PARTITION BY line_id) AS n_keywords
    FROM (SELECT DISTINCT line_id, position, keyword FROM {sql.KEYWORD_MATCHES}))
SELECT keyword, section_class, count(line_id) AS n_headings, count(DISTINCT line_id) AS n_papers,
       count(DISTINCT line_id) FILTER (n_keywords = 1) AS sole_papers
FROM section_keywords LEFT JOIN hits USING (keyword) GROUP BY keyword, section_class"""


def heading_cleanup_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how each heading cleanup affects the number of recognised headings and papers.

    Returns one row each for ``none``, ``markup``, ``punctuation`` and ``both``.
    """
    papers = read_table(spark, sf_dir, "papers")
    return heading_reports.cleanup_effect(papers, keywords(spark, sf_dir))


HEADING_CLEANUP_EFFECT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS cleanup, count(*) FILTER (cleaned <> heading) AS changed_headings,
       count(*) FILTER (known) AS recognised_headings,
       count(DISTINCT line_id) FILTER (known) AS recognised_papers
FROM (SELECT *, {cleaned} AS cleaned, {sql.recognised(cleaned)} AS known FROM {sql.HEADINGS})"""
    for name, cleaned in (
        ("none", "heading"),
        ("markup", sql.unmarked("heading")),
        ("punctuation", sql.replace_punctuation("heading")),
        ("both", sql.replace_punctuation(sql.unmarked("heading"))),
    )
)
