"""Audit the article ids of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from longfolio.operators import identity
from longfolio.queries import sql_parts as sql
from longfolio.queries.inputs import read_papers_with_split


def id_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and distinct ids, per split and overall (``all``), to detect duplicates."""
    return identity.id_counts(read_papers_with_split(spark, sf_dir))


SPLIT_ID_COUNTS_SQL = """
SELECT orig_split AS split, count(*) AS n_rows, count(article_id) AS total_entries,
       count(DISTINCT article_id) AS distinct_ids
FROM papers GROUP BY orig_split"""

ID_COUNTS_SQL = f"""{SPLIT_ID_COUNTS_SQL}
UNION ALL SELECT 'all', count(*), count(article_id), count(DISTINCT article_id) FROM papers"""


def repeated_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate ids and report whether their rows are copies or different papers.

    ``n_bodies`` is 1 when all rows for an id have the same body.
    """
    return identity.find_duplicate_ids(read_papers_with_split(spark, sf_dir))


REPEATED_IDS_SQL = f"""
SELECT article_id, count(*) AS n_rows, count(DISTINCT orig_split) AS n_splits,
       count(DISTINCT {sql.joined("article_text")}) AS n_bodies, min(line_id) AS first_line_id
FROM papers WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1"""


def split_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure id overlap between the original splits to check that they are disjoint.

    Returns one row per ordered pair of splits, counting the shared ids and the affected rows in the
    first split.
    """
    return identity.split_overlap(read_papers_with_split(spark, sf_dir))


SPLIT_OVERLAP_SQL = """
WITH ids AS (SELECT DISTINCT orig_split AS other_split, article_id AS shared FROM papers),
pairs AS (SELECT orig_split AS split, article_id,
                 unnest((SELECT list(DISTINCT orig_split) FROM papers)) AS other_split FROM papers)
SELECT split, pairs.other_split, count(DISTINCT shared) AS shared_ids,
       count(shared) AS affected_rows, count(shared) / count(*) AS affected_share
FROM pairs LEFT JOIN ids ON pairs.other_split = ids.other_split AND article_id = shared
WHERE split <> pairs.other_split GROUP BY split, pairs.other_split"""
