"""Upsert paper revisions into a stored corpus with token counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct

from longfolio.functions.headings import blank_punctuation
from longfolio.operators.counting import CountingStep
from longfolio.operators.joins import fits_broadcast
from longfolio.operators.sections import clean_headings
from longfolio.sources.sinks import write_folder
from longfolio.sources.stored_table import StoredTable

_VERSION_COLUMNS = ("revised_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per article id, breaking ties by the highest revision id.

    Uses an aggregate instead of a window so that each task deduplicates before the shuffle.
    """
    payload = struct(*(name for name in revisions.columns if name != "article_id"))
    return (
        revisions.filter(col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(max_by(payload, struct(*_VERSION_COLUMNS)).alias("latest"))
        .select("article_id", "latest.*")
    )


def merge_revisions(
    table: StoredTable,
    revisions: DataFrame,
    count_tokens: CountingStep,
    rejects_path: str,
) -> None:
    """Upsert ``revisions`` into ``table``, writing rows without an id to ``rejects_path``.

    Only revisions newer than the stored version are tokenized and written, so the merge is
    idempotent and ignores stale revisions that arrive late. Any revision supersedes an original.
    """
    write_folder(revisions.filter(col("article_id").isNull()), rejects_path)
    latest_revisions = get_latest_revisions(revisions)
    stored = table.read_all_versions()
    if "revision_id" in stored.columns and not table.is_blank():
        existing = stored.filter(col("revision_id").isNotNull())
        revised_ids = revisions.select("article_id")
        if fits_broadcast(revised_ids):
            # Broadcast small batches so that the stored ids are scanned but not shuffled.
            existing = existing.join(broadcast(revised_ids), "article_id", "left_semi")
        latest_revisions = _filter_newer_revisions(latest_revisions, existing)
    table.upsert(count_tokens(clean_headings(latest_revisions, blank_punctuation)))


def _filter_newer_revisions(revisions: DataFrame, existing: DataFrame) -> DataFrame:
    version = struct(*_VERSION_COLUMNS)
    existing = existing.select(
        col("article_id").alias("_known_id"), version.alias("_known_version")
    )
    is_stale = (col("article_id") == col("_known_id")) & (
        version <= col("_known_version")
    )
    return revisions.join(existing, is_stale, "left_anti")
