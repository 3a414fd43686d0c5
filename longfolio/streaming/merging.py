"""Streaming jobs that merge each micro-batch into a stored table.

Merges are idempotent, which makes restarts safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from longfolio.operators.counting import Tokenizers, body_counter
from longfolio.operators.dictionary import DEFAULT_DICTIONARY, KeywordDictionary
from longfolio.operators.joins import join_selected
from longfolio.operators.selection import eligible, rank_longest
from longfolio.plans.recipe import DEFAULT_RECIPE, Recipe
from longfolio.plans.revisions import merge_revisions
from longfolio.schema import COUNT_FIELDS
from longfolio.sources.stored_table import StoredTable
from longfolio.streaming.job import StreamJob
from longfolio.workspace import materialize


def longest_eligible_job(
    counted_df: DataFrame,
    root: str,
    dictionary: KeywordDictionary = DEFAULT_DICTIONARY,
    recipe: Recipe = DEFAULT_RECIPE,
) -> StreamJob:
    """Maintain the longest eligible papers and their ``length_rank`` in ``root/selection``.

    A paper evicted from the top k can never re-enter it, so the selection is the only state needed.
    The write is skipped if a batch adds no new paper to the selection.
    """
    table = _open_table(counted_df, f"{root}/selection", "length_rank")

    def exclude_existing(df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return join_selected(
            df, existing_df.select("line_id"), "line_id", recipe.papers, "left_anti"
        )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = table.read().drop("length_rank")
        candidates_df = existing_df.unionByName(exclude_existing(batch_df, existing_df))
        ranked_df = rank_longest(
            eligible(candidates_df, dictionary, recipe.budget), recipe.papers
        )
        if (
            not table.is_blank()
            and exclude_existing(
                ranked_df := materialize(ranked_df), existing_df
            ).isEmpty()
        ):
            return
        selected_df = join_selected(
            candidates_df, ranked_df, "line_id", at_most=recipe.papers
        )
        table.replace(selected_df.hint("rebalance"))

    writer = counted_df.writeStream.foreachBatch(merge_batch)
    return StreamJob(counted_df.sparkSession, writer, root, table.read)


def revision_upsert_job(
    revisions_df: DataFrame, root: str, tokenizers: Tokenizers
) -> StreamJob:
    """Upsert each paper's latest revision and its token counts into ``root/papers``.

    Revisions without an id are written to ``root/rejected``, partitioned by batch.
    """
    table = _open_table(revisions_df, f"{root}/papers", *COUNT_FIELDS)
    count_tokens = body_counter(tokenizers)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_revisions(
            table, batch_df, count_tokens, f"{root}/rejected/batch={batch_id}"
        )

    writer = revisions_df.writeStream.foreachBatch(merge_batch)
    return StreamJob(revisions_df.sparkSession, writer, root, table.read)


def _open_table(stream_df: DataFrame, path: str, *extra_cols: str) -> StoredTable:
    """Open or create a table with the stream's schema plus ``extra_cols`` as bigint columns."""
    schema = stream_df.withColumns(
        dict.fromkeys(extra_cols, lit(None).cast("bigint"))
    ).schema
    return StoredTable(stream_df.sparkSession, path).create_if_missing(schema)
