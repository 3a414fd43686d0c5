"""Apply incremental updates to a stored corpus and its token counts."""

from pyspark.sql import DataFrame, SparkSession

from longfolio.operators.counting import body_counter
from longfolio.plans.revisions import merge_revisions
from longfolio.plans.stages import count_paper_tokens
from longfolio.queries.inputs import load_led_and_px_tokenizers
from longfolio.sources.stored_table import StoredTable
from longfolio.sources.tables import read_table
from longfolio.workspace import make_scratch_path


def counted_corpus_upsert(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert revisions into the stored corpus without retokenizing unchanged papers.

    If ``output`` holds no corpus yet, it is first built from all papers. Returns the stored table.
    """
    root = output or make_scratch_path(spark, "upsert")
    table = StoredTable(spark, f"{root}/corpus")
    tokenizers = load_led_and_px_tokenizers(spark, sf_dir)
    if not table.exists():
        table.replace(
            count_paper_tokens(read_table(spark, sf_dir, "papers"), tokenizers)
        )
    revisions = read_table(spark, sf_dir, "paper_revisions")
    merge_revisions(table, revisions, body_counter(tokenizers), f"{root}/rejected")
    return table.read().selectExpr(
        "IF(revision_id IS NULL, 'paper', 'revision') AS origin",
        "coalesce(revision_id, line_id) AS row_id",
        "article_id",
        "led_tokens",
        "px_tokens",
    )
