"""Prepare the next corpus release after adding papers or changing vocabularies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from longfolio.operators.counting import Tokenizers, with_body_counts
from longfolio.operators.selection import eligible, rank_longest
from longfolio.plans import stages
from longfolio.plans.recipe import DEFAULT_RECIPE, Recipe
from longfolio.plans.releases import ExtendedSplit, compare_selections
from longfolio.queries.inputs import load_led_and_px_tokenizers, keywords
from longfolio.schema import REJECTED
from longfolio.sources.filesystem import validate_no_path_overlap
from longfolio.sources.tables import read_table, table_path, write_table
from longfolio.workspace import make_scratch_path


def extend_splits(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    recipe: Recipe = DEFAULT_RECIPE,
    release: str = "next",
) -> DataFrame:
    """Split an expanded corpus without leaking previously held-out papers into the training set.

    Writes the splits and the ``held_ids`` table, with new val and test ids labelled ``release``.
    Returns each accepted row's split and whether an earlier release ``pinned`` it.
    """
    output = output or make_scratch_path(spark, "release")
    input_paths = [table_path(sf_dir, name) for name in ("papers", "held_ids")]
    validate_no_path_overlap(
        spark, input_paths, f"{output}/splits", table_path(output, "held_ids")
    )
    papers = read_table(spark, sf_dir, "papers")
    holdout_ids = read_table(spark, sf_dir, "held_ids")
    extended_split = ExtendedSplit(papers, holdout_ids, recipe)
    assigned_papers = extended_split.papers()
    stages.write_splits(assigned_papers.drop("pinned"), f"{output}/splits")
    write_table(extended_split.held_ids(release), output, "held_ids")
    accepted_papers = assigned_papers.filter(col("split") != REJECTED)
    return accepted_papers.select("line_id", "article_id", "split", "pinned")


def recount_and_reselect(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    tokenizers: Tokenizers | None = None,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Recompute token counts, rerun the selection and report which papers are added or removed.

    ``tokenizers`` supplies the new vocabularies and defaults to those in ``sf_dir``. Each body is
    tokenized once, when the new ``counted_papers`` table is written; selection reads that table.
    """
    output = output or make_scratch_path(spark, "release")
    table_name = "counted_papers"
    validate_no_path_overlap(
        spark, [table_path(sf_dir, table_name)], table_path(output, table_name)
    )
    before = read_table(spark, sf_dir, table_name)
    dictionary = keywords(spark, sf_dir)
    recounted_papers = with_body_counts(
        before, tokenizers or load_led_and_px_tokenizers(spark, sf_dir)
    )
    after = write_table(recounted_papers, output, table_name)
    old_selection = rank_longest(
        eligible(before, dictionary, recipe.budget), recipe.papers
    )
    new_selection = stages.select_longest_candidates(
        eligible(after, dictionary, recipe.budget), recipe
    )
    stages.fetch_and_write_samples(after, new_selection, output, recipe)
    return compare_selections(before, after, old_selection, new_selection, recipe)
