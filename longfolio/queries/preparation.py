"""Run the data preparation stages individually or as end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from longfolio.functions.headings import strip_markup
from longfolio.operators.sections import clean_headings
from longfolio.operators.selection import eligible
from longfolio.plans import stages
from longfolio.plans.curation import (
    SHORT_BUDGET,
    SHORT_PAPERS_PER_SPLIT,
    curate,
    build_short_context_set,
)
from longfolio.plans.recipe import DEFAULT_RECIPE, Recipe
from longfolio.plans.resumable import ResumableCuration
from longfolio.queries import sql_parts as sql
from longfolio.queries.inputs import (
    load_led_and_px_tokenizers,
    keywords,
    read_papers_with_split,
    pooled,
    pooled_lines,
)
from longfolio.schema import (
    COUNT_FIELDS,
    COUNTED_LINE_SCHEMA,
    FLAT_LINE_SCHEMA,
    POSITION,
    REJECTED,
    SPLITS,
)
from longfolio.sources.jsonl import read_jsonl, read_splits
from longfolio.sources.sinks import write_datasets
from longfolio.sources.tables import read_table, table_path
from longfolio.workspace import make_scratch_path


def counted_corpus(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Pool validation and test papers, replace heading punctuation and count body tokens.

    Returns the counted corpus read back from the JSONL output, one row per pooled paper.
    :func:`longfolio.plans.stages.run_count` does the same for files under a data root.
    """
    papers = pooled(read_table(spark, sf_dir, "papers"))
    counted_papers = stages.count_paper_tokens(
        papers, load_led_and_px_tokenizers(spark, sf_dir)
    )
    path = stages.write_counted(
        counted_papers, output or make_scratch_path(spark, "counted")
    )
    count_columns = (col(field).alias(name) for name, field in COUNT_FIELDS.items())
    written_papers = read_jsonl(spark, path, COUNTED_LINE_SCHEMA)
    return written_papers.select(
        "line_id", "article_id", "section_names", *count_columns
    )


def selected_samples(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Write the longest eligible papers in random order and return their output line numbers.

    A paper is eligible if both stored token counts fit the budget and a heading has a keyword. The
    output file omits the counts. :func:`longfolio.plans.stages.run_select` does the same for a
    counted file.
    """
    counted_papers = read_table(spark, sf_dir, "counted_papers")
    selected_papers = stages.select_longest_candidates(
        eligible(counted_papers, keywords(spark, sf_dir), recipe.budget), recipe
    )
    stages.fetch_and_write_samples(
        counted_papers,
        selected_papers,
        output or make_scratch_path(spark, "selected"),
        recipe,
    )
    return selected_papers.select(
        "line_id", "article_id", col(POSITION).alias("position")
    )


def exact_split(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Re-split all papers by article id, write the splits and return each accepted row's split.

    Train, val and test get exactly 80, 10 and 10 percent of the distinct ids; rows without an id
    are written to ``rejected``. :func:`longfolio.plans.stages.run_split` does the same for files.
    """
    assigned_papers = stages.split_papers(read_table(spark, sf_dir, "papers"), recipe)
    stages.write_splits(
        assigned_papers, f"{output or make_scratch_path(spark, 'split')}/splits"
    )
    return assigned_papers.filter(col("split") != REJECTED).select(
        "line_id", "article_id", "split"
    )


def split_sizes(
    spark: SparkSession, sf_dir: str, recipe: Recipe = DEFAULT_RECIPE
) -> DataFrame:
    """Run the exact split and count the distinct article ids assigned to each split."""
    assigned_papers = stages.split_papers(read_table(spark, sf_dir, "papers"), recipe)
    accepted_papers = assigned_papers.filter(col("split") != REJECTED)
    return accepted_papers.groupBy("split").agg(
        count_distinct("article_id").alias("n_ids")
    )


SPLIT_SIZES_SQL = """
WITH total AS (SELECT count(DISTINCT article_id) AS n FROM papers),
sizes AS (SELECT n, round_even(n * 0.8, 0) AS train, round_even((n - train) * 0.5, 0) AS val
          FROM total)
SELECT * FROM (SELECT unnest(['train', 'val', 'test']) AS split,
                      unnest([train, val, n - train - val])::BIGINT AS n_ids FROM sizes)
WHERE n_ids > 0"""


def cleaned_splits(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Strip heading markup in every split and write the cleaned splits.

    Returns every paper's cleaned headings. :func:`longfolio.plans.stages.run_clean` does the same
    for files under a data root.
    """
    cleaned_papers = clean_headings(read_papers_with_split(spark, sf_dir), strip_markup)
    write_datasets(
        cleaned_papers, f"{output or make_scratch_path(spark, 'cleaned')}/cleaned"
    )
    return cleaned_papers.select("line_id", "split", "article_id", "section_names")


CLEANED_SPLITS_SQL = f"""
SELECT line_id, orig_split AS split, article_id,
       list_transform(section_names, lambda h: {sql.unmarked("h")}) AS section_names
FROM papers"""


def basic_dataset(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each split as plain body and abstract strings and return the written rows.

    This is the training input format: labels and sections are dropped, and sentence tags are kept.
    :func:`longfolio.plans.stages.run_flatten` does the same for files under a data root.
    """
    root = stages.get_flat_dir(output or make_scratch_path(spark, "flat"))
    splits = write_datasets(stages.flatten(read_papers_with_split(spark, sf_dir)), root)
    written_papers = read_splits(spark, root, FLAT_LINE_SCHEMA, splits)
    return written_papers.select(
        "line_id", "split", "article_id", "article_text", "abstract_text"
    )


BASIC_DATASET_SQL = f"""
SELECT line_id, orig_split AS split, article_id, {sql.joined("article_text")} AS article_text,
       {sql.joined("abstract_text")} AS abstract_text
FROM papers"""


def curate_corpus(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Pool papers, count tokens, filter, select the longest and write exact train/val/test splits.

    Returns the accepted papers with their token counts, length rank and split.
    :func:`longfolio.plans.curation.run_curate` does the same for files under a data root.
    """
    papers = pooled(read_table(spark, sf_dir, "papers"))
    root = f"{output or make_scratch_path(spark, 'curated')}/curated"
    selected_papers = curate(
        papers,
        root,
        load_led_and_px_tokenizers(spark, sf_dir),
        keywords(spark, sf_dir),
        recipe,
    )
    return selected_papers.filter(col("split") != REJECTED).select(
        "line_id", "article_id", "led_tokens", "px_tokens", "length_rank", "split"
    )


def curate_from_files(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Build flattened splits and reports from raw lines in stages, and return the splits.

    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output = output or make_scratch_path(spark, "staged")
    ResumableCuration(
        pooled_lines(spark, sf_dir),
        [table_path(sf_dir, "paper_lines")],
        output,
        load_led_and_px_tokenizers(spark, sf_dir),
        keywords(spark, sf_dir),
        recipe,
    ).run()
    flat_papers = read_splits(
        spark, stages.get_flat_dir(output), FLAT_LINE_SCHEMA, SPLITS
    )
    return flat_papers.select(
        "line_id", "article_id", "split", "article_text", "abstract_text"
    )


def curate_short_context(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    budget: int = SHORT_BUDGET,
    papers_per_split: int = SHORT_PAPERS_PER_SPLIT,
) -> DataFrame:
    """Write and return a flattened dataset without sentence tags for a short-context model.

    The original split assignments are preserved. Each split keeps its longest papers that fit
    ``budget`` and have a recognised heading.
    """
    selected_papers = build_short_context_set(
        read_papers_with_split(spark, sf_dir),
        load_led_and_px_tokenizers(spark, sf_dir),
        keywords(spark, sf_dir),
        budget,
        papers_per_split,
    )
    root = f"{output or make_scratch_path(spark, 'short')}/short_context"
    splits = write_datasets(selected_papers, root)
    return read_splits(
        spark, root, selected_papers.drop("split").schema, splits
    ).select(*selected_papers.columns)
