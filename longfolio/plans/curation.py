"""Curate a corpus end to end, without intermediate files.

Tokenization is the expensive step, so the heading filter runs before it. Only ids and token counts
are ranked and split; the text of the selected papers is fetched at the end.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from longfolio.functions.headings import blank_punctuation
from longfolio.functions.ordering import LENGTH_COLUMNS, longest_first
from longfolio.functions.text import as_text
from longfolio.operators.counting import Tokenizers, with_body_counts, with_token_counts
from longfolio.operators.dictionary import DEFAULT_DICTIONARY, KeywordDictionary
from longfolio.operators.joins import join_selected_with_file_pruning
from longfolio.operators.ranking import MAX_BOUNDED_K, first_k_per_group
from longfolio.operators.sampling import split_bounded_by_id
from longfolio.operators.sections import (
    clean_headings,
    filter_recognised,
    with_recognised,
)
from longfolio.operators.selection import limits_for_budget, filter_within_budget
from longfolio.plans.recipe import DEFAULT_RECIPE, Recipe
from longfolio.plans.stages import (
    sort_by_position,
    select_longest_candidates,
    read_dataset_lines,
    get_selection_partition_count,
    split_papers,
)
from longfolio.schema import (
    BAD_LINE,
    LINE_KEY,
    PAPER_LINE_SCHEMA,
    POOLED_SPLITS,
    POSITION,
    QUARANTINE,
    REJECTED,
    SPLITS,
)
from longfolio.sources.codec import parse_lines, require_well_formed
from longfolio.sources.filesystem import FileSystem
from longfolio.sources.lines import fetch_lines
from longfolio.sources.sinks import warn_if_not_empty, write_file, write_datasets
from longfolio.workspace import materialize

SHORT_BUDGET = 1_024
SHORT_PAPERS_PER_SPLIT = 65


def curate(
    papers: DataFrame,
    root: str,
    tokenizers: Tokenizers,
    dictionary: KeywordDictionary = DEFAULT_DICTIONARY,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Curate a table with a unique ``line_id`` into ``root/{train,val,test,rejected}.txt``.

    Returns the ids, token counts, ``length_rank`` and ``split`` of the written papers.
    """
    candidates = filter_recognised(
        clean_headings(papers, blank_punctuation), dictionary
    )
    selected = _select_and_split(
        with_body_counts(candidates, tokenizers), recipe, "line_id"
    )
    assignments = selected.select("line_id", "split", POSITION)
    _write(
        join_selected_with_file_pruning(
            papers.drop("split"), assignments, "line_id", recipe.papers
        ),
        root,
        recipe,
    )
    return selected.drop(POSITION)


def run_curate(
    spark: SparkSession,
    data_root: str,
    tokenizers: Tokenizers,
    dictionary: KeywordDictionary = DEFAULT_DICTIONARY,
    recipe: Recipe = DEFAULT_RECIPE,
) -> str:
    """Curate ``val.txt`` and ``test.txt`` into ``curated/{train,val,test,rejected}.txt``.

    The first pass parses the files to count the candidates' tokens and find malformed lines, which
    are written to ``curated/quarantine.txt``. The second pass fetches only the selected lines.
    """
    output_dir = f"{data_root}/curated"
    lines = read_dataset_lines(spark, data_root, POOLED_SPLITS, output_dir)
    papers = parse_lines(lines, PAPER_LINE_SCHEMA, keep_other_fields=False)
    is_malformed = col(BAD_LINE).isNotNull()
    flagged = with_recognised(clean_headings(papers, blank_punctuation), dictionary)
    counted = with_body_counts(
        flagged.filter(col("recognised") | is_malformed), tokenizers
    )
    scan_results = materialize(counted.select(LINE_KEY, *LENGTH_COLUMNS, BAD_LINE))

    selected = _select_and_split(scan_results.filter(~is_malformed), recipe, LINE_KEY)
    selected_lines = fetch_lines(
        lines, selected.select(LINE_KEY, "split", POSITION), recipe.papers
    )
    _write(
        require_well_formed(parse_lines(selected_lines, PAPER_LINE_SCHEMA)),
        output_dir,
        recipe,
    )
    bad_lines = scan_results.filter(is_malformed).select(BAD_LINE)
    quarantine_path = f"{output_dir}/{QUARANTINE}.txt"
    write_file(
        bad_lines.coalesce(get_selection_partition_count(spark, output_dir)),
        quarantine_path,
    )
    warn_if_not_empty(FileSystem(spark, output_dir), quarantine_path)
    return output_dir


def _select_and_split(candidates: DataFrame, recipe: Recipe, key: str) -> DataFrame:
    """Select and split the longest candidates within the budget, evaluating the input once."""
    within_budget = filter_within_budget(candidates, limits_for_budget(recipe.budget))
    selected = select_longest_candidates(within_budget, recipe, key)
    if recipe.papers > MAX_BOUNDED_K:
        return split_papers(selected, recipe)
    split = split_bounded_by_id(
        recipe.train_share, recipe.val_share_of_rest, recipe.seed
    )
    return selected.withColumn("split", coalesce(split, lit(REJECTED)))


def _write(selected: DataFrame, root: str, recipe: Recipe) -> None:
    """Write full papers, sorted by position and with cleaned headings, to one file per split."""
    num_partitions = get_selection_partition_count(selected.sparkSession, root)
    papers = sort_by_position(
        clean_headings(selected, blank_punctuation), recipe, num_partitions
    )
    write_datasets(
        papers, root, expected=(*SPLITS, REJECTED), merge=True, order=[col(POSITION)]
    )


def build_short_context_set(
    papers: DataFrame,
    tokenizers: Tokenizers,
    dictionary: KeywordDictionary = DEFAULT_DICTIONARY,
    budget: int = SHORT_BUDGET,
    papers_per_split: int = SHORT_PAPERS_PER_SPLIT,
) -> DataFrame:
    """Return the longest eligible papers of each existing ``split`` as plain text without tags.

    The token budget applies to the model input, i.e. the body with sentence tags removed.
    """
    texts = {
        "body": as_text(papers, "article_text"),
        "summary": as_text(papers, "abstract_text"),
    }
    candidates = filter_recognised(
        clean_headings(papers, blank_punctuation), dictionary
    )
    counted = with_token_counts(candidates, {"tokens": texts["body"]}, tokenizers)
    lengths = filter_within_budget(counted, limits_for_budget(budget)).select(
        "split", *LENGTH_COLUMNS
    )
    ranked = first_k_per_group(
        lengths, "split", longest_first(), papers_per_split, "length_rank"
    )
    selected = join_selected_with_file_pruning(papers, ranked, "line_id").withColumns(
        texts
    )
    return selected.select(
        "line_id",
        "article_id",
        "split",
        "length_rank",
        "led_tokens",
        "px_tokens",
        *texts,
    )
