"""Data preparation stages: count, select, split, clean and flatten.

Each stage consists of a DataFrame transformation and a ``run_`` function that applies it to the
JSON Lines files under a data root and returns the output path::

    test.txt, val.txt    count    counted/countedTokens/ or countedTokens.txt
    countedTokens.txt    select   selectedSamples.txt
    selectedSamples.txt  split    splits/{train,val,test,rejected}
    train, val, test     clean    cleaned/{train,val,test}
    train, val, test     flatten  processed/basic/{train,val,test}

A stage overwrites its previous output but never its input. Unknown fields are passed through.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from longfolio.functions.headings import blank_punctuation, strip_markup
from longfolio.functions.text import as_text
from longfolio.operators.counting import Tokenizers, with_body_counts
from longfolio.operators.dictionary import DEFAULT_DICTIONARY, KeywordDictionary
from longfolio.operators.joins import join_selected_with_file_pruning
from longfolio.operators.partitioning import spread
from longfolio.operators.ranking import with_bounded_rank
from longfolio.operators.sampling import random_order, split_by_id
from longfolio.operators.sections import clean_headings
from longfolio.operators.selection import eligible, rank_longest
from longfolio.plans.recipe import DEFAULT_RECIPE, Recipe
from longfolio.schema import (
    COUNT_FIELDS,
    COUNTED_LINE_SCHEMA,
    LINE_KEY,
    PAPER_LINE_SCHEMA,
    POOLED_SPLITS,
    POSITION,
    REJECTED,
    SPLITS,
)
from longfolio.sources.codec import parse_lines, require_well_formed
from longfolio.sources.filesystem import FileSystem, validate_no_path_overlap
from longfolio.sources.jsonl import read_papers
from longfolio.sources.lines import fetch_lines, read_lines, read_lines_by_split
from longfolio.sources.merging import can_merge_parts
from longfolio.sources.sets import locate_dataset, get_latest_path
from longfolio.sources.sinks import write_file, write_datasets
from longfolio.workspace import materialize

DEFAULT_PARTITIONS = 500

COUNTED_DATASET = "countedTokens"
SELECTED_DATASET = "selectedSamples"

# About 100 MB of full-length papers per task.
_SELECTED_PER_TASK = 625

_TEXT_FIELDS = ("article_text", "abstract_text", "sections")


def count_paper_tokens(papers: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Blank out punctuation in headings and add body token counts."""
    return with_body_counts(clean_headings(papers, blank_punctuation), tokenizers)


def write_counted(counted: DataFrame, data_root: str, merge: bool = False) -> str:
    """Write the corpus with its token count columns renamed to their on-disk field names."""
    output_dir = f"{data_root}/counted"
    write_datasets(
        counted.withColumnsRenamed(COUNT_FIELDS),
        output_dir,
        lit(COUNTED_DATASET),
        [COUNTED_DATASET],
        merge,
    )
    fs = FileSystem(counted.sparkSession, data_root)
    merged_file = f"{COUNTED_DATASET}.txt"
    # The merged file can be written even when merge=False, to replace one from an earlier run.
    if fs.exists(f"{output_dir}/{merged_file}"):
        fs.publish(f"{output_dir}/{merged_file}", f"{data_root}/{merged_file}")
    return f"{data_root}/{merged_file}" if merge else f"{output_dir}/{COUNTED_DATASET}"


def run_count(
    spark: SparkSession,
    data_root: str,
    tokenizers: Tokenizers,
    partitions: int = DEFAULT_PARTITIONS,
    merge: bool = False,
) -> str:
    """Union ``val.txt`` and ``test.txt`` and count tokens using at least ``partitions`` tasks."""
    lines = read_dataset_lines(spark, data_root, POOLED_SPLITS, f"{data_root}/counted")
    papers = _parse_papers(spread(lines.drop("split"), partitions))
    return write_counted(count_paper_tokens(papers, tokenizers), data_root, merge)


def select_longest_candidates(
    candidates: DataFrame, recipe: Recipe, key: str = "line_id"
) -> DataFrame:
    """Return ``key``, ids, counts, ``length_rank`` and ``POSITION`` of the longest candidates.

    Ranking uses only the id and count columns. Positions are randomized so that the output is not
    ordered by length. The result is checkpointed for reuse.
    """
    ranked = rank_longest(candidates, recipe.papers, key)
    order = random_order("length_rank", recipe.seed)
    return materialize(with_bounded_rank(ranked, order, recipe.papers, POSITION))


def sort_by_position(
    selected: DataFrame, recipe: Recipe, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Range-partition and sort the papers by ``POSITION``, using at most ``partitions`` tasks."""
    num_partitions = min(partitions, math.ceil(recipe.papers / _SELECTED_PER_TASK))
    partition_id = ((col(POSITION) - 1) * num_partitions / recipe.papers).cast("int")
    return selected.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        POSITION
    )


def get_selection_partition_count(
    spark: SparkSession, root: str, partitions: int = DEFAULT_PARTITIONS
) -> int:
    """Return the partition limit for writing a selection, or 1 if part files can't be merged."""
    return partitions if can_merge_parts(spark, root) else 1


def fetch_samples(
    counted: DataFrame,
    selection: DataFrame,
    recipe: Recipe,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Return the full records for ``selection``, sorted by position and without token counts."""
    selected = join_selected_with_file_pruning(
        counted, selection.select("line_id", POSITION), "line_id", recipe.papers
    )
    return sort_by_position(selected, recipe, partitions).drop(POSITION, *COUNT_FIELDS)


def select_samples(
    counted: DataFrame,
    dictionary: KeywordDictionary = DEFAULT_DICTIONARY,
    recipe: Recipe = DEFAULT_RECIPE,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Return the longest eligible papers in random order, without token counts."""
    selection = select_longest_candidates(
        eligible(counted, dictionary, recipe.budget), recipe
    )
    return fetch_samples(counted, selection, recipe, partitions)


def write_selected(selected: DataFrame, data_root: str) -> str:
    """Write the selected papers to a single file, preserving row order."""
    path = f"{data_root}/{SELECTED_DATASET}.txt"
    write_file(selected, path)
    return path


def fetch_and_write_samples(
    counted: DataFrame, selection: DataFrame, data_root: str, recipe: Recipe
) -> str:
    """Fetch the full records for ``selection`` and write them as the selected dataset."""
    num_partitions = get_selection_partition_count(counted.sparkSession, data_root)
    return write_selected(
        fetch_samples(counted, selection, recipe, num_partitions), data_root
    )


def run_select(
    spark: SparkSession,
    data_root: str,
    partitions: int = DEFAULT_PARTITIONS,
    dictionary: KeywordDictionary = DEFAULT_DICTIONARY,
    recipe: Recipe = DEFAULT_RECIPE,
) -> str:
    """Select papers from the latest count stage output, either the merged file or the part files.

    Only the non-text fields used for selection are parsed for every line. Selected lines are then
    parsed in full.
    """
    source = get_latest_path(
        spark,
        f"{data_root}/{COUNTED_DATASET}.txt",
        f"{data_root}/counted/{COUNTED_DATASET}",
    )
    lines = read_lines(spark, [source])
    pruned_schema = StructType(
        [field for field in COUNTED_LINE_SCHEMA if field.name not in _TEXT_FIELDS]
    )
    counted = require_well_formed(
        parse_lines(lines, pruned_schema, keep_other_fields=False)
    )
    counted = counted.withColumnsRenamed(
        {field: name for name, field in COUNT_FIELDS.items()}
    )
    selection = select_longest_candidates(
        eligible(counted, dictionary, recipe.budget), recipe, LINE_KEY
    )
    selected_lines = fetch_lines(
        lines, selection.select(LINE_KEY, POSITION), recipe.papers
    )
    sorted_lines = sort_by_position(
        selected_lines,
        recipe,
        get_selection_partition_count(spark, data_root, partitions),
    )
    selected = parse_lines(sorted_lines, COUNTED_LINE_SCHEMA)
    return write_selected(
        require_well_formed(selected).drop(*COUNT_FIELDS.values()), data_root
    )


def split_papers(
    papers: DataFrame, recipe: Recipe = DEFAULT_RECIPE, ids: DataFrame | None = None
) -> DataFrame:
    """Add a ``split`` column: train, val or test by article id, or ``rejected`` if the id is null.

    The ids are scanned twice; pass ``ids`` to supply a cheaper source for them than ``papers``.
    """
    ids = papers if ids is None else ids
    split = split_by_id(ids, recipe.train_share, recipe.val_share_of_rest, recipe.seed)
    return papers.withColumn("split", coalesce(split, lit(REJECTED)))


def write_splits(papers: DataFrame, root: str, merge: bool = False) -> None:
    """Write the result of :func:`split_papers`, creating all four datasets even if empty."""
    write_datasets(papers, root, expected=(*SPLITS, REJECTED), merge=merge)


def run_split(
    spark: SparkSession,
    data_root: str,
    recipe: Recipe = DEFAULT_RECIPE,
    merge: bool = False,
) -> str:
    """Split the selected papers into train, validation and test sets of exact sizes."""
    output = f"{data_root}/splits"
    selected = read_papers(spark, [locate_dataset(spark, data_root, SELECTED_DATASET)])
    ids = materialize(selected.select("article_id"))
    write_splits(split_papers(selected, recipe, ids), output, merge)
    return output


def run_clean(
    spark: SparkSession,
    data_root: str,
    partitions: int = DEFAULT_PARTITIONS,
    merge: bool = False,
) -> str:
    """Strip markup from the headings of all three splits, using at least ``partitions`` tasks."""
    output = f"{data_root}/cleaned"
    papers = _parse_papers(
        spread(read_dataset_lines(spark, data_root, SPLITS, output), partitions)
    )
    write_datasets(clean_headings(papers, strip_markup), output, merge=merge)
    return output


def flatten(papers: DataFrame, strip_tags: bool = False) -> DataFrame:
    """Convert the body and abstract to plain strings and drop the label and section columns."""
    texts = {
        name: as_text(papers, name, strip_tags)
        for name in ("article_text", "abstract_text")
    }
    return papers.withColumns(texts).drop("labels", "section_names", "sections")


def get_flat_dir(root: str) -> str:
    """Return the directory of the flattened datasets under ``root``."""
    return f"{root}/processed/basic"


def run_flatten(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    strip_tags: bool = False,
) -> str:
    """Flatten all three splits into directories under ``output_root`` (default: ``data_root``)."""
    output = get_flat_dir(output_root or data_root)
    papers = _parse_papers(read_dataset_lines(spark, data_root, SPLITS, output))
    write_datasets(flatten(papers, strip_tags), output)
    return output


def read_dataset_lines(
    spark: SparkSession, data_root: str, names: Sequence[str], output: str
) -> DataFrame:
    """Read the named datasets with a ``split`` column, validating that none overlaps ``output``."""
    paths = {name: locate_dataset(spark, data_root, name) for name in names}
    validate_no_path_overlap(spark, paths.values(), output)
    return read_lines_by_split(spark, paths)


def _parse_papers(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, PAPER_LINE_SCHEMA).drop("file_name")
