"""Prepare the next corpus release after adding papers or changing tokenizer vocabularies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from longfolio.operators.joins import join_lookup, join_selected
from longfolio.operators.sampling import split_by_sizes, split_sizes
from longfolio.plans.recipe import DEFAULT_RECIPE, Recipe
from longfolio.schema import COUNT_COLUMNS, REJECTED
from longfolio.workspace import materialize


class ExtendedSplit:
    """A split of ``papers`` that preserves the holdout ids of earlier releases.

    An id in ``holdout_ids`` is pinned to test if any of its ``held_by`` values ends in ``/test``,
    or otherwise to val if one ends in ``/val``. Pinned ids count towards the recipe's exact split
    sizes and may exceed them. Unpinned ids fill test, then val; the rest go to train. With no
    pinned ids, this is equivalent to the standard split.
    """

    def __init__(
        self, papers: DataFrame, holdout_ids: DataFrame, recipe: Recipe = DEFAULT_RECIPE
    ):
        held_by = col("held_by")
        pin = when(held_by.endswith("/test"), "test").when(
            held_by.endswith("/val"), "val"
        )
        # "test" sorts before "val", so min() gives test precedence.
        pinned_ids = (
            holdout_ids.filter(pin.isNotNull())
            .groupBy("article_id")
            .agg(F.min(pin).alias("_pin"))
        )
        ids = papers.select("article_id").dropna().distinct()
        self._papers = papers
        self._ids = materialize(ids.join(pinned_ids, "article_id", "left"))
        counts_by_pin = dict(self._ids.groupBy("_pin").count().collect())
        fractions = recipe.train_share, recipe.val_share_of_rest
        _, val_size, test_size = split_sizes(sum(counts_by_pin.values()), *fractions)

        def get_train_val_sizes(num_unpinned: int) -> tuple[int, int]:
            num_unpinned -= min(
                num_unpinned, max(0, test_size - counts_by_pin.get("test", 0))
            )
            num_val = min(num_unpinned, max(0, val_size - counts_by_pin.get("val", 0)))
            return num_unpinned - num_val, num_val

        random_split = split_by_sizes(
            self._ids.filter(col("_pin").isNull()), get_train_val_sizes, recipe.seed
        )
        self._split = coalesce("_pin", random_split, lit(REJECTED))

    def papers(self) -> DataFrame:
        """Add ``split`` and ``pinned`` to the papers; rows without an id are ``rejected``."""
        pinned_ids = self._ids.filter(col("_pin").isNotNull())
        joined = join_lookup(self._papers, pinned_ids, "article_id", "left")
        split_columns = {"split": self._split, "pinned": col("_pin").isNotNull()}
        return (
            joined.select(*self._papers.columns, "_pin")
            .withColumns(split_columns)
            .drop("_pin")
        )

    def held_ids(self, release: str) -> DataFrame:
        """Return this release's val and test ids with ``held_by``, for the next release to pin."""
        held_by = concat(lit(f"{release}/"), self._split).alias("held_by")
        return self._ids.filter(self._split != "train").select("article_id", held_by)


def compare_selections(
    old_df: DataFrame,
    new_df: DataFrame,
    old_selection: DataFrame,
    new_selection: DataFrame,
    recipe: Recipe,
) -> DataFrame:
    """Compare token counts and selections for two tokenizations of a corpus, joined on ``line_id``.

    Returns the new counts, their deltas and ``movement`` (kept, entered, left or outside). Only the
    id and count columns are read.
    """
    old_counts = (
        col(column).alias(f"old_{column}") for column in COUNT_COLUMNS.values()
    )
    df = new_df.select("line_id", "article_id", *COUNT_COLUMNS.values())
    output_columns = df.columns
    df = df.join(old_df.select("line_id", *old_counts), "line_id")
    for flag, selection in (("was_in", old_selection), ("is_in", new_selection)):
        flagged = selection.select("line_id", lit(True).alias(flag))
        df = join_selected(df, flagged, "line_id", recipe.papers, "left")
    was_in, is_in = col("was_in"), col("is_in")
    movement = when(was_in & is_in, "kept").when(is_in, "entered").when(was_in, "left")
    deltas = (
        (col(column) - col(f"old_{column}")).alias(f"{tokenizer}_change")
        for tokenizer, column in COUNT_COLUMNS.items()
    )
    return df.select(
        *output_columns, *deltas, movement.otherwise("outside").alias("movement")
    )
