"""Deduplicate runs of consecutive lines across a corpus using winnowing.

A window is the shortest run starting or ending at a given line that meets the minimum run length.
Its fingerprint is its smallest line hash, so texts that share a window also share a fingerprint
(Schleimer et al. 2003). Only fingerprint lines are shuffled, each with its neighbours' hashes.
Each occurrence is joined only to the earliest occurrence of its fingerprint, avoiding an all-pairs
join, and the match is extended in both directions. Matches from neighbouring fingerprints overlap,
so together they cover runs of any length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    inline,
    lit,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from longfolio.functions.binding import bind_once
from longfolio.llm.columns import WHITESPACE, document_key, with_column_computed_once
from longfolio.schema import make_unique_column_name
from longfolio.workspace import materialize


@dataclass(frozen=True)
class MinRunLength:
    """The minimum length for a duplicate run to be deleted: ``lines`` lines or ``words`` words."""

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if min(self.lines, self.words) < 1:
            raise ValueError("a run needs at least one line and one word")


def delete_repeated_runs(
    docs: DataFrame,
    at_least: MinRunLength = MinRunLength(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Delete duplicate runs that meet the minimum length, and add a ``deleted_lines`` count.

    The first occurrence is kept, ordered by id (nulls first), then text hash, then line number.
    Rows with the same id and text count as one document and get the same deletions. Lines are split
    on line feeds and trimmed of whitespace for comparison. Blank lines are ignored when matching and
    are deleted only if they fall inside a deleted match.

    All rows and columns are preserved, except that an existing ``deleted_lines`` is replaced. Empty
    input gives empty output, and long texts are not truncated. A null text stays null, and a text
    with all its lines deleted becomes an empty string.
    """
    key_col, spans_col, kept_col = (
        make_unique_column_name(docs, name) for name in ("key", "spans", "kept")
    )
    spans_by_doc = (
        find_repeated_spans(docs, at_least, id_col, text_col)
        .groupBy(col("document").alias(key_col))
        .agg(collect_set(struct("first", "last")).alias(spans_col))
    )
    lines = split(text_col, "\n")
    has_duplicates = col(spans_col).isNotNull()
    joined = docs.withColumn(key_col, document_key(id_col, text_col)).join(
        spans_by_doc, key_col, "left"
    )
    updates = {
        text_col: when(has_duplicates, array_join(kept_col, "\n")).otherwise(
            col(text_col)
        ),
        "deleted_lines": when(has_duplicates, size(lines) - size(kept_col)).otherwise(
            0
        ),
    }
    kept_lines = bind_once(
        lines, lambda all_lines: _drop_lines_in_spans(all_lines, col(spans_col))
    )
    deduplicated = joined.withColumn(kept_col, when(has_duplicates, kept_lines))
    return deduplicated.withColumns(updates).drop(key_col, spans_col, kept_col)


def find_repeated_spans(
    docs: DataFrame,
    at_least: MinRunLength = MinRunLength(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``document`` and zero-based ``first`` and ``last`` line of each duplicate span."""
    occurrences = materialize(fingerprints(docs, at_least, id_col, text_col))
    matches = _extend_matches(occurrences)
    left, right = col("left"), col("right")

    def is_matched(window: Column) -> Column:
        return (window["left"] <= left) & (window["right"] <= right)

    direct_spans = matches.filter(exists("windows", is_matched)).select(
        _span_columns(left, right)
    )

    # Later texts may share a run that differs from the lines around the earliest occurrence.
    # Match these windows again on their full content hash so that no run is missed.
    unmatched_windows = F.filter("windows", lambda window: ~is_matched(window))
    unmatched_df = matches.select("place", "numbers", inline(unmatched_windows))
    unmatched_df = materialize(
        unmatched_df.select("content", *_span_columns(left, right))
    )
    start = struct("document", "first")
    earliest = _min_per_duplicate_key(unmatched_df, "content", start)
    fallback_spans = unmatched_df.join(earliest, "content").filter(
        start > col("earliest")
    )
    return direct_spans.unionByName(fallback_spans.select(*direct_spans.columns))


def fingerprints(
    docs: DataFrame,
    at_least: MinRunLength,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per line whose hash is the rightmost minimum of at least one window.

    Each row has the line's ``fingerprint``, its position (``place``), the hashes ``before`` and
    ``after`` it (nearest first), the line ``numbers`` of that range and the ``windows`` that
    selected it.
    """
    df = docs.select(
        document_key(id_col, text_col).alias("document"), col(text_col).alias("t")
    )
    df = with_column_computed_once(df, "lines", _hashed_lines(col("t"), at_least)).drop(
        "t"
    )
    lines = col("lines")
    windows = col("windows")
    radius = at_least.lines - 1
    df = with_column_computed_once(df, "windows", _windows(lines, at_least))

    def get_windows_at(start: Column, left: int) -> Column:
        return F.filter(get(windows, start), lambda window: window["left"] == left)

    def get_windows_with_min_at(i: Column) -> Column:
        by_start = array(
            *(get_windows_at(i - left, left) for left in range(radius + 1))
        )
        return flatten(array_compact(by_start))

    def get_context(i: Column, field: str, offsets: range) -> Column:
        return array(*(get(lines, i + offset)[field] for offset in offsets)).cast(
            "array<bigint>"
        )

    def build_occurrence(i: Column) -> Column:
        return struct(
            lines[i]["hash"].alias("fingerprint"),
            struct("document", lines[i]["number"].alias("line")).alias("place"),
            get_context(i, "hash", range(-1, -radius - 1, -1)).alias("before"),
            get_context(i, "hash", range(1, radius + 1)).alias("after"),
            get_context(i, "number", range(-radius, radius + 1))
            .cast("array<int>")
            .alias("numbers"),
            get_windows_with_min_at(i).alias("windows"),
        )

    min_indices = transform(
        windows, lambda group, start: transform(group["left"], lambda n: start + n)
    )
    return df.select(
        inline(transform(array_distinct(flatten(min_indices)), build_occurrence))
    )


def _hashed_lines(text: Column, at_least: MinRunLength) -> Column:
    """Return each non-blank line's hash, line number and word count (capped at the threshold)."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        word_count = size(split(line, r"\s+", at_least.words)).alias("words")
        line_hash = xxhash64(line).alias("hash")
        return when(
            line != "", struct(line_hash, line_number.alias("number"), word_count)
        )

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    return array_compact(transform(trimmed, build_line_struct))


def _windows(lines: Column, at_least: MinRunLength) -> Column:
    """Return the windows that start at each line.

    ``left`` and ``right`` count the lines on either side of a window's minimum, and ``content`` is a
    hash of the whole window. Any run that meets the minimum length is fully covered by its windows.
    """

    def build_window_struct(hashes: Column) -> Column:
        right = (array_position(reverse(hashes), array_min(hashes)) - 1).cast("int")
        left = size(hashes) - 1 - right
        content_hash = xxhash64(hashes)
        return struct(
            left.alias("left"), right.alias("right"), content_hash.alias("content")
        )

    def meets_min_length(counts: list[Column]) -> Column:
        return sum(counts, lit(0)) >= (
            0 if len(counts) == at_least.lines else at_least.words
        )

    def build_windows_at(_: Column, start: Column) -> Column:
        counts, runs = [], []
        for length in range(1, at_least.lines + 1):
            counts.append(get(lines, start + length - 1)["words"])
            is_window = meets_min_length(counts) & ~(
                meets_min_length(counts[:-1]) & meets_min_length(counts[1:])
            )
            runs.append(when(is_window, F.slice(lines, start + 1, length)["hash"]))
        return transform(array_compact(array(*runs)), build_window_struct)

    return transform(lines, build_windows_at)


def _extend_matches(occurrences: DataFrame) -> DataFrame:
    """Compare each later occurrence to the earliest, adding ``left`` and ``right`` match lengths."""
    earliest = _min_per_duplicate_key(
        occurrences, "fingerprint", struct("place", "before", "after")
    )
    duplicates = occurrences.join(earliest, "fingerprint").filter(
        col("place") > col("earliest.place")
    )
    return duplicates.withColumns(
        {
            "left": _common_prefix_length("before", "earliest.before"),
            "right": _common_prefix_length("after", "earliest.after"),
        }
    )


def _min_per_duplicate_key(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Return the minimum ``value`` for each ``key`` that occurs more than once.

    The result is checkpointed so that adaptive query execution can split skewed keys across tasks.
    Joining directly to the aggregate would tie the join to the aggregation's partitioning.
    """
    groups = df.groupBy(key).agg(
        F.min(value).alias("earliest"), count("*").alias("copies")
    )
    return materialize(groups.filter(col("copies") > 1).drop("copies"))


def _common_prefix_length(first_col: str, second_col: str) -> Column:
    is_equal = zip_with(
        first_col, second_col, lambda a, b: coalesce(a == b, lit(False))
    )
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _span_columns(left: Column, right: Column) -> list[Column]:
    middle = shiftright(size("numbers"), 1)
    return [
        col("place.document").alias("document"),
        get("numbers", middle - left).alias("first"),
        get("numbers", middle + right).alias("last"),
    ]


def _drop_lines_in_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by any span, in linear time."""
    drop_indices = flatten(
        transform(spans, lambda span: sequence(span["first"], span["last"]))
    )
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
    return transform(keep_indices, lambda i: lines[i])
