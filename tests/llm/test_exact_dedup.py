"""Test that exact deduplication matches an in-memory grouping, whichever keys are broadcast."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, floor, when

from longfolio.llm.exact_dedup import drop_copies, mark_copies
from longfolio.llm.skew import SLICES, aggregate_hot_keys
from tests.helpers import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    ascii_lower,
    with_colliding_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *["Hot text", "HOT TEXT", "hot text"] * 300,
    *(f"text {number % 700}" for number in range(1500)),
    *("École", "école", "ÉCOLE", "hot  text", "long " * 200_000, "LONG " * 200_000),
]


def group_duplicates(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[ascii_lower(text)].append(doc_id)
    return ids_by_text


@pytest.mark.parametrize("counters", [4, 256])
def test_duplicate_flags_match_grouping_by_text(spark, counters):
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_duplicates(TEXTS).items()
        for doc_id in ids
    ]
    marked_df = mark_copies(
        with_colliding_columns(documents(spark, TEXTS)), counters=counters
    )
    assert_same_rows(marked_df, expected)


def test_dedup_keeps_full_row_with_max_id(spark):
    deduped_rows = drop_copies(
        with_colliding_columns(documents(spark, TEXTS)), counters=4
    ).collect()
    expected_ids = [ids[-1] for ids in group_duplicates(TEXTS).values()]
    assert sorted(row.doc_id for row in deduped_rows) == sorted(expected_ids)
    assert all(row.text == TEXTS[row.doc_id] for row in deduped_rows)
    assert_colliding_columns_preserved(deduped_rows)


def test_hot_key_aggregation_has_exact_counts_and_bounded_size(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 50 == 1, -2)
    skewed_df = spark.range(60_000).select(
        key.otherwise(floor(col("id") / 3)).alias("key")
    )
    counts = dict(
        aggregate_hot_keys(skewed_df, "key", {"n": count("*")}, counters=8).collect()
    )
    assert (counts[-1], counts[-2]) == (20_000, 800) and len(counts) <= 8 * SLICES


def test_prefers_non_null_ids_and_flags_identical_rows_consistently(spark):
    docs_df = documents(
        spark, [(None, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b")]
    )
    expected = [
        (None, 1, 3, False),
        *[(1, 1, 3, True)] * 2,
        *[(None, None, 2, True)] * 2,
    ]
    assert_same_rows(mark_copies(docs_df).drop("text_sha256"), expected)
    assert_same_rows(
        drop_copies(docs_df).select("doc_id", "text"), [(1, "a"), (None, "b")]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_copies(documents(spark, [])).isEmpty()
    assert drop_copies(documents(spark, [])).isEmpty()
