"""Tests that every query with a SQL equivalent matches DuckDB's result for that SQL."""

import pytest

from longfolio.queries import (
    files,
    headings,
    ids,
    lengths,
    preparation,
    selection,
    streams,
    tokens,
)
from tests.helpers import assert_same_rows

SQL_BY_QUERY = {
    preparation.split_sizes: preparation.SPLIT_SIZES_SQL,
    preparation.cleaned_splits: preparation.CLEANED_SPLITS_SQL,
    preparation.basic_dataset: preparation.BASIC_DATASET_SQL,
    files.jsonl_ingest: files.JSONL_INGEST_SQL,
    files.jsonl_schema_profile: files.JSONL_SCHEMA_PROFILE_SQL,
    files.pool_splits: files.POOL_SPLITS_SQL,
    files.jsonl_roundtrip: files.JSONL_ROUNDTRIP_SQL,
    files.split_roundtrip: files.SPLIT_ROUNDTRIP_SQL,
    files.compact_export: files.COMPACT_EXPORT_SQL,
    files.validate_papers: files.VALIDATE_PAPERS_SQL,
    tokens.strip_sentence_tags: tokens.STRIP_SENTENCE_TAGS_SQL,
    tokens.bpe_token_counts: tokens.BPE_TOKEN_COUNTS_SQL,
    headings.heading_punctuation: headings.HEADING_PUNCTUATION_SQL,
    headings.heading_markup: headings.HEADING_MARKUP_SQL,
    headings.heading_words: headings.HEADING_WORDS_SQL,
    headings.normalize_headings: headings.NORMALIZE_HEADINGS_SQL,
    headings.section_classes: headings.SECTION_CLASSES_SQL,
    headings.section_filter: headings.SECTION_FILTER_SQL,
    headings.section_class_coverage: headings.SECTION_CLASS_COVERAGE_SQL,
    headings.unmatched_headings: headings.UNMATCHED_HEADINGS_SQL,
    headings.keyword_hits: headings.KEYWORD_HITS_SQL,
    headings.heading_cleanup_effect: headings.HEADING_CLEANUP_EFFECT_SQL,
    selection.token_budget_filter: selection.TOKEN_BUDGET_FILTER_SQL,
    selection.longest_k: selection.LONGEST_K_SQL,
    selection.longest_fraction: selection.LONGEST_FRACTION_SQL,
    selection.exclude_ids: selection.EXCLUDE_IDS_SQL,
    selection.selection_verdicts: selection.SELECTION_VERDICTS_SQL,
    selection.budget_sweep: selection.BUDGET_SWEEP_SQL,
    ids.id_counts: ids.ID_COUNTS_SQL,
    ids.repeated_ids: ids.REPEATED_IDS_SQL,
    ids.split_overlap: ids.SPLIT_OVERLAP_SQL,
    lengths.token_stats: lengths.TOKEN_STATS_SQL,
    lengths.token_length_histogram: lengths.TOKEN_LENGTH_HISTOGRAM_SQL,
    lengths.section_token_stats: lengths.SECTION_TOKEN_STATS_SQL,
    streams.stream_basic_dataset: streams.FLAT_LINES_SQL,
    streams.stream_longest_eligible: streams.LONGEST_ELIGIBLE_SQL,
    streams.stream_daily_token_stats: streams.DAILY_TOKEN_STATS_SQL,
    streams.stream_id_counts: ids.SPLIT_ID_COUNTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus, query):
    result_df = query(spark, corpus.folder)
    expected = corpus.sql(SQL_BY_QUERY[query])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
