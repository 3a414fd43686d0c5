"""Checks on the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import lit

from longfolio.operators import joins
from longfolio.operators.counting import with_body_counts
from longfolio.operators.dictionary import DEFAULT_DICTIONARY
from longfolio.operators.sampling import shuffle, with_sample_flag
from longfolio.operators.selection import (
    eligible,
    limits_for_budget,
    rank_longest,
    filter_within_budget,
)
from longfolio.plans.report import compute_report_metrics
from longfolio.plans.stages import (
    count_paper_tokens,
    flatten,
    select_samples,
    split_papers,
)
from longfolio.queries import estimates, headings, ids, preparation, selection
from longfolio.schema import LINE_KEY
from longfolio.sources.codec import parse_lines
from longfolio.sources.lines import fetch_lines, read_lines_by_split
from longfolio.sources.tables import read_table
from longfolio.workspace import materialize
from tests.helpers import assert_same_rows, get_physical_plan, write_lines


@pytest.fixture
def papers(spark, sample):
    return read_table(spark, sample.folder, "papers")


def scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_count_split_sample_and_flatten_do_not_shuffle_papers(papers, tokenizers):
    for df in (
        count_paper_tokens(papers, tokenizers),
        split_papers(papers),
        with_sample_flag(papers, 0.8),
        flatten(papers),
    ):
        assert "Exchange" not in get_physical_plan(df)


def test_token_counting_uses_single_python_udf_pass(papers, tokenizers):
    filtered = filter_within_budget(
        with_body_counts(papers, tokenizers), limits_for_budget(100)
    )
    for df in (filtered, compute_report_metrics(papers, tokenizers)):
        nodes = re.findall(r"\w+EvalPython|FileScan", get_physical_plan(df))
        assert nodes == ["ArrowEvalPython", "FileScan"]


def test_heading_matching_avoids_python_udfs_shuffles_and_article_text(spark, sample):
    for query in (headings.section_filter, headings.section_classes):
        df = query(spark, sample.folder)
        assert not re.search("Python|Exchange|article_text", get_physical_plan(df))


def test_budget_filter_is_pushed_down_to_scan(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = selection.token_budget_filter(session, sample.folder)
    assert "LessThanOrEqual(px_tokens,16384)" in get_physical_plan(df)
    assert scanned_columns(df) == [set(selection.LENGTH_COLUMNS)]


def test_selection_ranking_scans_only_ids_counts_and_headings(spark, sample):
    counted = read_table(spark, sample.folder, "counted_papers")
    ranked = rank_longest(eligible(counted, DEFAULT_DICTIONARY))
    assert scanned_columns(ranked) == [{*selection.LENGTH_COLUMNS, "section_names"}]
    nodes = re.findall(
        r"[-)] (TakeOrdered|Exchange|Filter|Sort)", get_physical_plan(ranked)
    )
    assert nodes == ["TakeOrdered", "Exchange", "Filter", "Sort", "Filter"]

    selection_plan = get_physical_plan(select_samples(counted))
    assert re.search(
        r"(?s)Exchange.*BroadcastHashJoin.*FileScan.*BroadcastExchange", selection_plan
    )
    assert "rangepartitioning" not in get_physical_plan(ranked) + selection_plan


def test_shuffle_uses_one_exchange_and_no_range_partitioning(papers):
    plan = get_physical_plan(shuffle(papers))
    assert plan.count("Exchange") == 1 and "rangepartitioning" not in plan


def test_ids_are_aggregated_before_every_shuffle(spark, sample):
    for query in (ids.id_counts, ids.repeated_ids, ids.split_overlap):
        exchange_children = re.findall(
            r"Exchange .*\n(.*)", get_physical_plan(query(spark, sample.folder))
        )
        assert exchange_children and all(
            "Aggregate" in node for node in exchange_children
        )


def test_id_counts_reuse_exchange_and_scan_once(spark, sample):
    counts = ids.id_counts(spark, sample.folder)
    counts.collect()
    final_plan = get_physical_plan(counts).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_filtering_parsed_lines_does_not_reparse_json(spark, sample):
    parsed = parse_lines(
        read_table(spark, sample.folder, "paper_lines"), keep_other_fields=False
    )
    assert (
        get_physical_plan(parsed.filter("article_id IS NOT NULL")).count("from_json")
        == 1
    )


def test_join_prunes_files_without_selected_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SKIP", 0)
    texts = spark.range(100, numPartitions=10).selectExpr(
        "id AS line_id", "string(id) AS text"
    )
    texts.write.parquet(f"{tmp_path}/a table")
    df = spark.read.parquet(f"{tmp_path}/a table").withColumn("split", lit("val"))
    selected = spark.createDataFrame([(3, 1), (77, 2)], "line_id bigint, place int")
    fetched = joins.join_selected_with_file_pruning(
        df.filter("line_id > 0"), selected, "line_id"
    )
    assert (
        joins.join_selected_with_file_pruning(df.union(df), selected, "line_id").count()
        == 4
    )

    # Corrupt the files that should be pruned, so the job fails if it opens them.
    for file in (tmp_path / "a table").glob("part-0000[!07]*"):
        file.write_bytes(b"damaged")
    assert_same_rows(fetched, [(3, "3", "val", 1), (77, "77", "val", 2)])


def test_fetch_lines_prunes_files_without_selected_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SKIP", 0)
    for name in "abc":
        write_lines(tmp_path / name, [f"{name}1", f"{name}2", f"{name}2", f"{name}2"])
    lines = read_lines_by_split(spark, {name: f"{tmp_path}/{name}" for name in "abc"})
    selected = materialize(lines.filter("raw_line = 'b2'").select(LINE_KEY).limit(2))
    fetched = fetch_lines(lines, selected, at_most=2)
    for name in "ac":
        (tmp_path / name).unlink()
    assert_same_rows(fetched.select("raw_line"), [("b2",), ("b2",)])


@pytest.mark.parametrize(
    "query",
    [
        preparation.selected_samples,
        preparation.curate_corpus,
        preparation.curate_short_context,
        estimates.sampled_token_means,
    ],
)
def test_file_pruning_does_not_change_results(spark, awkward, monkeypatch, query):
    expected = query(spark, awkward.folder).collect()
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SKIP", 0)
    assert_same_rows(query(spark, awkward.folder), expected)
