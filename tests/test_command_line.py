"""End-to-end tests for the file-based CLI jobs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from longfolio.cli import main
from longfolio.operators import joins
from longfolio.plans import stages
from longfolio.plans.recipe import Recipe
from longfolio.plans.resumable import STAGES, ResumableCuration
from longfolio.queries import files, selection
from longfolio.schema import PAPER_SCHEMA, SPLITS
from longfolio.sources.tables import read_table
from tests import brute_force
from tests.corpora import BAD_LINES
from tests.helpers import (
    as_written,
    assert_exact_split,
    assert_same_rows,
    read_output,
    write_lines,
)

INTERNAL_COLUMNS = ("line_id", "led_tokens", "px_tokens", "length_rank")
QUARANTINED = [
    {"file_name": name, "raw_line": BAD_LINES[0]} for name in ("val.txt", "test.txt")
]


@pytest.fixture
def root(awkward, tmp_path):
    """Yield a directory of three split files with extra fields, blank/malformed lines and no line IDs."""
    input_dir = tmp_path / "data"
    input_dir.mkdir()
    for split, papers in brute_force.group_rows(
        awkward.rows("papers"), "orig_split"
    ).items():
        lines = [as_written(paper, INTERNAL_COLUMNS) for paper in papers]
        write_lines(
            input_dir / f"{split}.txt", [lines[0], "", BAD_LINES[0], *lines[1:]]
        )
    original_contents = {file: file.read_bytes() for file in input_dir.iterdir()}
    yield input_dir
    assert {file: file.read_bytes() for file in original_contents} == original_contents


@pytest.fixture
def command(spark, sample, capsys):
    """Provide a function that runs a CLI command on a data root and returns the last printed path."""

    def run(name, data_root, *options):
        if name in ("count", "report", "curate", "run", "load"):
            options += ("--led-tokenizer", f"{sample.folder}/bpe_merges.parquet")
            options += ("--px-tokenizer", f"{sample.folder}/unigram_pieces.parquet")
        main([name, "--data_root", str(data_root), *map(str, options)])
        return Path(capsys.readouterr().out.splitlines()[-1])

    return run


def read_split_outputs(output_dir, suffix=""):
    return [
        row | {"split": s}
        for s in SPLITS
        for row in read_output(output_dir / f"{s}{suffix}")
    ]


def test_count_select_and_split_match_curate_output(awkward, root, command):
    assert (
        command("count", root, "--partitions", 5, "--merge")
        == root / "countedTokens.txt"
    )
    expected_counted = [
        as_written(p, INTERNAL_COLUMNS)
        | {"LEDtextT": p["led_tokens"], "PXtextT": p["px_tokens"]}
        for p in awkward.pooled
    ]
    assert_same_rows(read_output(root / "countedTokens.txt"), expected_counted)
    assert_same_rows(read_output(root / "counted/quarantine.txt"), QUARANTINED)

    selected = read_output(command("select", root))
    expected_selected = brute_force.selection(awkward.pooled, awkward.keywords)
    assert_same_rows(
        selected, [as_written(paper, INTERNAL_COLUMNS) for paper in expected_selected]
    )

    command("select", root, "--papers", 40, "--budget", 60)
    split_rows = read_split_outputs(command("split", root, "--merge"), ".txt")
    assert_exact_split(split_rows)
    assert len(split_rows) + len(read_output(root / "splits/rejected.txt")) == 40

    curated_dir = command("curate", root, "--papers", 40, "--budget", 60)
    assert_same_rows(read_split_outputs(curated_dir, ".txt"), split_rows)
    assert_same_rows(read_output(curated_dir / "quarantine.txt"), QUARANTINED)


def test_selection_ignores_line_order_and_keeps_duplicates_as_candidates(
    tmp_path, command
):
    paper = {
        "line_id": 1,
        "article_id": "a",
        "section_names": ["aim"],
        "LEDtextT": 5,
        "PXtextT": 5,
    }
    lines = [paper | {"labels": str(n % 4)} for n in range(12)]
    results = []
    for ordered_lines in (lines, lines[::-1]):
        write_lines(tmp_path / "countedTokens.txt", ordered_lines)
        results.append(read_output(command("select", tmp_path, "--papers", 7)))
    assert len(results[0]) == 7 and results[0] == results[1]


@pytest.mark.parametrize(("papers", "written"), [(4, 4), (100, 6)])
@pytest.mark.parametrize("large_scan", [0, joins.MIN_BYTES_TO_SKIP])
def test_writes_one_line_per_selected_duplicate(
    tmp_path, command, monkeypatch, papers, written, large_scan
):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SKIP", large_scan)
    paper = {"article_id": "a", "article_text": ["x"], "section_names": ["aim"]}
    for name in ("val.txt", "test.txt"):
        write_lines(tmp_path / name, [paper] * 3)
    curated_dir = command("curate", tmp_path, "--papers", papers)
    assert read_output(curated_dir / "train.txt") == [paper] * written


def test_missing_input_error_includes_path(tmp_path, command):
    with pytest.raises(SystemExit, match="found no input at .*selectedSamples.txt"):
        command("split", tmp_path)


def test_selection_rejects_malformed_token_count_file(tmp_path, command):
    write_lines(tmp_path / "countedTokens.txt", [{"article_id": "a"}, BAD_LINES[0]])
    with pytest.raises(PySparkException, match="bad JSON line"):
        command("select", tmp_path)


def test_clean_flatten_compact_and_report(awkward, root, command, caplog):
    papers = awkward.rows("papers")
    cleaned_dir = command("clean", root, "--partitions", 4, "--merge")
    rows = read_split_outputs(cleaned_dir, ".txt")
    assert_same_rows(
        [as_written(row, ["section_names", "split"]) for row in rows],
        [as_written(paper, ["section_names", "line_id"]) for paper in papers],
    )
    headings = {heading for row in rows for heading in row.get("section_names", [])}
    assert {
        "methods",
        "results",
        "[sec:intro]overview",
    } <= headings and "*" not in headings

    flat_dir = command("flatten", cleaned_dir, "--output-root", root)
    assert flat_dir == root / "processed/basic"
    expected = [
        as_written(p, ["line_id", "labels", "sections", "section_names"])
        | {
            name: brute_force.joined(p[name])
            for name in ("article_text", "abstract_text")
        }
        | {"split": p["orig_split"]}
        for p in papers
    ]
    assert_same_rows(read_split_outputs(flat_dir), expected)
    for _ in range(2):
        assert_same_rows(
            read_split_outputs(command("compact", flat_dir).parent, ".txt"), expected
        )

    summaries = [
        paper["abstract_text"] for paper in papers if paper["orig_split"] == "val"
    ]
    for input_dir, file_name, format_summary in (
        (cleaned_dir, "val.txt", brute_force.untagged),
        (flat_dir, "val", brute_force.joined),
    ):
        options = "--file", file_name, "--type", "x", "--sum_col", "abstract_text"
        report_path = command("report", input_dir, *options)
        assert report_path == input_dir / f"analysis/analysis_x_{file_name}"
        max_tokens = max(awkward.led(format_summary(summary)) for summary in summaries)
        assert (
            report_path.read_text().splitlines()[5]
            == f"LED: Max Summary Tokens:{max_tokens}"
        )
    options = (
        "--file",
        "val",
        "--type",
        "x",
        "--sum-col",
        "gist",
        "--led-special-tokens",
        5,
    )
    assert (
        "LED: Max Summary Tokens:5\n"
        in command("report", flat_dir, *options).read_text()
    )
    assert "No line of val has the field gist" in caplog.text


def test_reruns_refresh_merged_files_to_prevent_train_test_leakage(root, command):
    command("count", root, "--partitions", 2, "--merge")
    counted_path = command("count", root, "--partitions", 2, "--led-special-tokens", 9)
    assert_same_rows(read_output(root / "countedTokens.txt"), read_output(counted_path))
    command("select", root)
    first_run_rows = read_split_outputs(
        command("split", root, "--merge", "--seed", 1), ".txt"
    )
    splits_dir = command("split", root, "--seed", 42)
    assert_same_rows(
        read_split_outputs(splits_dir, ".txt"), read_split_outputs(splits_dir)
    )
    assert read_split_outputs(splits_dir, ".txt") != first_run_rows


def test_non_integer_line_id_is_preserved_by_every_stage(tmp_path, command):
    paper = {"article_id": "a", "section_names": ["aim"], "line_id": "L7"}
    for split in SPLITS:
        write_lines(tmp_path / f"{split}.txt", [paper])
    command("run", tmp_path)
    assert read_output(tmp_path / "splits/train") == [paper] * 2
    assert [p["line_id"] for p in read_output(tmp_path / "processed/basic/train")] == [
        "L7"
    ] * 2
    assert read_output(command("curate", tmp_path) / "train.txt") == [paper] * 2
    assert read_output(command("clean", tmp_path, "--partitions", 1) / "val") == [paper]


def test_sharding_preserves_split_records_and_overwrites_existing_shards(
    awkward, root, command
):
    command("shard", root, "--shards", 5)
    sharded_dir = command("shard", root, "--shards", 2)
    for split, papers in brute_force.group_rows(
        awkward.rows("papers"), "orig_split"
    ).items():
        first, second = map(
            read_output, sharded_dir.glob(f"status=ok/split={split}/shard=*")
        )
        assert_same_rows(
            first + second, [as_written(paper, INTERNAL_COLUMNS) for paper in papers]
        )
        assert not {p.get("article_id") for p in first} & {
            p.get("article_id") for p in second
        }
    assert read_output(sharded_dir / "status=bad/split=val/shard=0") == QUARANTINED[:1]


def test_append_infers_part_file_split_from_parent_directory(tmp_path, command):
    for split in ("train", "val"):
        (tmp_path / "in" / split).mkdir(parents=True)
        write_lines(tmp_path / "in" / split / "part-00000.txt", [{"article_id": split}])
    flat_dir = command("append", tmp_path / "in", "--output", tmp_path / "output")
    actual = {
        f.name: [p["article_id"] for p in read_output(f)]
        for f in flat_dir.glob("status=ok/*")
    }
    assert actual == {"split=train": ["train"], "split=val": ["val"]}


def test_append_ingests_each_new_file_exactly_once(tmp_path, command):
    input_dir, papers = tmp_path / "incoming", []
    for day in ("monday", "tuesday"):
        (input_dir / day).mkdir(parents=True)
        paper = {"article_id": day, "article_text": ["a", "b"], "edition": 2}
        write_lines(input_dir / day / "val.txt", [paper, BAD_LINES[0]])
        papers.append(paper | {"article_text": "a b", "abstract_text": ""})
        flat_dir = command("append", input_dir, "--output", tmp_path / "output")
        assert_same_rows(read_output(flat_dir / "status=ok/split=val"), papers)
        assert read_output(flat_dir / "status=bad/split=val") == QUARANTINED[:1] * len(
            papers
        )
    with pytest.raises(SystemExit, match="would change the input"):
        command("append", input_dir, "--output", input_dir / "output")


def test_runs_builtin_queries_by_name(spark, awkward, command, tmp_path):
    for name, expected_count in (("token_stats", 2), ("flat_corpus_report", 18)):
        output_path = command(
            "query", awkward.folder, "--name", name, "--output", tmp_path
        )
        assert spark.read.parquet(str(output_path)).count() == expected_count
    assert (tmp_path / "analysis/analysis_flat_flat_papers.txt").exists()


def test_load_creates_tables_for_builtin_queries(spark, awkward, root, command):
    tables_dir = str(command("load", root))
    papers_df = read_table(spark, tables_dir, "papers")
    assert_same_rows(
        papers_df.select(*PAPER_SCHEMA.names, "orig_split"), awkward.rows("papers")
    )
    assert papers_df.select("line_id").distinct().count() == papers_df.count()
    counted_df = read_table(spark, tables_dir, "counted_papers")
    assert_same_rows(counted_df.drop("line_id", "counted_at"), awkward.pooled)
    assert files.jsonl_ingest(spark, tables_dir).filter(
        "status = 'bad'"
    ).count() == len(SPLITS)
    expected = selection.selection_funnel(spark, awkward.folder).collect()
    assert_same_rows(selection.selection_funnel(spark, tables_dir), expected)


def test_interrupted_curation_resumes_and_reruns_only_invalidated_stages(
    spark, root, tokenizers, command, tmp_path, monkeypatch
):
    baseline_dir = command(
        "run", root, "--output-root", tmp_path / "unbroken", "--papers", 30
    )
    assert_same_rows(read_output(baseline_dir / "counted/quarantine"), QUARANTINED)
    curated_dir = command("curate", root, "--papers", 30)
    assert_same_rows(
        read_split_outputs(baseline_dir / "splits"),
        read_split_outputs(curated_dir, ".txt"),
    )

    output_dir = tmp_path / "resumed"

    def build_curation(**overrides):
        recipe = Recipe(**{"papers": 30} | overrides)
        return ResumableCuration.from_files(
            spark, str(root), str(output_dir), tokenizers, recipe=recipe
        )

    def interrupt_after_partial_write(*_):
        (output_dir / "splits/train").mkdir(parents=True)
        write_lines(
            output_dir / "splits/train/part-0", [{"article_id": "half written"}]
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages, "run_split", interrupt_after_partial_write)
        build_curation().run()
    with pytest.raises(RuntimeError, match="unfinished stage split"):
        build_curation().run_stage("flatten")

    assert build_curation().run() == ["split", "flatten", "report"]
    assert_same_rows(
        read_split_outputs(output_dir / "processed/basic"),
        read_split_outputs(baseline_dir / "processed/basic"),
    )
    assert build_curation().run() == []
    assert build_curation(train_share=0.5).finished_stages() == ["count", "select"]
    assert build_curation(papers=31).finished_stages() == ["count"]
    build_curation().run_stage("flatten")
    assert build_curation().finished_stages() == list(STAGES[:-1])
