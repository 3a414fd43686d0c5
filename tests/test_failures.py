"""Results and output files are unaffected by task failures and shuffle loss (e.g. executor loss)."""

from functools import partial

import pytest
from pyspark import TaskContext

from longfolio.operators.sampling import shuffle, with_random_position
from longfolio.operators.selection import rank_longest
from longfolio.plans import stages
from longfolio.plans.compaction import compact_splits
from longfolio.plans.curation import curate
from longfolio.plans.recipe import Recipe
from longfolio.queries.inputs import read_papers_with_split
from longfolio.sources.sinks import write_file, write_datasets, write_shards
from longfolio.sources.tables import table_path
from tests.helpers import assert_same_rows


def export_and_compact(papers, root, _):
    write_datasets(papers, f"{root}/parts")
    compact_splits(papers.sparkSession, f"{root}/parts", root, ids=papers)


JOBS = {
    "count": lambda papers, root, tokenizers: stages.write_counted(
        stages.count_paper_tokens(papers, tokenizers), root
    ),
    "curate": lambda papers, root, tokenizers: curate(
        papers, root, tokenizers, recipe=Recipe(papers=40)
    ),
    "split": lambda papers, root, _: stages.write_splits(
        stages.split_papers(papers), root
    ),
    "shuffle": lambda papers, root, _: write_file(
        shuffle(papers), f"{root}/shuffled.txt"
    ),
    "export": export_and_compact,
    "shard": lambda papers, root, _: write_shards(papers, root, shards=5),
}


def fail_first_attempt(df):
    """Make the first attempt of every task fail after yielding all its rows."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def snapshot_output(root):
    """Return each output's lines: in order for single files, sorted for part-file directories."""
    snapshot = {
        file.name: file.read_bytes().split(b"\n") for file in root.glob("*.txt")
    }
    for folder in {part.parent for part in root.rglob("part-*")}:
        text = b"".join(part.read_bytes() for part in folder.glob("part-*"))
        snapshot[folder.name] = sorted(text.split(b"\n"))
    return snapshot


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_change_output(spark, awkward, tokenizers, tmp_path, job):
    papers = read_papers_with_split(spark, awkward.folder)
    JOBS[job](papers, f"{tmp_path}/undisturbed", tokenizers)
    JOBS[job](fail_first_attempt(papers), f"{tmp_path}/retried", tokenizers)
    assert (
        snapshot_output(tmp_path / "retried")
        == snapshot_output(tmp_path / "undisturbed")
        != {}
    )


@pytest.mark.parametrize("rank", [with_random_position, partial(rank_longest, k=50)])
def test_ranks_are_stable_after_shuffle_file_loss(losing_shuffles, awkward, rank):
    before, after = losing_shuffles(rank, table_path(awkward.folder, "counted_papers"))
    assert before
    assert_same_rows(after, before)


def test_shared_session_still_collects_large_results(spark):
    hashes = spark.range(400_000, numPartitions=1).selectExpr("xxhash64(id)")
    assert len(hashes.toArrow()) == 400_000
