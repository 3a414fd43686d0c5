"""Test the physical plans and retry safety that operators need to run on a cluster."""

import re

import pytest
from pyspark.sql.functions import size

from longfolio.llm.exact_dedup import drop_copies, mark_copies
from longfolio.llm.jaccard import drop_near_duplicates, similar_groups
from longfolio.llm.licenses import with_licenses
from longfolio.llm.line_dedup import delete_repeated_runs
from longfolio.llm.lm_scoring import fit_language_model, score_documents
from longfolio.llm.mixing import CorpusMix
from longfolio.llm.packing import pack
from longfolio.llm.queries import MIXTURE, build_training_chunks
from longfolio.operators import joins
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.rows import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.llm.test_jaccard import make_near_duplicates
from tests.test_failures import fail_first_attempt


def mixed(docs):
    return CorpusMix(docs, MIXTURE).documents()


def packed(docs):
    return pack(build_training_chunks(docs), 4096)


NATIVE_OPERATORS = {
    "mark_copies": mark_copies,
    "drop_copies": drop_copies,
    "delete_repeated_runs": delete_repeated_runs,
    "mix": mixed,
}
OPERATORS = NATIVE_OPERATORS | {
    "similar_groups": similar_groups,
    "score_documents": lambda docs: score_documents(docs, fit_language_model(docs)),
    "pack": packed,
}


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('scale')}/documents"
    documents(
        spark, make_near_duplicates(17, lengths=[5, 70, 120], members=12)
    ).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def docs(spark, table):
    return spark.read.parquet(table)


@pytest.mark.parametrize("name", OPERATORS)
def test_plans_avoid_slow_operators_and_task_retries_preserve_results(
    docs, monkeypatch, name
):
    plans, checkpoint = [], type(docs).checkpoint
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs),
            "checkpoint",
            lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
        )
        result_df = OPERATORS[name](docs)
    plan_text = "\n".join([*plans, get_physical_plan(result_df)])
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan_text)
    assert bool(re.search("Python|Pandas|Arrow", plan_text)) == (
        name not in NATIVE_OPERATORS
    )
    assert_same_rows(OPERATORS[name](fail_first_attempt(docs)), result_df.collect())


@pytest.mark.parametrize("operator", [drop_copies, delete_repeated_runs, mixed, packed])
def test_results_are_unchanged_after_shuffle_file_loss(
    losing_shuffles, table, operator
):
    before, after = losing_shuffles(operator, table)
    assert before
    assert_same_rows(after, before)


def test_license_filter_scans_once_without_shuffle(docs):
    licensed_df = with_licenses(docs).where(size("licenses") > 0)
    plan_nodes = re.findall(
        r"\w+EvalPython|Exchange|FileScan", get_physical_plan(licensed_df)
    )
    assert plan_nodes == ["ArrowEvalPython", "FileScan"]


def test_drops_near_duplicates_when_broadcast_limit_is_exceeded(docs, monkeypatch):
    representative_ids = {row.component_id for row in similar_groups(docs).collect()}
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    deduped_rows = drop_near_duplicates(with_colliding_columns(docs)).collect()
    assert (
        sorted(row.doc_id for row in deduped_rows) == sorted(representative_ids)
        and len(deduped_rows) < docs.count()
    )
    assert_colliding_columns_preserved(deduped_rows)
