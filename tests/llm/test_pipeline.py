"""Test that each pipeline stage applies its transformation and preserves clean documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    with_colliding_columns,
)
from tests.llm.test_classifiers import LABELS_SCHEMA, make_toxic_text
from tests.llm.test_packing import assert_contiguous_packing

CLEAN = range(200)
TOXIC = range(200, 260)
ODD = range(400, 400 + len(EDGE_CASE_TEXTS))
COPY, NEAR_COPY, QUOTING = 300, 301, 302


def make_corpus_rows():
    rng = random.Random(16)
    texts = {n: make_random_text(rng, 120) for n in CLEAN} | {
        n: make_toxic_text(rng, 100) for n in TOXIC
    }
    texts |= {
        COPY: texts[0],
        NEAR_COPY: f"{texts[1]} ka",
        QUOTING: f"ka lo\n{texts[2]}\nmi",
    }
    texts |= dict(zip(ODD, EDGE_CASE_TEXTS)) | {
        9: make_random_text(rng, 8000).replace(" ", "-")
    }
    sources = "a", "b", None
    rows = [
        (n, text, rng.choice(["aa", None]), sources[n % 3]) for n, text in texts.items()
    ]
    return [*rows, rows[5], (None, make_random_text(rng, 30), None, None)]


def run_corpus_pipeline(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = with_colliding_columns(documents(spark, make_corpus_rows()))
    run_corpus_pipeline(
        spark, data_dir, docs, [(n, int(n in TOXIC)) for n in range(50, 240)]
    )
    stage_dfs = {
        name: spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(df.dtypes == docs.dtypes for df in list(stage_dfs.values())[:-1])
    return {name: df.collect() for name, df in stage_dfs.items()}


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_toxicity_stage_drops_only_toxic_documents(stages):
    assert ids(stages["toxicity"]) == Counter(
        [*CLEAN, *ODD, COPY, NEAR_COPY, QUOTING, 5, None]
    )


def test_line_dedup_removes_duplicate_passages_and_emptied_documents(stages):
    assert ids(stages["toxicity"]) - ids(stages["line_dedup"]) == {COPY: 1}
    (changed,) = set(stages["line_dedup"]) - set(stages["toxicity"])
    assert (changed.doc_id, changed.text, changed.n_chars) == (QUOTING, "ka lo\nmi", 8)


def test_jaccard_join_drops_near_duplicates_and_duplicate_rows(stages):
    assert ids(stages["line_dedup"]) - ids(stages["jaccard_join"]) == {
        NEAR_COPY: 1,
        5: 1,
    }
    assert set(stages["jaccard_join"]) <= set(stages["line_dedup"])


def test_mixing_upsamples_and_downsamples_sources_by_weight(stages):
    before, after = (
        Counter(row.source for row in stages[name])
        for name in ("jaccard_join", "mixing")
    )
    assert after["a"] > 1.9 * before["a"] and after[None] < before[None]
    assert set(stages["mixing"]) <= set(stages["jaccard_join"])
    assert_colliding_columns_preserved(stages["mixing"])


def test_every_mixed_row_is_packed(stages):
    assert ids(row for row in stages["packing"] if row.piece == 0) == ids(
        stages["mixing"]
    )
    assert all(len(row.ids) == 4 * row.length for row in stages["packing"])
    assert max(row.piece for row in stages["packing"]) > 1
    assert_contiguous_packing(stages["packing"], 4096)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        run_corpus_pipeline(spark, tmp_path, documents(spark, []), []).collect() == []
    )
