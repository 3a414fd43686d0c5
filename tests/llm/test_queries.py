"""Test built-in queries on the sample corpus against SQL, plain Python and held-out labels."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from longfolio.llm import queries
from longfolio.llm.__main__ import main
from longfolio.llm.line_dedup import MinRunLength
from longfolio.llm.shingles import SimilaritySettings
from tests.helpers import assert_same_rows
from tests.llm import test_jaccard, test_line_dedup
from tests.llm.test_packing import assert_contiguous_packing, tokenizer_path


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return (
        pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id").sort_index()
    )


def index_by_document(result_df, docs):
    result_pdf = result_df.toArrow().to_pandas().set_index("doc_id").sort_index()
    assert list(result_pdf.index) == list(docs.index)
    return result_pdf


def compute_fold_ids(docs, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in docs.index]
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries.EXACT_DUPLICATES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["exact_dedup", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        assert_same_rows(query(spark, folder), connection.sql(sql).fetchall())


def test_line_dedup_matches_brute_force(spark, folder, docs):
    texts = index_by_document(queries.line_dedup(spark, folder), docs).text
    expected = test_line_dedup.brute_force_dedup(docs.text, MinRunLength())
    assert list(map(test_line_dedup.filled_lines, texts)) == expected


def test_jaccard_groups_match_brute_force(spark, folder, docs):
    expected = test_jaccard.brute_force_clusters(docs.text, SimilaritySettings(3, 90))
    assert_same_rows(queries.jaccard_groups(spark, folder), expected)


def test_source_mix_samples_150_percent_of_corpus_tokens(spark, folder, docs):
    usage_pdf = index_by_document(queries.source_mix(spark, folder), docs)
    source_totals = usage_pdf.groupby(docs.source).agg(
        {"taken": "sum", "target": "first"}
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * usage_pdf["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5


def test_license_scan_detects_license_notices(spark, folder, docs):
    rows = queries.license_scan(spark, folder).collect()
    notice_pattern = r"(?i)licensed under|released under|all rights reserved"
    assert {row.doc_id for row in rows} == set(docs.index)
    expected = docs.index[docs.text.str.contains(notice_pattern.replace(" ", r"\W+"))]
    assert {row.doc_id for row in rows if row.license} == set(expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder, docs
):
    scores_pdf = index_by_document(queries.lm_scores(spark, folder), docs)
    assert (scores_pdf.held_out == (compute_fold_ids(docs, 10) == 0)).all()
    assert (
        scores_pdf.train_tokens == scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    ).all()
    assert (scores_pdf.score > scores_pdf.base_score)[scores_pdf.held_out].mean() > 0.95


def test_predicts_toxicity_for_held_out_documents(spark, folder, docs):
    scores_pdf = index_by_document(queries.toxicity_scores(spark, folder), docs)
    assert (scores_pdf.held_out == (compute_fold_ids(docs, 4) == 2)).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    labels_pdf = pd.read_parquet(f"{folder}/labels.parquet").set_index("doc_id")
    held_out_pdf = scores_pdf[scores_pdf.held_out].join(labels_pdf, how="inner")
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.8
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.02


def test_predicts_languages_for_held_out_documents(spark, folder, docs):
    predictions_pdf = index_by_document(
        queries.language_predictions(spark, folder), docs
    )
    assert (predictions_pdf.held_out == (compute_fold_ids(docs, 5) == 0)).all()
    assert (predictions_pdf.lang_pred == docs.lang)[
        predictions_pdf.held_out
    ].mean() > 0.97


def test_packed_chunks_match_tokenizer_ids_with_high_utilization(spark, folder, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in docs.text.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, start // 4096, start, len(chunk), zlib.crc32(chunk))
            )
    packed_rows = queries.packed_pieces(spark, folder).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        assert_contiguous_packing(packed_rows, 4096)
        <= 1.01 * sum(row.length for row in packed_rows) / 4096
    )


def test_job_runs_from_command_line(spark, folder, docs, tmp_path):
    main(["exact_dedup", folder, f"{tmp_path}/result"])
    assert len(pd.read_parquet(tmp_path / "result")) == len(docs)
