"""Predefined jobs that run the operators on a directory of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline_outer

from longfolio.llm.exact_dedup import mark_copies
from longfolio.llm.jaccard import similar_groups
from longfolio.llm.language_id import fit_language_identifier, with_language_predictions
from longfolio.llm.licenses import with_licenses
from longfolio.llm.line_dedup import delete_repeated_runs
from longfolio.llm.lm_scoring import fit_language_model, score_documents
from longfolio.llm.mixing import CorpusMix, MixtureSettings, cycled_weights
from longfolio.llm.packing import pack
from longfolio.llm.pieces import tokenize_and_chunk
from longfolio.llm.search import quantize, top_k
from longfolio.llm.shingles import SimilaritySettings
from longfolio.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from longfolio.sources.tables import read_table, table_path
from longfolio.sources.vocabularies import default_tokenizer_path

MIXTURE = MixtureSettings(cycled_weights([5, 2, 1]), share=1.5, max_epochs=2)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, coalesce(list_sum(list_transform(
        list_zip(q.weights, d.weights), lambda pair: pair[1] * pair[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the copy to keep."""
    return mark_copies(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with previously seen runs of 3 lines or 50 words removed."""
    deduped_df = delete_repeated_runs(read_table(spark, folder, "documents"))
    return deduped_df.select("doc_id", "text", "deleted_lines")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of 150% of the corpus."""
    return CorpusMix(read_table(spark, folder, "documents"), MIXTURE).usage()


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each license match's coverage and span; unmatched documents get a row of nulls."""
    scanned_df = with_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    matches_df = scanned_df.select("doc_id", inline_outer("licenses"))
    return matches_df.withColumnsRenamed({"start": "span_start", "end": "span_end"})


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = in_fold(0, 10)
    scores_df = score_documents(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    embeddings_df = spark.read.parquet(table_path(folder, "embeddings"))
    vectors_df = embeddings_df.select(
        "vec_id", quantize("embedding", 256).alias("weights")
    )
    return top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a toxicity classifier trained on 75% of the labels."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 4)
    train_labels_df = read_labels(spark, folder).filter(~is_held_out)
    return classify_toxicity(
        docs_df.select("doc_id", "text", "lang"), train_labels_df
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk's position."""
    chunks_df = build_training_chunks(
        read_table(spark, folder, "documents"), tokenizer_path
    )
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model trained on 80% of the corpus."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = in_fold(0, 5)
    predictions_df = with_language_predictions(
        docs_df.select("doc_id", "text"),
        fit_language_identifier(docs_df.filter(~is_held_out)),
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return similar_groups(
        read_table(spark, folder, "documents"), SimilaritySettings(words=3, percent=90)
    )


def build_training_chunks(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize and chunk for training, defaulting to ``TOKENIZER_FILE`` in ``TOKENIZER_DIR``."""
    path = tokenizer_path or default_tokenizer_path(TOKENIZER_FILE)
    return tokenize_and_chunk(docs_df, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``doc_id`` and ``toxic`` columns of the labels table."""
    return spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
