"""Turn raw documents into packed training sequences in five stages, writing Parquet after each.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last preserve their input columns, including extra columns of any name. Every stage processes full
texts without truncation and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from longfolio.llm.columns import WORD_PATTERN, apply_preserving_columns
from longfolio.llm.jaccard import drop_near_duplicates
from longfolio.llm.line_dedup import delete_repeated_runs
from longfolio.llm.mixing import CorpusMix
from longfolio.llm.packing import pack
from longfolio.llm.queries import (
    MIXTURE,
    SEQUENCE_TOKENS,
    read_labels,
    build_training_chunks,
)
from longfolio.llm.shingles import SimilaritySettings
from longfolio.llm.toxicity import classify_toxicity
from longfolio.session import build_session
from longfolio.workspace import make_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop documents at or above their language's threshold.

    Null and empty texts are kept, a null language uses the default threshold, and duplicate rows
    get the same prediction.
    """
    labels = read_labels(spark, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: classify_toxicity(df, labels).filter("NOT rejected")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, update ``n_chars``, and drop documents that lose all their words.

    A run is kept in the document with the smallest id, nulls first. Null and empty texts pass
    through unchanged. Rows with the same id and text count as one document and get the same edits.
    """
    is_unchanged = col("deleted_lines") == 0

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        deduped = delete_repeated_runs(df).filter(
            is_unchanged | col("text").rlike(WORD_PATTERN)
        )
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        return deduped.withColumn("n_chars", n_chars)

    return apply_preserving_columns(docs, deduplicate_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    The smallest id is kept, nulls first. Texts without words match nothing and are kept. Rows with
    the same id and text are deduplicated to one.
    """
    return drop_near_duplicates(docs, SimilaritySettings(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mixture, emitting zero to two rows for each.

    Upsampled rows keep their ``doc_id``. The null source is ordered last for weighting, texts
    without words are never sampled, and duplicate rows count separately.
    """
    return apply_preserving_columns(docs, lambda df: CorpusMix(df, MIXTURE).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk's token ids and position in the packed sequences.

    A null or empty text yields only the end token. Duplicate rows and null ids are packed like any
    other row, and extra columns are dropped.
    """
    return pack(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each result is written to ``output/NAME``, which must not exist yet, and read from there by the
    next stage. By default ``output`` is a new directory under ``spark.checkpoint.dir``.
    """
    output = output or make_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
