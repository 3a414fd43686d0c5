"""Parquet tables of a corpus directory, read with explicit schemas to avoid schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from longfolio.schema import PAPER_SCHEMA

_PAPER_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in PAPER_SCHEMA
)

TABLE_SCHEMAS = {
    "papers": f"line_id bigint, {_PAPER_DDL}, orig_split string, loaded_at timestamp_ntz",
    "paper_lines": "line_id bigint, file_name string, raw_line string",
    "counted_papers": (
        f"line_id bigint, {_PAPER_DDL}, led_tokens bigint, px_tokens bigint, counted_at timestamp_ntz"
    ),
    "flat_papers": (
        "article_id string, body_text string, summary_text string, "
        "led_token_ids array<int>, px_token_ids array<int>"
    ),
    "paper_revisions": f"revision_id bigint, {_PAPER_DDL}, revised_at timestamp_ntz",
    "held_ids": "article_id string, held_by string",
    "section_keywords": "keyword string, section_class string",
    "bpe_merges": "merge_rank bigint, left_bytes binary, right_bytes binary",
    "unigram_pieces": "piece string, score double",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(corpus_dir: str, name: str) -> str:
    """Return the path of table ``name``, which is a Parquet file or directory."""
    return f"{corpus_dir}/{name}.parquet"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(corpus_dir, name))


def write_table(df: DataFrame, corpus_dir: str, name: str) -> DataFrame:
    """Overwrite a table with the columns of ``df`` declared in its schema, and read it back."""
    columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    df.select(*columns).write.mode("overwrite").parquet(table_path(corpus_dir, name))
    return read_table(df.sparkSession, corpus_dir, name)


def stream_table(
    spark: SparkSession, corpus_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    # The file stream source rejects a single file's path, but accepts a glob that matches one.
    pattern = table_path(corpus_dir, "{" + name + "}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
