"""Stateless streaming jobs that transform each paper independently and append it.

A replayed batch is either skipped by Spark's file sink or overwrites its own directory, so the
readers in this module see every row exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from longfolio.functions.headings import blank_punctuation
from longfolio.operators.counting import Tokenizers, body_counter
from longfolio.operators.dictionary import DEFAULT_DICTIONARY, KeywordDictionary
from longfolio.operators.sections import clean_headings, with_recognised
from longfolio.operators.selection import (
    TOKEN_BUDGET,
    is_within_limits,
    limits_for_budget,
)
from longfolio.plans.stages import flatten
from longfolio.schema import BAD_LINE, FLAT_LINE_SCHEMA
from longfolio.sources.codec import STRICT_JSON_OPTIONS, encode_lines, parse_lines
from longfolio.sources.filesystem import FileSystem, validate_no_path_overlap
from longfolio.sources.lines import split_from_file_name, stream_lines
from longfolio.streaming.job import StreamJob


def flat_dataset_job(lines_df: DataFrame, root: str) -> StreamJob:
    """Parse and flatten raw lines into ``root/flat/status=ok/split=NAME``.

    Lines without a ``split`` go by their file's name. Bad lines are quarantined in ``status=bad``.
    """
    spark = lines_df.sparkSession
    path = f"{root}/flat"
    partition_cols = {
        "status": when(col(BAD_LINE).isNull(), "ok").otherwise("bad"),
        "split": (
            col("split")
            if "split" in lines_df.columns
            else split_from_file_name("file_name")
        ),
    }
    flat_df = (
        flatten(parse_lines(lines_df)).withColumns(partition_cols).drop("file_name")
    )

    def read_output() -> DataFrame:
        schema = (
            StructType([*FLAT_LINE_SCHEMA])
            .add("status", "string")
            .add("split", "string")
        )
        output_df = spark.read.options(**STRICT_JSON_OPTIONS).json(path, schema)
        # An empty partition value is read back as null.
        return (
            output_df.filter(col("status") == "ok").drop("status").fillna({"split": ""})
        )

    writer = encode_lines(flat_df, *partition_cols).writeStream.partitionBy(
        *partition_cols
    )
    writer = writer.format("text").options(path=path, compression="none")
    return StreamJob(spark, writer, root, read_output)


def run_append(spark: SparkSession, data_root: str, output_dir: str) -> str:
    """Flatten the files that have arrived under ``data_root`` since the last call."""
    validate_no_path_overlap(spark, [data_root], output_dir)
    flat_dataset_job(stream_lines(spark, data_root), output_dir).catch_up()
    return f"{output_dir}/flat"


def counted_corpus_job(
    papers_df: DataFrame,
    root: str,
    tokenizers: Tokenizers,
    dictionary: KeywordDictionary = DEFAULT_DICTIONARY,
    budget: int = TOKEN_BUDGET,
) -> StreamJob:
    """Append papers with token counts and an ``eligible`` flag to ``root/counted`` as Parquet.

    Each micro-batch is matched as a static DataFrame, so the dictionary may be of any size.
    """
    spark = papers_df.sparkSession
    path = f"{root}/counted"
    count_tokens = body_counter(tokenizers)
    schema = count_tokens(papers_df).withColumn("eligible", lit(True)).schema
    FileSystem(spark, path).make_folder(path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        counted_df = count_tokens(
            with_recognised(clean_headings(batch_df, blank_punctuation), dictionary)
        )
        flagged_df = counted_df.withColumn(
            "eligible", is_within_limits(limits_for_budget(budget)) & col("recognised")
        )
        flagged_df.drop("recognised").write.mode("overwrite").parquet(
            f"{path}/batch={batch_id}"
        )

    def read_output() -> DataFrame:
        return spark.read.schema(schema).parquet(path).drop("batch")

    return StreamJob(
        spark, papers_df.writeStream.foreachBatch(append_batch), root, read_output
    )
