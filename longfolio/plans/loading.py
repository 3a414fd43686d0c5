"""Load raw JSON Lines files into the Parquet tables used by the built-in queries."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    substring_index,
)

from longfolio.operators.dictionary import DEFAULT_DICTIONARY, KeywordDictionary
from longfolio.plans.stages import count_paper_tokens, read_dataset_lines
from longfolio.schema import BAD_LINE, POOLED_SPLITS, SPLITS
from longfolio.sources.codec import parse_lines
from longfolio.sources.tables import write_table
from longfolio.sources.vocabularies import (
    load_corpus_tokenizers,
    write_tokenizer_config,
)


def load_tables(
    spark: SparkSession,
    data_root: str,
    output_dir: str,
    led_path: str,
    px_path: str,
    dictionary: KeywordDictionary = DEFAULT_DICTIONARY,
    led_special_tokens: int | None = None,
    px_special_tokens: int | None = None,
) -> None:
    """Write the corpus tables, ``section_keywords`` and the tokenizer config to ``output_dir``.

    ``paper_lines`` stores every raw train, val and test line with a generated ``line_id``.
    ``papers`` contains the well-formed records, and ``counted_papers`` contains the val and test
    papers with their token counts.
    """
    raw_lines = read_dataset_lines(spark, data_root, SPLITS, output_dir)
    write_tokenizer_config(
        spark, output_dir, led_path, px_path, led_special_tokens, px_special_tokens
    )
    tokenizers = load_corpus_tokenizers(spark, output_dir)
    write_table(dictionary.table(spark), output_dir, "section_keywords")

    lineage_columns = {
        "line_id": monotonically_increasing_id(),
        "file_name": concat("split", lit(".txt")),
    }
    lines = write_table(
        raw_lines.withColumns(lineage_columns), output_dir, "paper_lines"
    )

    metadata_columns = {
        "orig_split": substring_index("file_name", ".", 1),
        "loaded_at": convert_timezone(None, lit("UTC"), localtimestamp()),
    }
    parsed = parse_lines(lines, keep_other_fields=False).filter(col(BAD_LINE).isNull())
    papers = write_table(parsed.withColumns(metadata_columns), output_dir, "papers")

    counted = count_paper_tokens(
        papers.filter(col("orig_split").isin(*POOLED_SPLITS)), tokenizers
    )
    write_table(
        counted.withColumnRenamed("loaded_at", "counted_at"),
        output_dir,
        "counted_papers",
    )
