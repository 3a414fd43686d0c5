"""Ingest raw data: parse lines into typed rows, merge files and quarantine invalid papers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, size, when

from longfolio.operators.validation import validation_errors
from longfolio.schema import BAD_LINE, QUARANTINE
from longfolio.sources.codec import (
    STRICT_JSON_OPTIONS,
    extract_line_origin,
    parse_lines,
    validate_lines,
)
from longfolio.sources.jsonl import read_jsonl
from longfolio.sources.sets import DATASET_COLUMN
from longfolio.sources.sinks import (
    overwrite_datasets,
    write_partitioned,
    write_datasets,
)


def ingest(lines: DataFrame, path: str) -> DataFrame:
    """Parse ``lines`` into a typed Parquet table at ``path`` and return that table.

    Well-formed lines are written to the ``status=ok`` partition. Malformed lines are quarantined in
    ``status=bad``, stored verbatim in ``raw_line`` along with their file name and line id.
    """
    parsed = parse_lines(lines, keep_other_fields=False)
    records = parsed.withColumns(
        {
            "raw_line": col(BAD_LINE)["raw_line"],
            "status": when(col(BAD_LINE).isNull(), "ok").otherwise("bad"),
        }
    ).drop(BAD_LINE)
    write_partitioned(records, path, "status", format="parquet")
    return lines.sparkSession.read.schema(records.schema).parquet(path)


def write_pool(lines: DataFrame, root: str) -> str:
    """Merge lines from files with different schemas into ``root/pool`` and return that directory.

    Each line keeps its original fields verbatim, plus a lineage field recording its source.
    Malformed lines are written to ``root/quarantine``.
    """
    dataset = (
        when(col(BAD_LINE).isNull(), "pool").otherwise(QUARANTINE).alias(DATASET_COLUMN)
    )
    routed = validate_lines(lines).select(dataset, "raw_line")
    return overwrite_datasets(routed, root, ["pool", QUARANTINE])["pool"]


def read_pool(spark: SparkSession, pool_dir: str, schema_ddl: str) -> DataFrame:
    """Read each pooled line's ``line_id``, ``file_name`` and the fields in ``schema_ddl``."""
    payload = from_json("value", schema_ddl, STRICT_JSON_OPTIONS).alias("own")
    lines = spark.read.text(pool_dir).select(
        extract_line_origin("value").alias("origin"), payload
    )
    return lines.select("origin.*", "own.*")


def quarantine_invalid(papers: DataFrame, root: str) -> DataFrame:
    """Write valid papers to ``root/sound`` and the rest to ``root/faulty``; return the latter."""
    dataset = when(size(validation_errors()) == 0, "sound").otherwise("faulty")
    write_datasets(papers, root, dataset, ["sound", "faulty"])
    return read_jsonl(papers.sparkSession, f"{root}/faulty", papers.schema)
