"""Queries that ingest and export a corpus as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from longfolio.operators.joins import pool
from longfolio.operators.validation import list_validation_errors
from longfolio.plans.compaction import compact_splits, read_line_locations
from longfolio.plans.intake import ingest, read_pool, quarantine_invalid, write_pool
from longfolio.plans.sharding import read_sharded_lines, write_sharded_lines
from longfolio.queries import sql_parts as sql
from longfolio.queries.inputs import read_papers_with_split, pooled_lines
from longfolio.schema import PAPER_SCHEMA, PAPER_LINE_SCHEMA
from longfolio.sources.filesystem import FileSystem
from longfolio.sources.jsonl import read_jsonl, read_shards, read_splits
from longfolio.sources.lines import split_from_file_name
from longfolio.sources.profile import profile_fields
from longfolio.sources.sinks import (
    DEFAULT_SHARDS,
    write_folder,
    write_datasets,
    write_shards,
)
from longfolio.sources.tables import read_table
from longfolio.workspace import make_scratch_path, get_shared_dir


def jsonl_ingest(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw lines into a typed table, marking quarantined lines with status ``bad``.

    Returns one row per non-blank line. Malformed lines are stored verbatim and have null fields in
    the result.
    """
    path = f"{output or make_scratch_path(spark, 'ingest')}/ingested"
    table = ingest(read_table(spark, sf_dir, "paper_lines"), path)
    return table.select("line_id", "file_name", "status", *PAPER_SCHEMA.names)


JSONL_INGEST_SQL = f"""
SELECT line_id, file_name, IF(doc IS NULL, 'bad', 'ok') AS status, {", ".join(PAPER_SCHEMA.names)}
FROM {sql.PARSED_LINES}"""


def jsonl_schema_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the field names and JSON types of each raw file before the files are combined.

    Returns one row per file, field and JSON type, with its line count and the total number of
    objects in the file.
    """
    return profile_fields(read_table(spark, sf_dir, "paper_lines"))


JSONL_SCHEMA_PROFILE_SQL = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS file_objects
    FROM {sql.JSON_OBJECTS} WHERE doc IS NOT NULL),
members AS (
    SELECT line_id, file_name, file_objects, unnest(json_keys(doc)) AS field,
           unnest(json_type(doc, '$.*')) AS type, generate_subscripts(json_keys(doc), 1) AS nth
    FROM objects),
last_members AS (SELECT * FROM members QUALIFY nth = max(nth) OVER (PARTITION BY line_id, field))
SELECT file_name, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(type)
            ELSE 'number' END AS json_kind,
       count(*) AS n_lines, file_objects
FROM last_members GROUP BY ALL"""


def pool_splits(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Union the raw validation and test files by field name, including fields not in the schema.

    Returns a subset of the written fields, including the undeclared ``subject`` and ``edition``.
    """
    root = f"{output or make_scratch_path(spark, 'pool')}/pooled"
    output_dir = write_pool(pooled_lines(spark, sf_dir), root)
    base_schema = "article_id string, section_names array<string>, labels string"
    return read_pool(
        spark, output_dir, f"{base_schema}, subject string, edition string"
    )


POOL_SPLITS_SQL = f"""
SELECT line_id, file_name, article_id, section_names, labels,
       doc ->> '$.subject' AS subject, doc ->> '$.edition' AS edition
FROM {sql.PARSED_LINES} WHERE doc IS NOT NULL AND file_name IN ('val.txt', 'test.txt')"""


def jsonl_roundtrip(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the papers to a JSON Lines directory and read them back with an inferred schema.

    Schema inference misses all-null fields; the union by name restores those columns.
    """
    papers = read_table(spark, sf_dir, "papers").select(*PAPER_LINE_SCHEMA.names)
    output_dir = f"{output or make_scratch_path(spark, 'export')}/papers"
    write_folder(papers, output_dir)
    return pool(papers.limit(0), read_jsonl(spark, output_dir))


JSONL_ROUNDTRIP_SQL = f"SELECT {', '.join(PAPER_LINE_SCHEMA.names)} FROM papers"


def split_roundtrip(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the papers to one JSON Lines directory per split and read them back as one table.

    The round trip is lossless: nulls, empty arrays, padded ids and all Unicode characters are
    preserved.
    """
    root = f"{output or make_scratch_path(spark, 'export')}/splits"
    splits = write_datasets(read_papers_with_split(spark, sf_dir), root)
    return read_splits(spark, root, PAPER_LINE_SCHEMA, splits).select(
        "line_id", "split", *PAPER_SCHEMA.names
    )


SPLIT_ROUNDTRIP_SQL = (
    f"SELECT line_id, orig_split AS split, {', '.join(PAPER_SCHEMA.names)} FROM papers"
)


def sharded_export(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Write the papers sharded by article id and read back each row's shard assignment.

    Rows with the same id share a shard, so tools that group by id can process one shard at a time.
    """
    root = f"{output or make_scratch_path(spark, 'export')}/shards"
    write_shards(read_table(spark, sf_dir, "papers"), root, num_shards)
    return read_shards(spark, root, PAPER_LINE_SCHEMA).select(
        "line_id", "article_id", "shard"
    )


def shard_from_files(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    num_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Shard each split's raw lines by article id and return the written lines.

    All fields are preserved verbatim, and malformed lines are quarantined.
    :func:`longfolio.plans.sharding.run_shard` does the same for files under a data root.
    """
    root = f"{output or make_scratch_path(spark, 'export')}/sharded"
    lines = read_table(spark, sf_dir, "paper_lines")
    write_sharded_lines(
        lines.withColumn("split", split_from_file_name("file_name")), root, num_shards
    )
    return read_sharded_lines(spark, root)


def compact_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the papers, compact them into one sorted file per split and return row locations.

    Unsorted part files are staged in the shared directory until compaction. Lines are sorted by
    article id, then line id; ``line_no`` is the line number in the compacted file.
    """
    papers = read_papers_with_split(spark, sf_dir)
    shared_dir = get_shared_dir(spark)
    output = output or make_scratch_path(spark, "compact")
    with FileSystem(spark, shared_dir).staging(shared_dir) as staging_dir:
        splits = write_datasets(papers, f"{staging_dir}/parts", expected=())
        merged = (
            compact_splits(spark, f"{staging_dir}/parts", output, papers)
            if splits
            else []
        )
    return read_line_locations(spark, merged)


COMPACT_EXPORT_SQL = """
SELECT line_id, orig_split || '.txt' AS file_name,
       row_number() OVER (PARTITION BY orig_split ORDER BY article_id NULLS LAST, line_id)
           AS line_no,
       article_id
FROM papers"""


def validate_papers(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid papers separately and return the validation errors.

    A paper is invalid if it has no id, if an array field is null, empty or contains a null, or if
    its section and heading counts differ. Returns one row per paper, field and error.
    """
    root = f"{output or make_scratch_path(spark, 'validation')}/validated"
    return list_validation_errors(
        quarantine_invalid(read_table(spark, sf_dir, "papers"), root)
    )


VALIDATE_PAPERS_SQL = """
WITH lists AS (
    SELECT line_id, article_id, unnest(['article_text', 'abstract_text', 'section_names']) AS field,
           unnest([article_text, abstract_text, section_names]) AS items
    FROM papers)
SELECT line_id, 'article_id' AS field, 'missing' AS fault, article_id
FROM papers WHERE article_id IS NULL
UNION ALL SELECT line_id, field, 'missing', article_id FROM lists WHERE items IS NULL
UNION ALL SELECT line_id, field, 'empty', article_id FROM lists WHERE len(items) = 0
UNION ALL SELECT line_id, field, 'null_item', article_id
FROM lists WHERE list_count(items) < len(items)
UNION ALL SELECT line_id, 'sections', 'misaligned', article_id
FROM papers WHERE len(sections) <> len(section_names)"""
