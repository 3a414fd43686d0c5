"""Simulate executor loss by running a job before and after deleting its shuffle files.

On a fetch failure, Spark deregisters the executor's block manager. A local session has only one
block manager and never re-registers it, so all subsequent large results would be lost. These jobs
therefore run in a separate process with their own SparkSession.
"""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession


def before_and_after_loss(
    job: Callable[[DataFrame], DataFrame], table: str
) -> list[list[Row]]:
    """Run ``job`` on a Parquet table, collecting before and after deleting its shuffle files."""
    spark = SparkSession.active()
    # The environment can override spark.local.dir, so get the directories from the block manager.
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            file for local_dir in local_dirs for file in local_dir.rglob("shuffle_*")
        }

    existing_files = list_shuffle_files()
    result_df = job(spark.read.parquet(table).repartition(5))
    rows_before = result_df.collect()
    new_files = list_shuffle_files() - existing_files
    for file in new_files:
        file.unlink(missing_ok=True)
    assert new_files
    return [rows_before, result_df.collect()]
