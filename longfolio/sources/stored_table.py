"""A Parquet table with atomic commits.

Spark alone can neither merge into a Parquet directory nor overwrite one safely: an interrupted
write leaves it empty. Upserts and streams need both operations.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from longfolio.operators.joins import exclude_ids
from longfolio.sources.filesystem import FileSystem

MAX_PATCHES = 32


class StoredTable:
    """A table stored as Parquet directories and a small manifest listing the active ones.

    New rows are written to a new directory and committed by renaming the manifest into place, so
    a failure leaves either the old or the new version. The first directory is the base. An upsert
    writes only its own rows, as a patch; when there are too many patches, the newest are compacted.

    Assumes a single writer. A retired directory is retained for one more commit for in-flight
    readers. It is then deleted if this instance created it; one from an earlier run is reused for
    later writes instead, so restarts don't accumulate copies.
    """

    def __init__(self, spark: SparkSession, path: str, max_patches: int = MAX_PATCHES):
        self._spark = spark
        self._path = path
        self._manifest_path = f"{path}/_manifest.json"
        self._max_patches = max_patches
        self._fs = FileSystem(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._fs.exists(self._manifest_path)

    def is_blank(self) -> bool:
        """Return whether the table has no committed data directories yet."""
        return not self._manifest()[0]

    def create_if_missing(self, schema: StructType) -> "StoredTable":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit([], schema)
        return self

    def read(self) -> DataFrame:
        """Read the table, merging patches: a patch row replaces earlier rows with its article id."""
        return self._patched(*self._manifest())

    def read_all_versions(self) -> DataFrame:
        """Read all rows, including those superseded by patches. This requires no join."""
        return self._read(*self._manifest())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        previous_dirs = self._manifest()[0] if self.exists() else []
        self._commit([self._write(df, 0)], df.schema, retired=previous_dirs)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by article id. Its ids must be unique and non-null."""
        dirs, schema = self._manifest()
        patch_dir = self._write(df, len(dirs))
        if self._read([patch_dir], df.schema).isEmpty():
            self._fs.discard_if_own(f"{self._path}/{patch_dir}")
        else:
            dirs.append(patch_dir)
        schema = StructType(
            [*schema, *(f for f in df.schema if f.name not in schema.names)]
        )
        self._commit(dirs, schema)
        if len(dirs) - 1 > self._max_patches:
            self._fold(dirs, schema)

    def unused_folders(self) -> list[str]:
        """List the data directories that were retired or never committed."""
        active_dirs = self._manifest()[0]
        entries = self._fs.entries(self._path)
        return [
            e.path
            for e in entries
            if e.name.startswith("rows-") and e.name not in active_dirs
        ]

    def _fold(self, dirs: list[str], schema: StructType) -> None:
        """Compact the newest directories into one, stopping before any that is much larger."""
        sizes = [self._fs.total_size(f"{self._path}/{dir_name}") for dir_name in dirs]
        start = len(dirs) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_dir = self._write(self._patched(dirs[start:], schema), start)
        self._commit([*dirs[:start], compacted_dir], schema, retired=dirs[start:])

    def _patched(self, dirs: list[str], schema: StructType) -> DataFrame:
        """Read ``dirs``, taking each article id from the last directory that contains it."""
        base_df = self._read(dirs[:1], schema)
        if len(dirs) < 2:
            return base_df
        patches_df = latest_df = self._read(dirs[1:], schema)
        if len(dirs) > 2:
            # Directory names, and therefore file paths, sort in manifest order.
            with_file_df = patches_df.withColumn("_file", col("_metadata.file_path"))
            latest_files_df = with_file_df.groupBy("article_id").agg(
                F.max("_file").alias("_file")
            )
            latest_df = with_file_df.join(
                latest_files_df, ["article_id", "_file"], "left_semi"
            ).drop("_file")
        return exclude_ids(base_df, patches_df).unionByName(latest_df)

    def _read(self, dirs: list[str], schema: StructType) -> DataFrame:
        if not dirs:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{d}" for d in dirs)
        )

    def _write(self, df: DataFrame, index: int) -> str:
        prefix = f"rows-{index:06d}"
        unused = self.unused_folders() if self.exists() else []
        retired = [f"{self._path}/{dir_name}" for dir_name in self._retired()]
        reusable = (
            d
            for d in unused
            if d.startswith(f"{self._path}/{prefix}") and d not in retired
        )
        output_dir = next(reusable, None) or self._fs.make_own_folder(
            self._path, prefix
        )
        df.write.mode("overwrite").parquet(output_dir)
        return output_dir.rpartition("/")[2]

    def _manifest(self) -> tuple[list[str], StructType]:
        manifest = json.loads(self._fs.read_bytes(self._manifest_path))
        return manifest["folders"], StructType.fromJson(manifest["schema"])

    def _retired(self) -> list[str]:
        """Return the directories replaced by the last commit, which readers may still be using."""
        manifest = (
            json.loads(self._fs.read_bytes(self._manifest_path))
            if self.exists()
            else {}
        )
        return manifest.get("retired", [])

    def _commit(
        self, dirs: list[str], schema: StructType, retired: Sequence[str] = ()
    ) -> None:
        expired_dirs = self._retired()
        manifest = {
            "folders": dirs,
            "schema": schema.jsonValue(),
            "retired": list(retired),
        }
        self._fs.write_text(self._manifest_path, json.dumps(manifest))
        for dir_name in expired_dirs:
            self._fs.discard_if_own(f"{self._path}/{dir_name}")
