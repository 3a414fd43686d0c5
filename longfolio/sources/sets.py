"""Storage layout of named datasets, such as the splits, under a root directory.

A dataset is either a directory of part files, ``root/NAME``, or a single file, ``root/NAME.txt``.
Characters that are invalid in a path, or that would hide it from readers, are percent-encoded.
"""

import json
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace

from longfolio.functions.text import percent_decode
from longfolio.sources.filesystem import FileSystem

DATASET_COLUMN = "_set"

# Prefix of the partition directory Spark writes a dataset to, before the final rename.
STAGING_DIR_PREFIX = f"{DATASET_COLUMN}="

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HIDDEN_PREFIXES = ("_", ".")

# Spark's markers for an in-progress write and a completed write.
_TEMPORARY_DIR = "_temporary"
_SUCCESS_MARKER = "_SUCCESS"

# Lists the datasets under a root, to distinguish them from unrelated directories and files.
_MANIFEST_FILE = "_sets.json"
_WRITER_METADATA_FILES = (
    _TEMPORARY_DIR,
    _SUCCESS_MARKER,
    f".{_SUCCESS_MARKER}.crc",
    _MANIFEST_FILE,
)


def get_final_dir_name(staging_dir_name: str) -> str:
    """Return the final name for a dataset's staging directory."""
    name = staging_dir_name.removeprefix(STAGING_DIR_PREFIX)
    return f"%{ord(name[0]):X}{name[1:]}" if name.startswith(_HIDDEN_PREFIXES) else name


def encode_dataset_name(spark: SparkSession, name: str | None) -> str:
    """Encode a dataset name as a directory name."""
    catalog_utils = (
        spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return get_final_dir_name(
        catalog_utils.getPartitionPathString(DATASET_COLUMN, name)
    )


def decode_dataset_name(dir_name: str) -> str:
    """Decode a directory name into its dataset name."""
    return unquote(dir_name).replace(_HIVE_DEFAULT_PARTITION, "")


def decode_file_name(file_name: Column | str) -> Column:
    """Return the file name with its dataset name decoded."""
    return replace(percent_decode(file_name), lit(_HIVE_DEFAULT_PARTITION))


def list_manifest_datasets(fs: FileSystem, root: str) -> tuple[list[str], list[str]]:
    """List the manifest's datasets that still exist under ``root``, as (directories, files)."""
    if not fs.exists(f"{root}/{_MANIFEST_FILE}"):
        return [], []
    manifest = json.loads(fs.read_bytes(f"{root}/{_MANIFEST_FILE}"))
    existing = {entry.name for entry in fs.entries(root)}
    dirs = [name for name in manifest["folders"] if name in existing]
    return dirs, [name for name in manifest["files"] if f"{name}.txt" in existing]


def write_dataset_manifest(
    fs: FileSystem, root: str, dirs: Iterable[str], files: Iterable[str]
) -> None:
    """Write the manifest of datasets stored under ``root`` as directories and as files."""
    manifest = {"folders": sorted(dirs), "files": sorted(files)}
    fs.write_text(f"{root}/{_MANIFEST_FILE}", json.dumps(manifest))


def contains_only_datasets(fs: FileSystem, root: str, names: Collection[str]) -> bool:
    """Return whether ``root`` contains only the named dataset directories and writer artifacts."""
    allowed = {*names, *_WRITER_METADATA_FILES}
    return all(
        e.name in allowed or e.name.startswith(STAGING_DIR_PREFIX)
        for e in fs.entries(root)
    )


def get_latest_path(spark: SparkSession, *paths: str) -> str:
    """Return the most recently modified of a dataset's candidate paths, raising if incomplete."""
    fs = FileSystem(spark, paths[0])
    latest_path = max(filter(fs.exists, paths), key=fs.modified, default=None)
    if latest_path is None:
        raise FileNotFoundError(f"found no input at {' or '.join(paths)}")
    return _require_complete(fs, latest_path)


def locate_dataset(spark: SparkSession, root: str, name: str) -> str:
    """Return the file or directory of dataset ``name`` under ``root``, whichever is newer."""
    return get_latest_path(spark, f"{root}/{name}.txt", f"{root}/{name}")


def list_dataset_dirs(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the dataset directories under ``root``, keyed by dataset name."""
    fs, dirs = FileSystem(spark, root), {}
    for entry in fs.entries(root):
        if entry.name.startswith(STAGING_DIR_PREFIX):
            raise FileNotFoundError(
                f"{root} holds no finished sets: its writer was stopped"
            )
        if entry.is_folder and not entry.name.startswith(_HIDDEN_PREFIXES):
            dirs[decode_dataset_name(entry.name)] = _require_complete(fs, entry.path)
    if not dirs:
        raise FileNotFoundError(f"{root} holds no finished sets")
    return dirs


def _require_complete(fs: FileSystem, path: str) -> str:
    write_started = fs.is_folder(path) and fs.exists(f"{path}/{_TEMPORARY_DIR}")
    if write_started and not fs.exists(f"{path}/{_SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{path} is no finished set: its writer was stopped")
    return path
