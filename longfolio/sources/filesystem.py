"""File operations used by the writers, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    size: int
    is_folder: bool


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._settings = sc._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")
        self._fs = self._path(str(location)).getFileSystem(self._settings)
        self._own_folders: set[str] = set()
        self.is_mounted = self._fs.getUri().getScheme() == "file"
        if self.is_mounted:
            # Use the raw file system to avoid writing a hidden checksum file next to each file.
            self._fs = self._fs.getRawFileSystem()

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Check whether ``path`` is a directory."""
        return self._fs.isDirectory(self._path(path))

    def modified(self, path: str) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def total_size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str:
        """Return ``path`` as an absolute OS path, without the scheme."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory's entries sorted by name, or return an empty list if it is missing."""
        if not self.exists(directory):
            return []
        statuses = {
            s.getPath().getName(): s for s in self._fs.listStatus(self._path(directory))
        }
        return sorted(
            FileEntry(
                name, f"{directory}/{name}", status.getLen(), status.isDirectory()
            )
            for name, status in statuses.items()
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` should not already exist."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def publish(self, source: str, target: str) -> None:
        """Rename a completed file over ``target``, so readers never see a partial write."""
        if self.is_folder(target):
            raise IsADirectoryError(target)
        if self.is_mounted:
            self.move(source, target)
            return
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("fs.FileContext").getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    def make_own_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory. This class only deletes directories made this way."""
        directory = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        self._own_folders.add(directory)
        return directory

    def discard_if_own(self, directory: str) -> None:
        """Delete ``directory`` if this instance created it with :meth:`make_own_folder`."""
        if directory in self._own_folders:
            self._own_folders.remove(directory)
            self._fs.delete(self._path(directory), True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory under ``parent`` and delete it on exit."""
        staging_dir = self.make_own_folder(parent, "_staging")
        try:
            yield staging_dir
        finally:
            self.discard_if_own(staging_dir)

    def read_bytes(self, path: str, max_bytes: int = 2**20) -> bytes:
        """Read a small file, such as a marker or a tokenizer."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        if self.total_size(path) > max_bytes:
            raise ValueError(f"{path} is larger than {max_bytes:,} bytes")
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write_text(self, path: str, text: str) -> None:
        """Atomically write or overwrite a small file, such as a marker or a report."""
        with self.staging(get_parent_dir(path)) as staging_dir:
            temp_path = f"{staging_dir}/draft"
            with closing(self._fs.create(self._path(temp_path))) as stream:
                stream.write(text.encode())
            self.publish(temp_path, path)

    def create_empty(self, path: str) -> None:
        """Create an empty file."""
        self._fs.create(self._path(path)).close()

    def can_concatenate(self, path: str) -> bool:
        """Check for native concat support, which HDFS provides by relinking blocks."""
        supports_concat = self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )
        return supports_concat and not self.is_mounted

    def concatenate(self, parts: list[str], target: str) -> None:
        """Natively concatenate ``parts`` into a new file in the same directory, removing them."""
        if not self.can_concatenate(target):
            raise OSError(
                f"the store {self._fs.getUri().toString()} can't join the parts of several tasks "
                "into one file; write folders there, or write to HDFS or a shared mount"
            )
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self.create_empty(target)
        self._fs.concat(self._path(target), sources)


def get_parent_dir(path: str) -> str:
    """Return the parent directory of ``path``."""
    parent, separator, _ = path.rpartition("/")
    return parent or separator or "."


def validate_no_path_overlap(
    spark: SparkSession, inputs: Iterable[str], *outputs: str
) -> None:
    """Raise ``ValueError`` if an output path equals, contains or is nested under an input path.

    All outputs must be on the same file system.
    """
    fs = FileSystem(spark, outputs[0])
    targets = {output: fs.qualified(output).rstrip("/") + "/" for output in outputs}
    for path in inputs:
        source = FileSystem(spark, path).qualified(path).rstrip("/") + "/"
        for output, target in targets.items():
            if source.startswith(target) or target.startswith(source):
                raise ValueError(f"writing to {output} would change the input {path}")
