"""Directory listings and marker files on any file system that Spark can read.

This module only handles file metadata and small files. Table data is read and written by Spark
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from tierlake.session import generate_unique_name


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> Iterator[str]:
        """Yield the entry names directly in `directory`, or nothing if it does not exist."""
        if self.exists(directory):
            for status in self._fs.listStatus(self._path(directory)):
                yield status.getPath().getName()

    def data_files(self, directory: str) -> Iterator[str]:
        return (
            name for name in self.names(directory) if not name.startswith(("_", "."))
        )

    def walk(self, directory: str) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size, listing one directory at a time."""
        for status in self._fs.listStatus(self._path(directory)):
            name = status.getPath().getName()
            if status.isDirectory():
                for path, size in self.walk(f"{directory}/{name}"):
                    yield f"{name}/{path}", size
            else:
                yield name, status.getLen()

    def modified_at(self, path: str) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path is missing."""
        if not self.exists(path):
            return None
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self.write(path, b"")

    def write(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(content)

    def read(self, path: str, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first `limit` bytes of a file of any size."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )

    def move(self, source: str, target: str) -> None:
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def working_folder(self, parent_dir: str, prefix: str) -> Iterator[str]:
        """Create a temporary directory that is deleted on success and left in place on failure."""
        temp_dir = f"{parent_dir}/{generate_unique_name(prefix)}"
        self.make_folder(temp_dir)
        yield temp_dir
        self._fs.delete(self._path(temp_dir), True)
