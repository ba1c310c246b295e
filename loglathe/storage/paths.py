"""Basic file operations on any Hadoop file system that Spark is configured to access."""

from __future__ import annotations

import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on shared storage. Deletion is intentionally not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_hadoop(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._file_system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> SharedPath:
        child = copy.copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    def __str__(self) -> str:
        return self.uri

    def draft(self) -> SharedPath:
        """Return a unique hidden sibling path to write to before renaming it to this path."""
        sibling = copy.copy(self)
        sibling.uri = f"{self.uri.rpartition('/')[0]}/.draft-{uuid4().hex}"
        return sibling

    def exists(self) -> bool:
        return self._file_system.exists(self._to_hadoop(self.uri))

    def is_file(self) -> bool:
        return self._file_system.isFile(self._to_hadoop(self.uri))

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._to_hadoop(self.uri))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding dotfiles, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._to_hadoop(self.uri))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith("."))

    def rename(self, target: SharedPath) -> None:
        """Move to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        destination = self._to_hadoop(target.uri)
        self._file_system.mkdirs(destination.getParent())
        if not self._file_system.rename(self._to_hadoop(self.uri), destination):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._to_hadoop(self.uri))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create this file atomically. Fails if it already exists."""
        temp_path = self.draft()
        stream = self._file_system.create(self._to_hadoop(temp_path.uri), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)
