"""Path utilities for small non-table files on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether this path is a directory that contains ``name``."""
        return self._file_system.isDirectory(self._path) and (self / name).exists()

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        return self._file_system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = SharedPath(self.spark, f"{self.location}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory. Raises ``FileExistsError`` instead of overwriting."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot create {target}: another writer was first")

    def unique_child(self, prefix: str) -> SharedPath:
        """Return a unique path under this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def temporary_child(self, prefix: str) -> SharedPath:
        """Create an empty subdirectory that is deleted when the application exits."""
        child = self.unique_child(prefix)
        child.make_folder()
        self._file_system.deleteOnExit(child._path)
        return child

    @contextmanager
    def transient_child(self, prefix: str) -> Iterator[SharedPath]:
        """Create an empty subdirectory that is deleted when the context exits."""
        child = self.unique_child(prefix)
        child.make_folder()
        try:
            yield child
        finally:
            self._file_system.delete(child._path, True)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
