"""A minimal wrapper around the Hadoop FileSystem API, for any file system that Hadoop supports."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

# File names that Spark ignores. Partition folders starting with an underscore are not hidden.
_HIDDEN_FILE_PATTERN = r"(?s)\..*|_[^=]*"


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def deterministic_name(prefix: str, key: object) -> str:
    """Return ``prefix`` with a hash of ``key``, so that reruns can detect completed work."""
    return f"{prefix}_{hashlib.sha256(repr(key).encode()).hexdigest()[:16]}"


class FileEntry(NamedTuple):
    """A file's name, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


@dataclass(frozen=True)
class Location:
    """A file or folder. ``location / name`` returns a child and ``str(location)`` the path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder is missing."""
        return sorted(self._statuses())

    def entries(self) -> list[FileEntry]:
        """List the same entries as ``names``, with their sizes and modification times."""
        statuses = self._statuses().items()
        return sorted(
            FileEntry(name, s.getLen(), s.getModificationTime()) for name, s in statuses
        )

    def make_folder(self) -> None:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create a small text file, failing if the path already exists."""
        with self.drafted() as staging_path:
            stream = self._file_system.create(staging_path._hadoop_path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def drafted(self) -> Iterator[Location]:
        """Yield a hidden staging path, renamed to this path on success and deleted on failure."""
        staging_path = self._parent / unique_name("_draft")
        try:
            yield staging_path
            staging_path.move_to(self)
        except BaseException:
            staging_path.remove()
            raise

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist. Its parent folder must already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller created during this run."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def _statuses(self) -> dict:
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status
            for name, status in entries
            if not re.fullmatch(_HIDDEN_FILE_PATTERN, name)
        }

    @property
    def _parent(self) -> Location:
        return Location(self.spark, self._hadoop_path.getParent().toString())

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
