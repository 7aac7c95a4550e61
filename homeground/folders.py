"""Directory utilities for any file system Spark can access. This module never deletes files."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache, cached_property

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyarrow import fs
from pyspark.sql import SparkSession

# Object stores implement rename as a copy, so renames are mostly I/O-bound.
MAX_CONCURRENT_RENAMES = 64


@cache
def _get_hadoop_path_class(jvm: JVMView) -> JavaClass:
    return getattr(jvm, "org.apache.hadoop.fs.Path")


@dataclass(frozen=True)
class Folder:
    """A directory accessed through the session's Hadoop file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self, path: str) -> JavaObject:
        return _get_hadoop_path_class(self.spark._jvm)(path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._locate(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same way on every node."""
        return self._files.makeQualified(self._locate(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate((self / name).path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        hadoop_path = self._locate(self.path)
        if not self._files.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(hadoop_path)
        )

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._locate((self / name).path), self._locate((self / new_name).path)
        ):
            raise OSError(f"Could not rename {name} in {self.path}")

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._locate((self / name).path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes = b"") -> str:
        """Create a small file and return its path. Fails if the file already exists."""
        path = (self / name).path
        stream = self._files.create(self._locate(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return path


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use in Python tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
