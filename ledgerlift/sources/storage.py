"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so every URI scheme and credential that
works for `spark.read` works here.
"""

import os
import re
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import SparkSession

from ledgerlift.errors import InvalidArgument, LoadError

_GLOB_CHARACTER = re.compile(r"[*?\[{]")


def join(base: str, *segments: str) -> str:
    """Append path segments to the `base` URI."""
    return "/".join([str(base).rstrip("/"), *segments])


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._new_path = self._java("hadoop.fs.Path")
        self.path = self._new_path(str(uri))
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def below(self, name: str):
        """Return the Hadoop path of a child of this directory."""
        return self._new_path(self.path, name)

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        return self.exists() and self.file_system.getFileStatus(self.path).isFile()

    def names(self, pattern: str) -> list[str]:
        """List the entry names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._entries(pattern)]

    def nested_names(self, pattern: str) -> list[str]:
        """List the entry names in immediate subdirectories that match a glob pattern."""
        statuses = self.file_system.globStatus(self.below(f"*/{pattern}"))
        return [status.getPath().getName() for status in statuses or []]

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._entries(pattern))

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return self._java("commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def size(self) -> int:
        return self.file_system.getFileStatus(self.path).getLen()

    def read_end(self, length: int) -> bytes:
        """Read the last `length` bytes of this file, or the whole file if it is shorter."""
        stream = self.file_system.open(self.path)
        try:
            stream.seek(max(self.size() - length, 0))
            return bytes(self._java("commons.io.IOUtils").toByteArray(stream))
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode("utf-8"))

    def create(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._new_path(self.path.getParent(), f".{uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(temp_path, self.path):
            raise LoadError(f"{self.path} was written by another run at the same time")

    def parts(self) -> list[str]:
        """Return the URI authority and absolute path segments, up to the first glob pattern."""
        uri = self.file_system.makeQualified(self.path).toUri()
        path = (
            os.path.realpath(uri.getPath())
            if uri.getScheme() == "file"
            else uri.getPath()
        )
        segments = takewhile(
            lambda name: not _GLOB_CHARACTER.search(name), path.split("/")
        )
        return [uri.getAuthority() or "", *filter(None, segments)]

    def _entries(self, pattern: str):
        if not self.exists():
            return []
        return self.file_system.listStatus(
            self.path, self._java("hadoop.fs.GlobFilter")(pattern)
        )

    def _java(self, class_name: str):
        return getattr(self._jvm, f"org.apache.{class_name}")


def require_apart(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Raise `InvalidArgument` if the output path equals, contains or is inside an input path."""
    output_parts = Location(spark, output).parts()
    for uri in inputs:
        if all(a == b for a, b in zip(output_parts, Location(spark, uri).parts())):
            raise InvalidArgument(f"output {output} overlaps input {uri}")
