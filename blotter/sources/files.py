"""Helpers for small files on any file system that Spark is configured to access."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. Supports only list, read and create."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._java = spark.sparkContext._jvm
        self._path_class = self._java.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._system = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, which is the same on every node."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def names(self, pattern: str, depth: int = 1) -> Iterator[str]:
        """Yield the last ``depth`` components of each path matching a glob, in descending order.

        Names are fetched lazily because each one requires a call into the JVM.
        """
        statuses = self._system.globStatus(self._path_class(self._root, pattern)) or []
        for status in reversed(statuses):
            yield "/".join(status.getPath().toString().split("/")[-depth:])

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._path_class(self._root, name))
        try:
            return self._java.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._system.create(self._path_class(self._root, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so Spark reads it as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))
