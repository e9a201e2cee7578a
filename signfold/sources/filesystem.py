"""Path operations on any Hadoop-compatible filesystem. This module does not process table rows."""

from __future__ import annotations

import copy
import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class HadoopPath:
    """A file or directory, given as a plain path or as a URI such as ``hdfs://`` or ``s3a://``.

    Attributes:
        path: The fully qualified path, including its scheme.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._codecs = getattr(
            spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(jvm_path).toString()

    def __truediv__(self, relative_path: str) -> HadoopPath:
        return self._at(f"{self.path.rstrip('/')}/{relative_path}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return self._at(self._handle().getParent().toString())

    @property
    def uri(self) -> str:
        """The percent-encoded URI, as Spark reports it for input files."""
        return self._handle().toUri().toString()

    @property
    def literal(self) -> str:
        """The path with wildcard characters escaped, for readers that expand glob patterns."""
        return _escape_wildcards(self.path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._handle())

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._fs.isDirectory(self._handle())

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._handle())
        )

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether the decompressed file content starts with ``prefix``."""
        codec = self._codecs(self._fs.getConf()).getCodec(self._handle())
        raw_stream = self._fs.open(self._handle())
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return all(stream.read() == byte for byte in prefix)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        if not self._fs.mkdirs(self._handle()):
            raise OSError(f"could not create {self}")

    def make_file(self, content: bytes = b"") -> None:
        """Create a small file, empty by default. The file must not already exist."""
        with closing(self._fs.create(self._handle(), False)) as stream:
            stream.write(content, 0, len(content))

    def move_to(self, target: HadoopPath) -> None:
        """Rename within one filesystem, creating missing parents. The target must not exist."""
        destination = target._handle()
        if self._fs.exists(destination):
            raise FileExistsError(target.path)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._handle(), destination):
            raise OSError(f"could not move {self} to {target}")

    def delete(self) -> None:
        """Delete this path recursively. Use only on paths this application named and wrote."""
        self._fs.delete(self._handle(), True)

    def delete_on_exit(self) -> None:
        """Like `delete`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._handle())

    def _handle(self):
        return self._hadoop_path(self.path)

    def _at(self, path: str) -> HadoopPath:
        clone = copy.copy(self)
        clone.path = path
        return clone


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape its wildcards, like `HadoopPath.literal`."""
    return _escape_wildcards(unquote(uri))


def _escape_wildcards(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
