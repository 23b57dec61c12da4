"""Lightweight file operations on any file system that Spark is configured for."""

import os
import posixpath
import string
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ledgerkit.formats.folders import Entry, probe


class UnreachablePathError(OSError):
    """Raised when a directory is accessible to Spark's readers and writers but not to Python tasks."""


def subpath(folder: str | os.PathLike, *names: str) -> str:
    """Join path segments onto `folder`, which may be a local path or a URI."""
    return posixpath.join(os.fspath(folder), *names)


def _percent_encode_uri(uri: str) -> str:
    """Percent-encode a URI. Java's encoder also applies Unicode normalization, which can change the path."""
    return quote(uri, safe=string.punctuation)


class ClusterPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, which resolves identically on every executor."""
        return _percent_encode_uri(
            self._system.makeQualified(self._path).toUri().toString()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file readers report it."""
        return self._system.makeQualified(self._path).toString()

    def file_version(self) -> str | None:
        """Return the file's size and modification time for change detection, or None for a directory."""
        status = self._system.getFileStatus(self._path)
        return (
            None
            if status.isDirectory()
            else f"{status.getLen()} bytes at {status.getModificationTime()}"
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def mount_target(self) -> tuple[str, str]:
        """Return the resolved URI of the longest existing path prefix and the remaining path, both percent-encoded."""
        full_path = existing_path = self._system.makeQualified(self._path)
        while not self._system.exists(existing_path) and not existing_path.isRoot():
            existing_path = existing_path.getParent()
        suffix = (
            full_path.toUri()
            .getRawPath()
            .removeprefix(existing_path.toUri().getRawPath())
            .lstrip("/")
        )
        return _percent_encode_uri(
            self._system.resolvePath(existing_path).toUri().toString()
        ), _percent_encode_uri(suffix)

    def children(self, name: str = "") -> Iterator[Entry]:
        """Yield the direct children of the directory, or of its subdirectory `name`, using a paginated listing."""
        listing = self._system.listStatusIterator(self._below(name))
        while listing.hasNext():
            child = listing.next()
            yield Entry(
                child.getPath().getName(),
                child.isDirectory(),
                child.getModificationTime(),
                child.getLen(),
            )

    def read_bytes(self, name: str = "") -> bytes:
        """Read this file, or the file `name` under this directory. Raises `FileNotFoundError` if it is missing."""
        file_path = self._below(name)
        try:
            stream = self._system.open(file_path)
        except Py4JJavaError as error:
            if self._system.exists(file_path):
                raise
            raise FileNotFoundError(
                f"there is no file {file_path.toString()}"
            ) from error
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "ClusterPath") -> None:
        """Rename the file or directory, creating the target's parent if needed."""
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri()} to {target.uri()}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller has just created."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)

    def _below(self, name: str) -> object:
        return (
            self._new_path(subpath(self._path.toString(), name)) if name else self._path
        )


def resolve_task_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that Python tasks can use to open or create `folder`, resolving mounts such as `viewfs`.

    Tasks do not have the session's Hadoop configuration, so a single task probes access for any non-`file:` URI.
    """
    base_uri, suffix = ClusterPath(spark, folder).mount_target()
    if not base_uri.startswith("file:"):
        probe_df = spark.range(1, numPartitions=1).mapInArrow(
            partial(probe, uri=base_uri), "problem string"
        )
        if error_message := probe_df.first().problem:
            raise UnreachablePathError(
                f"Python tasks cannot open {folder} ({error_message}); use a folder that PyArrow can open"
            )
    return subpath(base_uri, suffix) if suffix else base_uri
