"""Listing and reading the files of a folder from inside a task."""

import hashlib
import itertools
import os
import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cached_property
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyarrow import fs

ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "modified_ms": pa.int64(),
        "size": pa.int64(),
    }
)
FILE_SCHEMA = ENTRY_SCHEMA.append(pa.field("content", pa.binary()))
CHECKSUM_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "sha256": pa.string()}
)
_ENTRIES_PER_BATCH = 2**15
_CONTENT_BYTES_PER_BATCH = 16 * 2**20


class Entry(NamedTuple):
    """A file or a subfolder."""

    name: str
    is_folder: bool
    modified_ms: int
    size: int


class Folder(Protocol):
    """A folder whose files and subfolders are known by their `name` from there."""

    def children(self, name: str) -> Iterator[Entry]:
        """What lies directly in a subfolder."""

    def read_bytes(self, name: str) -> bytes:
        """The whole of a file. Raises `FileNotFoundError` if it is gone."""


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it for a URI as Hadoop writes it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class ArrowFolder:
    """The `Folder` at a URI that PyArrow can open."""

    def __init__(self, uri: str) -> None:
        self.uri = uri

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return resolve_file_system(self.uri)

    def children(self, name: str) -> Iterator[Entry]:
        system, root = self._opened
        path = posixpath.join(root, name)
        if isinstance(system, fs.LocalFileSystem):
            yield from _iter_local_entries(path)
            return
        for child in system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
            yield Entry(
                child.base_name,
                not child.is_file,
                (child.mtime_ns or 0) // 10**6,
                child.size or 0,
            )

    def read_bytes(self, name: str) -> bytes:
        with self._stream(name) as stream:
            return stream.read()

    def sha256(self, name: str) -> str:
        """The checksum of a file of any size, which is read as a stream."""
        with self._stream(name) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    def _stream(self, name: str) -> pa.NativeFile:
        system, root = self._opened
        return system.open_input_stream(posixpath.join(root, name), compression=None)


def _iter_local_entries(path: str) -> Iterator[Entry]:
    """A mounted folder entry by entry, however large it is. What vanishes meanwhile is passed over."""
    with suppress(FileNotFoundError), os.scandir(path) as children:
        for child in children:
            with suppress(FileNotFoundError):
                status = child.stat()
                yield Entry(
                    child.name,
                    child.is_dir(),
                    status.st_mtime_ns // 10**6,
                    status.st_size,
                )


def probe(_batches: Iterable[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """One row with the `problem` that keeps this task from opening the existing folder `uri`, if there is one."""
    try:
        system, path = resolve_file_system(uri)
        problem = (
            None
            if system.get_file_info(path).type == fs.FileType.Directory
            else "no such folder"
        )
    except (OSError, pa.ArrowException) as error:
        problem = str(error)
    yield pa.record_batch({"problem": pa.array([problem], pa.string())})


def list_children(
    batches: Iterable[pa.RecordBatch], folder: Folder, extension: str
) -> Iterator[pa.RecordBatch]:
    """The subfolders, and the files with `extension`, that lie directly in each folder `name`."""
    entries = (
        child._asdict() | {"name": posixpath.join(parent, child.name)}
        for batch in batches
        for parent in batch["name"].to_pylist()
        for child in folder.children(parent)
        if child.is_folder or child.name.lower().endswith(extension)
    )
    while page := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(page, ENTRY_SCHEMA)


def read_files(
    batches: Iterable[pa.RecordBatch], folder: Folder
) -> Iterator[pa.RecordBatch]:
    """Add the `content` to each listed file. One that has vanished since is passed over."""
    page, held = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        with suppress(FileNotFoundError):
            page.append(
                file
                | {"content": folder.read_bytes(file["name"]) if file["size"] else b""}
            )
            held += file["size"]
        if held >= _CONTENT_BYTES_PER_BATCH or len(page) == _ENTRIES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(page, FILE_SCHEMA)
            page, held = [], 0
    if page:
        yield pa.RecordBatch.from_pylist(page, FILE_SCHEMA)


def checksum_files(
    batches: Iterable[pa.RecordBatch], folder: ArrowFolder
) -> Iterator[pa.RecordBatch]:
    """The `name`, `size` and `sha256` of each listed file."""
    for batch in batches:
        digests = pa.array(map(folder.sha256, batch["name"].to_pylist()), pa.string())
        yield pa.record_batch(
            [batch["name"], batch["size"], digests], schema=CHECKSUM_SCHEMA
        )
