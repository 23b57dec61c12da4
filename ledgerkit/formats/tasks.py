"""Per-partition task functions for decoding and writing files."""

import itertools
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa

from ledgerkit.formats.folders import resolve_file_system
from ledgerkit.formats.xlsx_reader import CORRUPT_FILE_ERRORS, Workbook

# Serializes a file's rows to a stream and returns an optional warning for the recipient.
FileSerializer = Callable[[Iterable[tuple], BinaryIO], str | None]

_CELL = pa.struct(
    {"col_idx": pa.int64(), "cell_type": pa.string(), "cell_text": pa.string()}
)
_RECORD = pa.struct(
    {
        "damage": pa.string(),
        "sheet": pa.string(),
        "row_idx": pa.int64(),
        "cells": pa.list_(_CELL),
    }
)
_RECORDS_PER_BATCH = 512
_PRIMITIVE_TYPES = (pa.string(), pa.bool_(), pa.int32(), pa.int64(), pa.float64())
FILE_NAME_TOO_LONG_WARNING = "not written: the company code is too long for a file name"
WRITE_RESULT_SCHEMA = pa.schema(
    {
        "entity": pa.string(),
        "file_name": pa.string(),
        "size": pa.int64(),
        "warning": pa.string(),
    }
)


def _read_workbook_records(
    content: bytes | None, sheets: Collection[str] | None
) -> Iterator[tuple]:
    """Yield a record for each selected sheet and each of its rows, then a status record with any parse error."""
    error_message = None
    try:
        workbook = Workbook(content or b"")
        for sheet in workbook.sheets:
            for row in itertools.chain([(None, None)], workbook.rows(sheet)):
                if sheets is None or sheet in sheets:
                    yield None, sheet, *row
    except CORRUPT_FILE_ERRORS as error:
        error_message = f"{type(error).__name__}: {error}"
    yield error_message, None, None, None


def decode_workbooks(
    batches: Iterable[pa.RecordBatch], sheets: Collection[str] | None
) -> Iterator[pa.RecordBatch]:
    """Explode each file's `content` into parsed records, repeating the other columns."""
    for batch in batches:
        passthrough = batch.drop_columns("content")
        decoded = (
            (index, record)
            for index, content in enumerate(batch["content"])
            for record in _read_workbook_records(content.as_py(), sheets)
        )
        while chunk := list(itertools.islice(decoded, _RECORDS_PER_BATCH)):
            indexes, records = zip(*chunk, strict=True)
            columns = [
                *passthrough.take(list(indexes)).columns,
                *pa.array(records, _RECORD).flatten(),
            ]
            yield pa.record_batch(
                columns,
                names=[*passthrough.schema.names, *(field.name for field in _RECORD)],
            )


def pack_text(pieces: Iterable[tuple[str]], stream: BinaryIO) -> None:
    """Write text chunks to `stream` as UTF-8."""
    for (text,) in pieces:
        stream.write(text.encode())


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to a list. NumPy is much faster for primitives but cannot represent numeric nulls."""
    use_numpy = column.type in _PRIMITIVE_TYPES and not column.null_count
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if use_numpy
        else column.to_pylist()
    )


def deliver_files(
    batches: Iterable[pa.RecordBatch], folder_uri: str, pack: FileSerializer
) -> Iterator[pa.RecordBatch]:
    """Write one file per group of consecutive rows with the same leading `entity` and `file_name`; yield the results.

    Each file is written to a hidden temporary path and then renamed, so failed or retried tasks never expose
    partial files to readers. A company with a null `file_name` is skipped and reported with a warning.
    """
    file_system, out_dir = resolve_file_system(folder_uri)
    file_system.create_dir(out_dir)
    rows = (
        row
        for batch in batches
        for row in zip(*map(_to_python_values, batch.columns), strict=True)
    )
    results = []
    for (entity, file_name), file_rows in itertools.groupby(
        rows, key=lambda row: row[:2]
    ):
        if file_name is None:
            results.append({"entity": entity, "warning": FILE_NAME_TOO_LONG_WARNING})
            continue
        temp_path = posixpath.join(out_dir, f".{uuid.uuid4().hex}")
        with file_system.open_output_stream(temp_path, buffer_size=2**16) as stream:
            warning = pack((file_row[2:] for file_row in file_rows), stream)
            size = stream.tell()
        file_system.move(temp_path, posixpath.join(out_dir, file_name))
        results.append(
            {"entity": entity, "file_name": file_name, "size": size, "warning": warning}
        )
    if results:
        yield pa.RecordBatch.from_pylist(results, WRITE_RESULT_SCHEMA)
