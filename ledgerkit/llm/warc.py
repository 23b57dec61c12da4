"""Read and write WARC 1.1 web archives compressed with a Zstandard dictionary.

An archive starts with a skippable frame containing the dictionary, followed by one frame per record.
This allows random access by offset while content shared across pages is still stored only once.
"""

import hashlib
import itertools
import posixpath
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerkit.formats.folders import resolve_file_system
from ledgerkit.llm.frames import (
    SLICE_BYTES,
    bounded_sample,
    iter_slices,
    use_small_batches,
    sanitize_text,
)
from ledgerkit.operators.skew import join_lookup
from ledgerkit.paths import subpath, resolve_task_uri
from ledgerkit.scratch import materialize, scratch_scope

# Constants defined by the WARC 1.1 standard and its Zstandard annex.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

# Number of characters taken from each end of a sampled page for dictionary training.
_SAMPLED_CHARS = 2048
_READ_BYTES = 2**14

_MANIFEST_SCHEMA = pa.schema(
    {"file_name": pa.string(), "n_records": pa.int64(), "size": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file_name": pa.string(),
        "offset": pa.int64(),
    }
)


class _Capture(NamedTuple):
    page_id: int | None
    url: str | None
    html: str
    refers_to: int | None


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _serialize_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _serialize_record(capture: _Capture, date: str) -> bytes:
    payload = capture.html.encode()
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = capture.refers_to is not None
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture.page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            capture.url or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(capture.refers_to, digest) if is_revisit else None,
        "Page-ID": capture.page_id,
        "Refers-To-Page-ID": capture.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _train_zstd_dictionary(
    pages: DataFrame, date: str, sample_pages: int, max_bytes: int
) -> bytes:
    html = F.col("html")
    head_and_tail = F.concat(
        F.left(html, F.lit(_SAMPLED_CHARS)), F.right(html, F.lit(_SAMPLED_CHARS))
    )
    truncated = pages.withColumn(
        "html",
        F.when(F.length(html) > 2 * _SAMPLED_CHARS, head_and_tail).otherwise(html),
    )
    records = [
        _serialize_record(_Capture(*page, None), date)
        for page in bounded_sample(truncated, ["page_id"], sample_pages)
    ]
    # Training needs a few dozen samples, so pad with empty records, which still contribute their headers.
    records += [
        _serialize_record(_Capture(page_id, None, "", None), date)
        for page_id in range(len(records), 64)
    ]
    return zstandard.train_dictionary(
        min(max_bytes, sum(map(len, records)) // 10), records, k=512, d=8
    ).as_bytes()


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    folder_uri: str,
    dictionary: bytes,
    date: str,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_file_system(folder_uri)
    fs.create_dir(folder)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    captures = (
        _Capture(**row)
        for batch in batches
        for span in iter_slices(batch["html"])
        for row in batch[span].to_pylist()
    )
    frames = (
        compressor.compress(_serialize_record(capture, date)) for capture in captures
    )
    for first_frame in frames:
        file_name = f"{uuid.uuid4().hex}.warc.zst"
        n_records = 0
        temp_path = posixpath.join(folder, f".{file_name}")
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            size = stream.write(
                struct.pack(_FRAME_HEADER, _DICTIONARY_FRAME_MAGIC, len(dictionary))
                + dictionary
            )
            for frame in itertools.chain([first_frame], frames):
                size += stream.write(frame)
                n_records += 1
                if size >= archive_bytes:
                    break
        fs.move(temp_path, posixpath.join(folder, file_name))
        yield pa.record_batch(
            [[file_name], [n_records], [size]], schema=_MANIFEST_SCHEMA
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    archive_bytes: int = 128 * 2**20,
    sample_pages: int = 2000,
    dictionary_bytes: int = 110 * 2**10,
) -> DataFrame:
    """Write each page's `page_id`, `url` and `html` to WARC files in a new `folder` and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is stored as a response record
    and the others as revisit records referencing it. The dictionary is trained on at most `sample_pages` records.
    Archives are written to `folder/files`. The manifest is a Parquet table at `folder` that lists only archives from
    successful tasks, so failed or retried tasks do not duplicate records.

    Each row produces one record. Null HTML is stored as empty, a null URL becomes `about:blank`, and duplicate rows
    get the same record type. Pages with a null ID are never referenced. Other columns are ignored, and empty input
    produces no archives.
    """
    spark = pages.sparkSession
    use_small_batches(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_id = F.col("page_id")
    pages = pages.select(
        page_id.cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    digest = F.when(
        F.octet_length("html") >= min_revisit_bytes, F.unhex(F.sha2("html", 256))
    )
    write = partial(
        _write_partition,
        folder_uri=resolve_task_uri(spark, subpath(folder, "files")),
        dictionary=_train_zstd_dictionary(pages, date, sample_pages, dictionary_bytes),
        date=date,
        archive_bytes=archive_bytes,
    )
    with scratch_scope():
        hashed = pages.withColumn("digest", digest)
        payloads = hashed.groupBy("digest").agg(
            F.min(page_id).alias("original"), F.count("digest").alias("copies")
        )
        originals = materialize(
            payloads.where("copies > 1").drop("copies"), "originals"
        )
        captures = join_lookup(
            hashed, originals, ["digest"], ["page_id"], "left"
        ).select(*pages.columns, F.nullif("original", page_id).alias("refers_to"))
        captures.mapInArrow(write, from_arrow_schema(_MANIFEST_SCHEMA)).write.parquet(
            folder
        )
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(folder)


def _decompress_records(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the file offset and decompressed bytes of each record in an archive."""
    magic, length = struct.unpack(
        _FRAME_HEADER, stream.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != _DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(stream.read(length))
    )
    position = struct.calcsize(_FRAME_HEADER) + length
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decoder = decompressor.decompressobj()
        chunks = []
        offset = position
        while not decoder.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            chunks.append(decoder.decompress(buffer))
            position += len(buffer) - len(decoder.unused_data)
            buffer = decoder.unused_data
        yield offset, b"".join(chunks)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _read_partition(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_file_system(folder_uri)
    rows, buffered_bytes = [], 0
    for file_name in (
        file_name for batch in batches for file_name in batch["file_name"].to_pylist()
    ):
        with fs.open_input_stream(
            posixpath.join(folder, file_name), compression=None, buffer_size=2**20
        ) as stream:
            for offset, record in _decompress_records(stream):
                rows.append(
                    _parse_record(record) | {"file_name": file_name, "offset": offset}
                )
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, folder: str, bytes_per_task: int = 128 * 2**20
) -> DataFrame:
    """Read the records written to `folder` by `write_archives`, including each record's `file_name` and `offset`.

    `payload_bytes` and `payload_digest` describe the full payload. For revisit records, `payload` is null and
    `refers_to` is the `page_id` of the response that contains it. A corrupt archive fails the read.
    """
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(folder)
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        (manifest.agg(F.sum("size")).first()[0] or 0) // bytes_per_task,
    )
    read = partial(
        _read_partition, folder_uri=resolve_task_uri(spark, subpath(folder, "files"))
    )
    return (
        manifest.select("file_name")
        .repartition(n_tasks)
        .mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
    )
