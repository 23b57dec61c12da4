import hashlib
from collections import Counter

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from ledgerkit.llm.warc import read_archives, write_archives
from ledgerkit.sources.tables import read_table

SCHEMA = "page_id long, url string, html string"


def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path, as_on_a_cluster):
    # Synthetic pages: at the deduplication minimum (100 bytes, 50 characters), one byte below it, and a WARC-like payload.
    min_size = "é" * 50
    undersized = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 90_000
    pages = [
        (9, min_size, 4),
        (4, min_size, None),
        (4, min_size, None),
        (None, min_size, 4),
        (5, undersized, None),
    ]
    pages += [
        (6, undersized, None),
        (7, None, None),
        (8, "", None),
        (10, warc_like, None),
        (11, warc_like, 10),
    ]
    pages_df = spark.createDataFrame(
        [
            (page_id, None if page_id else "a b\r\nX: y", html)
            for page_id, html, _ in pages
        ],
        SCHEMA,
    )
    write_archives(
        pages_df.selectExpr("*", "0 digest", "0 refers_to"), str(tmp_path / "out")
    )

    rows = (
        read_archives(spark, str(tmp_path / "out"))
        .drop("file_name", "offset")
        .collect()
    )
    expected = Counter()
    for page_id, html, original_id in pages:
        payload = (html or "").encode()
        url = "about:blank" if page_id else "a%20b%0D%0AX:%20y"
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected[
            page_id,
            url,
            record_type,
            original_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            stored_payload,
        ] += 1
    assert Counter(map(tuple, rows)) == expected


def test_each_record_decompresses_independently_with_archive_dictionary(
    spark, samples, tmp_path
):
    pages_df = read_table(spark, str(samples / "sf0.01"), "pages")
    output_dir = tmp_path / "out"
    assert write_archives(pages_df, str(output_dir), archive_bytes=150_000).count() > 1
    (output_dir / "files" / "left-by-a-lost-task.warc.zst").write_bytes(b"not listed")
    rows = read_archives(spark, str(output_dir)).join(pages_df, "page_id").collect()
    bytes_saved = 0
    assert len(rows) == pages_df.count()
    for row in rows:
        archive = (output_dir / "files" / row.file_name).read_bytes()
        assert archive[:4] == bytes.fromhex("5d2a4d18")
        dictionary = zstandard.ZstdCompressionDict(
            archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        record = decompressor.decompress(archive[row.offset :])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.html.encode() + b"\r\n\r\n"
        )
        bytes_saved += len(zstandard.compress(record)) - (
            len(archive) - row.offset - len(decompressor.unused_data)
        )
    assert bytes_saved > 300 * len(rows)


def test_read_rejects_truncated_archive_and_write_rejects_existing_path(
    spark, tmp_path
):
    pages_df = spark.createDataFrame([(1, "u", "page")], SCHEMA)
    output_dir = tmp_path / "out"
    archive_path = (
        output_dir
        / "files"
        / write_archives(pages_df, str(output_dir)).first().file_name
    )
    archive_path.write_bytes(archive_path.read_bytes()[:-3])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(spark, str(output_dir)).collect()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archives(pages_df, str(output_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).isEmpty()
