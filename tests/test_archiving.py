"""Tests for archiving every delivered workbook version, using synthetic files."""

import hashlib
import os
from pathlib import Path

import pytest

from ledgerkit.jobs.archiving import WorkbookArchive
from ledgerkit.paths import ClusterPath
from ledgerkit.plans.workbooks import archive_workbooks, validate_workbooks
from ledgerkit.sinks.tables import Output
from ledgerkit.sources import folders
from ledgerkit.sources.workbooks import read_workbooks
from tests.support.comparing import assert_same_rows
from tests.support.stops import stopping_at
from tests.support.xlsx import revenue_workbook

MAX_FILE_LENGTH_SETTING = "spark.sql.sources.binaryFile.maxLength"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def write_inbox_files(inbox: str, epoch_day: int, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        path = Path(inbox, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (epoch_day * 86_400, epoch_day * 86_400))


@pytest.mark.parametrize("sieve_slots", [2**20, 1])
def test_ingests_each_version_once(
    out, inbox, as_on_a_cluster, monkeypatch, sieve_slots
):
    monkeypatch.setattr(folders, "_MOST_SIEVE_SLOTS", sieve_slots)
    archive = WorkbookArchive(out)
    write_inbox_files(
        inbox,
        5,
        {"a.xlsx": b"one", "x/b.xlsx": b"one", "_c.xlsx": b"hidden", "d.xlsx": b""},
    )
    assert archive.take_in(inbox) == 4
    write_inbox_files(inbox, 6, {"a.xlsx": b"two", "_c.xlsx": b"again"})
    write_inbox_files(inbox, 1, {"late.xlsx": b"old"})
    assert archive.take_in(inbox) == 3
    assert archive.take_in(inbox) == 0
    first_batch = [
        ("a", b"one", 1),
        ("b", b"one", 1),
        ("_c", b"hidden", 1),
        ("d", b"", 1),
    ]
    second_batch = [("a", b"two", 2), ("_c", b"again", 2), ("late", b"old", 2)]
    assert_same_rows(
        archive.read().select("entity", "content", "intake"), first_batch + second_batch
    )
    assert sorted(os.listdir(out.path("workbooks.parquet"))) == ["intake=1", "intake=2"]


def test_does_not_reread_archived_files(spark, out, inbox):
    archive = WorkbookArchive(out)
    write_inbox_files(inbox, 1, {"a.xlsx": b"too long to be read again"})
    archive.take_in(inbox)
    write_inbox_files(inbox, 2, {"b.xlsx": b"short"})
    spark.conf.set(MAX_FILE_LENGTH_SETTING, 10)
    try:
        assert archive.take_in(inbox) == 1
        with pytest.raises(Exception, match="FAILED_READ_FILE|exceeds the max length"):
            read_workbooks(spark, inbox).collect()
    finally:
        spark.conf.unset(MAX_FILE_LENGTH_SETTING)


def test_valid_version_stays_current_after_corrupt_overwrite(spark, out, inbox):
    for epoch_day, content in enumerate([revenue_workbook({"Jan/24": 1}), b"cut off"]):
        write_inbox_files(inbox, epoch_day, {"acme.xlsx": content})
        archive_workbooks(spark, inbox, out.folder)
    validation_df = validate_workbooks(spark, out.folder).select(
        "entity", "verdict", "is_current"
    )
    assert_same_rows(
        validation_df, [("acme", "ok", True), ("acme", "unreadable", False)]
    )


def test_archive_matches_mounted_inbox_and_flags_resends(spark, inbox, mounted):
    write_inbox_files(inbox, 1, {"jan/acme.xlsx": b"same", "jan/beta.xlsx": b"same"})
    write_inbox_files(inbox, 2, {"feb/acme.xlsx": b"same"})
    log_df = archive_workbooks(spark, f"{mounted}/inbox", f"{mounted}/kept")
    original, beta, resent = log_df.orderBy("saved_at", "entity").collect()
    assert (original.resend_of, beta.resend_of, resent.resend_of) == (
        None,
        None,
        original.workbook_id,
    )
    assert (resent.size, resent.sha256) == (4, hashlib.sha256(b"same").hexdigest())
    archived, delivered = (
        sorted(read_workbooks(spark, f"{mounted}/{name}").collect())
        for name in ("kept", "inbox")
    )
    assert archived == delivered


def test_interrupted_ingestion_leaves_no_partial_output_and_can_be_retried(out, inbox):
    archive = WorkbookArchive(out)
    assert archive.take_in(inbox) == 0
    write_inbox_files(inbox, 1, {"a.xlsx": b"one"})
    with stopping_at(ClusterPath, "move_to"):
        archive.take_in(inbox)
    assert archive.read().isEmpty() and not os.listdir(out.path("_intakes"))
    assert archive.take_in(inbox) == 1


def test_ingestion_fails_when_concurrent_job_commits_first(out, inbox, monkeypatch):
    archive = WorkbookArchive(out)
    concurrent_archive = WorkbookArchive(out)
    write_inbox_files(inbox, 1, {"a.xlsx": b"one"})

    def write_with_concurrent_commit(data_dir, path):
        added = concurrent_archive._write_new(data_dir, path)
        concurrent_archive.take_in(data_dir)
        return added

    monkeypatch.setattr(archive, "_write_new", write_with_concurrent_commit)
    with pytest.raises(FileExistsError, match="another job"):
        archive.take_in(inbox)
    assert archive.read().count() == 1


def test_table_ingestion_is_idempotent(out, samples):
    archive = WorkbookArchive(out)
    data_dir = str(samples / "sf0.001")
    assert [archive.take_in(data_dir) for _ in range(2)] == [
        read_workbooks(out.spark, data_dir).count(),
        0,
    ]


def test_rejects_workbooks_table_not_owned_by_job(spark, tmp_path):
    (tmp_path / "workbooks.parquet").mkdir()
    with pytest.raises(FileExistsError, match="not a table that this job keeps"):
        WorkbookArchive(Output(spark, tmp_path))
