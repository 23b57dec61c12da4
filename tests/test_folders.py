"""Tests for recursive file reads on local and mounted file systems, using synthetic files."""

from pathlib import Path

import pyarrow as pa
import pytest

from ledgerkit.formats import folders
from ledgerkit.paths import UnreachablePathError
from ledgerkit.plans.workbooks import (
    report_documents,
    scan_workbooks,
    validate_workbooks,
)
from ledgerkit.sources.folders import FileTree
from tests.support.comparing import assert_same_rows
from tests.support.xlsx import revenue_workbook

VISIBLE = [
    "a.xlsx",
    "x/B.XLSX",
    "x/y/z/deep 100%.xlsx",
    "year=2024/東 [1].xlsx",
    "folder.xlsx/inner.xlsx",
]
SKIPPED = [
    "_a.xlsx",
    "_k=v.xlsx",
    "x/.b.xlsx",
    ".old/c.xlsx",
    "_metadata/d.xlsx",
    "w._COPYING_/e.xlsx",
]


def write_tree(root: Path, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


@pytest.mark.parametrize("way", ["plain", "in a mount", "above the mounts"])
def test_reads_each_file_once_with_content_and_metadata(spark, tmp_path, mounted, way):
    contents = {name: name.encode() for name in VISIBLE + SKIPPED} | {
        "x/empty.xlsx": b""
    }
    inbox = "inbox [é] {1}"
    write_tree(tmp_path / inbox, contents | {"notes.txt": b"other", "_notes.txt": b""})
    inbox_paths = {"plain": f"{tmp_path}/{inbox}", "in a mount": f"{mounted}/{inbox}/"}
    folder = inbox_paths.get(way, mounted.removesuffix("data"))
    files = (
        FileTree(spark, folder, ".xlsx")
        .read()
        .selectExpr("*", "unix_millis(modificationTime) ms")
        .collect()
    )
    actual = [
        (file.path.partition(f"{inbox}/")[2], bytes(file.content), file.length, file.ms)
        for file in files
    ]
    mtimes = {
        name: (tmp_path / inbox / name).stat().st_mtime_ns // 10**6 for name in contents
    }
    assert sorted(actual) == sorted(
        (name, content, len(content), mtimes[name])
        for name, content in contents.items()
    )


@pytest.mark.parametrize("way", ["plain", "above the mounts"])
def test_ignores_files_deleted_after_listing(
    spark, tmp_path, mounted, monkeypatch, way
):
    write_tree(
        tmp_path,
        {
            "a.xlsx": b"a",
            "_b.xlsx": b"b",
            "taken back.xlsx": b"c",
            ".uploading.xlsx": b"d",
        },
    )
    original_listing = FileTree.listing

    def list_then_delete_files(tree):
        listing = original_listing(tree)
        for name in ("taken back.xlsx", ".uploading.xlsx"):
            (tmp_path / name).unlink()
        return listing

    monkeypatch.setattr(FileTree, "listing", list_then_delete_files)
    folder = str(tmp_path) if way == "plain" else mounted.removesuffix("data")
    assert_same_rows(
        FileTree(spark, folder, ".xlsx").read().select("content"), [(b"a",), (b"b",)]
    )


def test_reads_hidden_root_and_file_name_with_colon(spark, tmp_path):
    write_tree(tmp_path / "_inbox", {"a.xlsx": b"a", "q1: b.xlsx": b"b"})
    assert_same_rows(
        FileTree(spark, str(tmp_path / "_inbox"), ".xlsx").read().select("content"),
        [(b"a",), (b"b",)],
    )


def test_visible_files_use_only_the_native_binary_file_reader(spark, tmp_path, capsys):
    write_tree(tmp_path, dict.fromkeys(VISIBLE, b"content"))
    FileTree(spark, str(tmp_path), ".xlsx").read().explain()
    plan = capsys.readouterr().out
    assert (
        "FileScan binaryFile" in plan and "Arrow" not in plan and "Exchange" not in plan
    )


def test_traversal_is_breadth_first_and_distributed_across_tasks(spark, tmp_path):
    write_tree(
        tmp_path,
        {
            f"{company}/{month}/a.xlsx": b""
            for company in range(40)
            for month in range(5)
        },
    )
    levels = list(FileTree(spark, str(tmp_path), ".xlsx").levels())
    assert [level.count() for level in levels] == [40, 200, 200]
    for level in levels[1:]:
        rows_per_task = [
            count for _, count in level.groupBy("_metadata.file_name").count().collect()
        ]
        assert len(rows_per_task) > 1 and max(rows_per_task) < 100


def test_large_folder_is_listed_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_ENTRIES_PER_BATCH", 10)
    write_tree(tmp_path, {f"{i}.xlsx": b"" for i in range(25)})
    parents = [pa.record_batch({"name": ["", "vanished"]})]
    batches = folders.list_children(
        parents, folders.ArrowFolder(tmp_path.as_uri()), ".xlsx"
    )
    assert [len(batch) for batch in batches] == [10, 10, 5]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="there is no folder"):
        scan_workbooks(spark, str(tmp_path / "mistyped"))


def test_reads_workbooks_and_writes_documents_on_a_mount(spark, tmp_path, mounted):
    valid_workbook = revenue_workbook({"Jan/24": 1})
    write_tree(
        tmp_path / "inbox",
        {"acme.xlsx": valid_workbook, "_beta.xlsx": valid_workbook, "empty.xlsx": b""},
    )
    verdicts = validate_workbooks(spark, f"{mounted}/inbox").select("entity", "verdict")
    assert_same_rows(
        verdicts, [("acme", "ok"), ("_beta", "ok"), ("empty", "unreadable")]
    )
    report_documents(spark, f"{mounted}/inbox", f"{mounted}/out put")
    assert sorted(file.name for file in (tmp_path / "out put").rglob("*.pdf")) == [
        "%5Fbeta.pdf",
        "acme.pdf",
    ]


def test_fails_fast_when_tasks_cannot_write_to_output_folder(spark, mounted):
    with pytest.raises(
        UnreachablePathError, match="Python tasks cannot open viewfs://"
    ):
        report_documents(spark, "never looked at", mounted.removesuffix("data"))


@pytest.mark.parametrize("way", ["read", "read_listed"])
def test_small_files_are_packed_into_one_partition_per_core(spark, tmp_path, way):
    cores = spark.sparkContext.defaultParallelism
    contents = {f"{i}.xlsx": str(i).encode() for i in range(200 * cores)}
    write_tree(tmp_path, contents)
    files = getattr(FileTree(spark, str(tmp_path), ".xlsx"), way)()
    assert files.rdd.getNumPartitions() == cores
    assert_same_rows(
        files.select("content"), [(content,) for content in contents.values()]
    )
