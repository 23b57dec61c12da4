"""Tests for atomic publishing: readers always see one complete release, old or new, even if a refresh is interrupted."""

import datetime as dt
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ledgerkit.cli import main
from ledgerkit.commands import (
    compare_releases,
    list_releases,
    release,
    released_table,
    verify_release,
)
from ledgerkit.jobs.releasing import (
    IncompleteReleaseError,
    publish_release,
    get_release_history,
)
from ledgerkit.jobs.reporting import report_from_ledger
from ledgerkit.paths import ClusterPath
from ledgerkit.plans.workbooks import publish_report_releases, release_revisions
from ledgerkit.sinks import releases as release_store
from ledgerkit.sinks.files import files_folder
from ledgerkit.sinks.releases import ReleaseStore
from ledgerkit.sinks.tables import Output
from ledgerkit.sources import deliveries
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.pdf import parse_pdf_pages
from tests.support.stops import stopping_at
from tests.support.tables import day, workbook_row, line, money, table, write_folder
from tests.support.workbook_model import current, read_reference_workbooks
from tests.support.xlsx import revenue_workbook

STEPS = [(Output, "write", call) for call in (1, 2, 3)]
STEPS += [
    *((ClusterPath, "write_text", call) for call in (1, 2, 5)),
    (ClusterPath, "move_to", 1),
]


def report(out, revenue, budgets=None):
    ledger = table(out.spark, "ledger", [line("2024-01-31", revenue)])
    return report_from_ledger(ledger, budgets or table(out.spark, "budgets", []), out)


def read_live_revenues(out):
    live_release = ReleaseStore(out).get()
    return [
        live_release.read(name).first().revenue for name in ("pnl", "units", "kpis")
    ]


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("step", STEPS, ids=lambda step: f"{step[1]}-{step[2]}")
def test_interruption_at_any_step_keeps_previous_report_until_rerun(out, step):
    report(out, 1)
    with stopping_at(*step):
        report(out, 2)
    assert read_live_revenues(out) == [1, 1, 1]
    report(out, 3)
    assert read_live_revenues(out) == [3, 3, 3]
    assert len(list(Path(out.folder).rglob("_SUCCESS"))) == 3


def test_input_failure_mid_job_keeps_previous_report(spark, out):
    report(out, 1)
    budgets = table(
        spark, "budgets", [("acme", "Retail", "Revenue", money(1))]
    ).repartition(1)
    with pytest.raises(Exception, match="made-up fault"):
        report(
            out,
            2,
            budgets.withColumn(
                "budget", F.raise_error("made-up fault").cast("decimal(20,4)")
            ),
        )
    assert read_live_revenues(out) == [1, 1, 1]


def publish_number(out, value):
    with ReleaseStore(out).replacing("numbers") as draft:
        draft.write("value", out.spark.range(value, value + 1))


def test_release_is_not_visible_until_committed(spark, out):
    with pytest.raises(LookupError, match="no release yet"):
        ReleaseStore(out).get()
    publish_number(out, 1)
    with ReleaseStore(out).replacing("numbers") as draft:
        draft.write("value", spark.range(2, 3))
        assert collect_rows(ReleaseStore(out).get().read("value")) == [(1,)]
    assert collect_rows(ReleaseStore(out).get().read("value")) == [(2,)]


def test_separate_runs_alternate_between_two_folders_and_keep_previous_release(
    out, monkeypatch
):
    pinned_releases = []
    for value in (1, 2, 3):
        monkeypatch.setattr(release_store, "_made_here", {})
        publish_number(out, value)
        pinned_releases.append(ReleaseStore(out).get())
    assert len(list(Path(out.folder).rglob("_SUCCESS"))) == 2
    assert [collect_rows(entry.read("value")) for entry in pinned_releases[1:]] == [
        [(2,)],
        [(3,)],
    ]
    with pytest.raises(LookupError, match="release 1 has been replaced"):
        pinned_releases[0].read("value")


def test_first_concurrent_publisher_to_commit_wins(spark, out):
    with pytest.raises(FileExistsError, match="another job"), ReleaseStore(out).adding(
        "numbers"
    ) as slow_draft:
        slow_draft.write("value", spark.range(1))
        with ReleaseStore(out).adding("numbers") as fast_draft:
            fast_draft.write("value", spark.range(7, 8))
    assert (
        ReleaseStore(out).numbers(),
        collect_rows(ReleaseStore(out).get().read("value")),
    ) == ([1], [(7,)])


def test_rejects_output_folder_owned_by_another_job(out):
    publish_number(out, 1)
    with pytest.raises(FileExistsError, match="use another output folder"):
        report(out, 2)


INITIAL_WORKBOOKS = [
    workbook_row(1, revenue_workbook({"Jan/24": 10}), "acme"),
    workbook_row(2, revenue_workbook({"Jan/24": 20}), "beta"),
    workbook_row(3, revenue_workbook({"Jan/24": 30}), "resent"),
    workbook_row(4, b"made up: not a workbook", "late"),
]
LATER_WORKBOOKS = [
    workbook_row(
        5, revenue_workbook({"Jan/24": 10, "Feb/24": 1500}), "acme", "2025-09-10"
    ),
    workbook_row(6, None, "beta", "2025-09-10"),
    workbook_row(7, revenue_workbook({"Jan/24": 30}), "resent", "2025-09-10"),
    workbook_row(8, revenue_workbook({"Jan/24": 40}), "late", "2025-09-10"),
]
JAN, FEB = day("2024-01"), day("2024-02")
HISTORY = [
    (1, "acme", 1, JAN, 10, 10, None, 1, "new", False),
    (1, "beta", 2, JAN, 20, 20, None, 1, "new", False),
    (1, "resent", 3, JAN, 30, 30, None, 1, "new", False),
    (2, "acme", 5, FEB, 1500, 1500, None, 2, "updated", True),
    (2, "beta", 2, JAN, 20, 20, None, 1, "unchanged", True),
    (2, "resent", 7, JAN, 30, 30, None, 1, "updated", True),
    (2, "late", 8, JAN, 40, 40, None, 1, "new", True),
]


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Publish two releases, interrupting the second at commit. Snapshot the files of release 1, then resume."""
    folder = tmp_path_factory.mktemp("releases")
    data_dir = write_folder(
        folder / "data", workbooks=INITIAL_WORKBOOKS + LATER_WORKBOOKS
    )
    out = Output(spark, folder / "out")
    with stopping_at(ClusterPath, "move_to", call=2):
        publish_report_releases(spark, data_dir, out.folder)
    assert_same_rows(
        get_release_history(out), [(*row[:-1], True) for row in HISTORY[:3]]
    )
    first_release_files = snapshot_files(ReleaseStore(out).get().folder)
    publish_report_releases(spark, data_dir, out.folder)
    return data_dir, out, first_release_files


def test_resumed_refresh_publishes_exactly_once_and_preserves_earlier_release(
    spark, resumed
):
    data_dir, out, first_release_files = resumed
    assert_same_rows(publish_report_releases(spark, data_dir, out.folder), HISTORY)
    assert_same_rows(
        release(spark, data_dir, out.folder), [row[:-1] for row in HISTORY[3:]]
    )
    assert_same_rows(
        list_releases(spark, out.folder).select("release_no", "is_live"),
        [(1, False), (2, True)],
    )
    assert snapshot_files(ReleaseStore(out).get(1).folder) == first_release_files


@pytest.mark.parametrize(
    ("number", "revenue", "shown", "rejected"),
    [(1, 10, "$10k", [4]), (2, 1500, "$1,500k", [4, 6])],
)
def test_release_tables_dashboard_and_pdf_are_consistent(
    spark, resumed, number, revenue, shown, rejected
):
    out = resumed[1]
    for name in ("report/kpis", "dashboard/kpis"):
        kpis = released_table(spark, out.folder, name, number).where("entity = 'acme'")
        assert kpis.orderBy(F.desc("month")).first().revenue == revenue
    (page,) = parse_pdf_pages(
        Path(
            files_folder(ReleaseStore(out).get(number), "documents"), "acme.pdf"
        ).read_bytes()
    )
    assert shown in {text for *_, text in page}
    rejections = released_table(spark, out.folder, "report/rejected", number).select(
        "workbook_id", "verdict"
    )
    assert_same_rows(
        rejections, [(workbook_id, "unreadable") for workbook_id in rejected]
    )


@pytest.mark.parametrize("number", [0, 2, 4])
def test_rejects_duplicate_or_out_of_sequence_release_number(spark, resumed, number):
    with pytest.raises(ValueError, match="the next release is 3"):
        publish_release(
            table(spark, "workbooks", LATER_WORKBOOKS),
            table(spark, "companies", []),
            resumed[1],
            number,
        )


def test_rejects_release_exceeding_max_lost_despite_new_companies(
    spark, resumed, tmp_path
):
    out = Output(spark, shutil.copytree(resumed[1].folder, tmp_path / "copy"))
    new_workbook = workbook_row(9, revenue_workbook({"Jan/24": 50}), "newcomer")
    incomplete_dir = write_folder(
        tmp_path / "data", workbooks=[*INITIAL_WORKBOOKS, new_workbook]
    )
    files_before = snapshot_files(out.folder)
    with pytest.raises(
        IncompleteReleaseError,
        match="1 of the 4 companies in release 2 would be lost, such as 'late'",
    ):
        main(["release", incomplete_dir, out.folder, "--max-lost", "0.2"])
    assert snapshot_files(out.folder) == files_before
    published = release(spark, incomplete_dir, out.folder, max_lost=0.25).select(
        "release_no", "entity"
    )
    assert_same_rows(
        published, [(3, entity) for entity in ("acme", "beta", "resent", "newcomer")]
    )


def test_max_lost_must_be_a_fraction_not_a_percentage(spark, resumed):
    with pytest.raises(ValueError, match="a share from 0 to 1"):
        release(spark, resumed[0], resumed[1].folder, max_lost=5)


def test_compare_releases_reports_new_months_and_ignores_identical_resubmission(
    spark, resumed
):
    revenue = (
        compare_releases(spark, resumed[1].folder)
        .where("line = 'revenue'")
        .drop("line")
    )
    assert_same_rows(
        revenue,
        [
            (2, "acme", FEB, None, 1500, 1500, "added"),
            (2, "late", JAN, None, 40, 40, "added"),
        ],
    )
    first_release_counts = (
        compare_releases(spark, resumed[1].folder, 1).groupBy("change").count()
    )
    assert_same_rows(first_release_counts, [("added", 15)])


def test_copied_folder_passes_verification_and_rollback_survives_retry(
    spark, resumed, tmp_path
):
    data_dir = resumed[0]
    copy_dir = str(shutil.copytree(resumed[1].folder, tmp_path / "copy"))
    checksummed_pdfs = (
        released_table(spark, copy_dir, "checksums", 1)
        .where("name like '%.pdf'")
        .select("name")
    )
    assert_same_rows(
        checksummed_pdfs,
        [(f"documents/files/{entity}.pdf",) for entity in ("acme", "beta", "resent")],
    )
    assert collect_rows(verify_release(spark, copy_dir)) == []
    main(["restore_release", copy_dir, "1"])
    assert_same_rows(
        release(spark, data_dir, copy_dir), [(3, *row[1:-1]) for row in HISTORY[:3]]
    )
    releases = list_releases(spark, copy_dir).select(
        "release_no", "is_live", "restored_from"
    )
    assert_same_rows(releases, [(1, False, None), (2, False, None), (3, True, 1)])


@pytest.fixture(scope="module")
def sample_releases(tmp_path_factory):
    """Return an output folder shared by the sample-file queries, so the releases are published only once."""
    return str(tmp_path_factory.mktemp("sample-releases"))


def test_sample_releases_match_reference_model(spark, samples, sample_releases):
    data_dir = str(samples / "sf0.01")
    files = read_reference_workbooks(data_dir)
    expected = []
    previous_ids = {}
    for number, cutoff in enumerate([dt.datetime(2025, 9, 10), dt.datetime.max], 1):
        current_files = [
            file
            for file in current([file for file in files if file.saved_at < cutoff])
            if file.months
        ]
        for file in current_files:
            revenue, ebitda, *_, variance = file.kpis(file.months[-1])
            change = {None: "new", file.workbook_id: "unchanged"}.get(
                previous_ids.get(file.entity), "updated"
            )
            metrics = file.months[-1], revenue, ebitda, variance, len(file.months)
            expected.append(
                (number, file.entity, file.workbook_id, *metrics, change, number == 2)
            )
        previous_ids = {file.entity: file.workbook_id for file in current_files}
    assert_same_rows(
        publish_report_releases(spark, data_dir, sample_releases), expected
    )


def test_sample_revisions_match_reference_model(spark, samples, sample_releases):
    def get_statement_amounts(files):
        file_months = [
            (file, month) for file in current(files) for month in file.months
        ]
        return {
            (file.entity, month, line): amount
            for file, month in file_months
            for line, amount in file.statement(month)
        }

    data_dir, expected = str(samples / "sf0.01"), []
    files = read_reference_workbooks(data_dir)
    before = get_statement_amounts(
        [file for file in files if file.saved_at < dt.datetime(2025, 9, 10)]
    )
    after = get_statement_amounts(files)
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            change = "added" if old is None else "dropped" if new is None else "revised"
            expected.append((2, *key, old, new, (new or 0) - (old or 0), change))
    assert {row[-1] for row in expected} == {"added", "dropped", "revised"}
    assert_same_rows(release_revisions(spark, data_dir, sample_releases), expected)


def test_workbooks_are_decoded_once_across_releases_and_reruns(
    spark, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        deliveries, "decode", decode_spy := Mock(wraps=deliveries.decode)
    )
    data_dir = write_folder(
        tmp_path / "data", workbooks=INITIAL_WORKBOOKS + LATER_WORKBOOKS
    )
    for _ in range(2):
        revenue = release_revisions(spark, data_dir, out.folder).where(
            "line = 'revenue'"
        )
        assert_same_rows(
            revenue.select("entity", "date", "new_amount"),
            [("acme", FEB, 1500), ("late", JAN, 40)],
        )
        assert decode_spy.call_count == 1
