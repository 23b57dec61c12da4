"""Tests for incremental batch jobs with out-of-order input, replayed input and interrupted runs."""

from pathlib import Path

from ledgerkit.jobs.ledger_refresh import RestatedActuals, add_bookings
from ledgerkit.jobs.workbook_refresh import (
    FileLog,
    extend_history,
    refresh_current_actuals,
)
from tests.support.comparing import assert_same_rows
from tests.support.stops import stopping_at
from tests.support.tables import day, workbook_row, line, restatement, table
from tests.support.xlsx import revenue_workbook, template_sheets, xlsx

OLDER = workbook_row(
    2, revenue_workbook({"Jan/24": 1, "Feb/24": 2}, unit="Closed"), saved="2024-03-01"
)
NEWER = workbook_row(
    1, revenue_workbook({"Feb/24": 20, "Mar/24": 30}), saved="2024-04-01"
)
INVALID = workbook_row(3, None, saved="2024-05-01")


def test_refresh_resumes_after_failure_and_skips_processed_files(spark, out):
    with stopping_at(FileLog, "add"):
        refresh_current_actuals(table(spark, "workbooks", [NEWER]), out)
    refresh_current_actuals(table(spark, "workbooks", [NEWER, INVALID]), out)
    modified_workbook = (*NEWER[:-1], revenue_workbook({"Dec/24": 999}))
    actuals = refresh_current_actuals(
        table(spark, "workbooks", [modified_workbook, OLDER, INVALID]), out
    )

    assert_same_rows(actuals.select("value", "workbook_id"), [(20, 1), (30, 1)])
    log = FileLog(out, "actuals_files").read()
    assert_same_rows(
        log.select("workbook_id", "verdict"), [(1, "ok"), (2, "ok"), (3, "unreadable")]
    )


def test_uncommitted_task_output_does_not_duplicate_log_entries(spark, out):
    log = FileLog(out, "files")
    files = table(spark, "workbooks", [INVALID]).selectExpr(
        "*", "'unreadable' AS verdict", "'empty' AS damage"
    )
    log.add(files)
    # Simulate an interrupted write: move the file back to where task output is staged until the job commits.
    (part_file,) = Path(out.path("files")).rglob("*.parquet")
    staging_dir = (
        part_file.parent / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    part_file.rename(staging_dir / part_file.name)
    log.add(files)
    assert log.read().count() == 1


def test_newer_workbook_without_facts_clears_company_actuals(spark, out):
    assert refresh_current_actuals(table(spark, "workbooks", [OLDER]), out).count() == 2
    empty_workbook = workbook_row(
        9, xlsx(template_sheets(["Jan/24"], [])), saved="2024-09-01"
    )
    assert refresh_current_actuals(
        table(spark, "workbooks", [empty_workbook]), out
    ).isEmpty()


def test_history_retains_months_from_older_workbooks_and_recovers_from_failure(
    spark, out
):
    with stopping_at(FileLog, "add"):
        extend_history(table(spark, "workbooks", [NEWER]), out)
    history = extend_history(table(spark, "workbooks", [NEWER, OLDER]), out)
    assert_same_rows(
        history.select("date", "value"),
        [(day("2024-01"), 1), (day("2024-02"), 20), (day("2024-03"), 30)],
    )


def test_late_bookings_update_their_month_and_replays_are_idempotent(spark, out):
    lines = [
        line("2024-01-10", 10),
        line("2024-01-10", 7, entity="other"),
        line("2024-02-10", 20),
    ]
    first_batch = table(spark, "ledger", lines)
    add_bookings(first_batch, 1, out)
    add_bookings(table(spark, "ledger", []), 2, out)
    add_bookings(table(spark, "ledger", [line("2024-01-31", 4, "COGS")]), 3, out)
    assert_same_rows(
        add_bookings(first_batch, 1, out).select("ebitda", "last_batch"),
        [(6, 3), (7, 1), (20, 1)],
    )


def test_restatements_upsert_and_delete_regardless_of_arrival_order(spark, out):
    ledger = table(
        spark,
        "ledger",
        [
            line("2024-01-05", 1),
            line("2024-02-05", 2, unit=None),
            line("2024-03-05", 3),
        ],
    )
    latest_restatements = [
        restatement(5, "2024-02-29", 20, "2024-06-01", unit=None),
        restatement(6, "2024-03-01", 30, "2024-06-01", withdrawn=True),
        restatement(7, "2024-04-15", None, "2024-06-01"),
    ]
    stale_restatements = [
        restatement(9, "2024-03-31", 99, "2024-05-01"),
        restatement(4, "2024-02-01", 99, "2024-06-01", unit=None),
    ]
    actuals = RestatedActuals(out)
    actuals.restate(table(spark, "restatements", latest_restatements))
    actuals.load(ledger)
    actuals.restate(table(spark, "restatements", stale_restatements))
    actuals.restate(table(spark, "restatements", latest_restatements[:1]))
    assert_same_rows(
        actuals.read().select("value", "restatement_id"), [(1, None), (20, 5), (0, 7)]
    )


def test_reloading_one_company_leaves_the_others_unchanged(spark, out):
    actuals = RestatedActuals(out, buckets=1)
    actuals.load(
        table(
            spark,
            "ledger",
            [line("2024-01", 1, unit="Closed"), line("2024-01", 2, entity="other")],
        )
    )
    actuals.load(table(spark, "ledger", [line("2024-01", 3)]))
    assert_same_rows(
        actuals.read().select("entity", "value"), [("acme", 3), ("other", 2)]
    )
