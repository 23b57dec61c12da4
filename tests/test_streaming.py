"""Tests for streaming jobs that are interrupted during or between batches and restarted as new files arrive."""

import os

import pytest

from ledgerkit.commands import watch_workbooks
from ledgerkit.paths import ClusterPath
from ledgerkit.plans import streams
from ledgerkit.sinks.merging import MergedTable
from ledgerkit.sources.workbooks import watch_workbook_folder
from ledgerkit.streaming.feeds import await_all, replay_table, read_table_stream
from ledgerkit.streaming.ledger import (
    ingest_lines,
    get_control_totals,
    pnl_table,
    budget_progress_table,
    track_budget,
    track_pnl,
)
from ledgerkit.streaming.restatements import overrides_table, track_overrides
from ledgerkit.streaming.workbooks import kpi_table, track_kpis
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.stops import stopping_at
from tests.support.tables import (
    day,
    workbook_row,
    line,
    money,
    restatement,
    table,
    write_file,
    write_folder,
)
from tests.support.xlsx import revenue_workbook


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes rows to a new inbox file and returns a stream reading one file per batch."""
    inbox = tmp_path / "inbox"

    def add_file(table_name, rows):
        write_file(inbox / f"{len(list(inbox.glob('*')))}.parquet", table_name, rows)
        return read_table_stream(spark, str(inbox), table_name, files_per_batch=1)

    return add_file


def test_lines_are_ingested_exactly_once_and_unchanged(spark, out, arrive):
    duplicate_line = line("2024-01-05", 3, memo="twice in the source")
    await_all(
        ingest_lines(arrive("ledger", [duplicate_line, line(None, 1, None)]), out)
    )
    await_all(
        ingest_lines(
            arrive("ledger", [duplicate_line, line("2020-01-05", None, None)]), out
        )
    )
    assert_same_rows(spark.read.parquet(out.path("ledger")), [duplicate_line] * 2)
    expected = [
        (day("2024-01"), "accepted", 2, 6),
        (None, "no_date", 1, 1),
        (day("2020-01"), "no_account", 1, 0),
    ]
    assert_same_rows(get_control_totals(out).drop("entity"), expected)


def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, out, awkward_dir):
    queries = ingest_lines(replay_table(awkward_dir, "ledger", out), out)
    await_all(queries)
    assert [len(query.recentProgress) for query in queries] == [3, 3]
    first_run_totals = collect_rows(get_control_totals(out))
    assert_same_rows(
        streams.stream_ledger_ingest(spark, awkward_dir, out.folder), first_run_totals
    )


def test_pnl_is_up_to_date_after_each_batch_and_after_interruption(out, arrive):
    await_all([track_pnl(arrive("ledger", [line("2024-05-01", 10)]), out)])
    assert_same_rows(pnl_table(out).read().select("revenue"), [(10,)])

    ledger_stream = arrive("ledger", [line("2024-05-31", 5), line("2019-01-01", 1)])
    with stopping_at(ClusterPath, "move_to", call=2):
        await_all([track_pnl(ledger_stream, out)])
    await_all([track_pnl(ledger_stream, out)])
    assert_same_rows(
        pnl_table(out).read().select("date", "revenue"),
        [(day("2024-05"), 15), (day("2019-01"), 1)],
    )


def test_budget_progress_advances_to_new_year_and_never_reverts(spark, out, arrive):
    budgets = table(spark, "budgets", [("acme", None, "Revenue", money(120))])

    def ingest_and_read_progress(*lines):
        await_all([track_budget(arrive("ledger", lines), budgets, out)])
        return collect_rows(
            budget_progress_table(out)
            .read()
            .select("month", "months_present", "ytd_revenue", "rev_vs_budget")
        )

    assert ingest_and_read_progress(line("2023-12-01", 15)) == [
        (day("2023-12"), 1, 15, 0.5)
    ]
    assert ingest_and_read_progress(line("2024-03-01", 10)) == [
        (day("2024-03"), 1, 10, 0.0)
    ]
    assert ingest_and_read_progress(line("2023-11-01", 99)) == [
        (day("2024-03"), 1, 10, 0.0)
    ]
    assert ingest_and_read_progress(line("2024-01-01", 1, "COGS")) == [
        (day("2024-03"), 2, 10, -0.5)
    ]


def test_withdrawn_override_stays_deleted_after_late_updates(out, arrive):
    def ingest_and_read_overrides(*rows):
        await_all([track_overrides(arrive("restatements", rows), out)])
        return collect_rows(
            overrides_table(out).read().select("restatement_id", "value")
        )

    original = restatement(2, "2024-01-31", 10, "2024-02-02", unit=None)
    assert ingest_and_read_overrides(original) == [(2, 10)]
    assert (
        ingest_and_read_overrides(
            restatement(1, "2024-01-01", None, "2024-02-03", withdrawn=True, unit=None)
        )
        == []
    )
    assert (
        ingest_and_read_overrides(
            original, restatement(3, "2024-01-15", 30, "2024-02-01", unit=None)
        )
        == []
    )


def test_stale_and_invalid_workbooks_do_not_overwrite_kpis(spark, out, tmp_path):
    def write_workbook(folder, content, saved_at):
        path = tmp_path / "inbox" / folder / "acme.xlsx"
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (saved_at, saved_at))

    def process_available_files():
        await_all(
            [track_kpis(watch_workbook_folder(spark, str(tmp_path / "inbox")), out)]
        )

    write_workbook("first", revenue_workbook({"Feb/24": 20}), saved_at=1_710_000_000)
    write_workbook(
        "faulty", b"made up for the test: not a workbook", saved_at=1_720_000_000
    )
    with stopping_at(MergedTable, "merge"):
        process_available_files()
    write_workbook("older", revenue_workbook({"Jan/24": 10}), saved_at=1_600_000_000)
    write_workbook("faulty too", b"made up as well", saved_at=1_600_000_000)
    process_available_files()
    assert_same_rows(
        kpi_table(out).read().select("entity", "month", "revenue"),
        [("acme", day("2024-02"), 20)],
    )
    assert_same_rows(
        spark.read.parquet(out.path("rejected")).select("verdict"),
        [("unreadable",)] * 2,
    )


def test_watch_workbooks_processes_hidden_and_empty_files(spark, out, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "_acme.xlsx").write_bytes(revenue_workbook({"Jan/24": 10}))
    (tmp_path / "inbox" / "empty.xlsx").touch()
    watch_workbooks(spark, str(tmp_path / "inbox"), out.folder)
    assert_same_rows(kpi_table(out).read().select("entity", "revenue"), [("_acme", 10)])
    assert_same_rows(
        spark.read.parquet(out.path("rejected")).select("entity", "verdict"),
        [("empty", "unreadable")],
    )


NEW_ROWS = {
    "ledger": lambda n: line("2024-01-05", n, entity=f"company-{n}"),
    "restatements": lambda n: restatement(
        n, "2024-01-05", n, "2024-02-01", entity=f"company-{n}"
    ),
    "workbooks": lambda n: workbook_row(
        n, revenue_workbook({"Jan/24": n}), f"company-{n}"
    ),
}


@pytest.mark.parametrize(
    ("query", "source", "amount"),
    [
        (streams.stream_ledger_ingest, "ledger", "total"),
        (streams.stream_pnl_by_month, "ledger", "revenue"),
        (streams.stream_revenue_vs_budget, "ledger", "ytd_revenue"),
        (streams.stream_restatements, "restatements", "value"),
        (streams.stream_workbook_refresh, "workbooks", "revenue"),
    ],
)
def test_rerun_picks_up_new_source_files(spark, out, tmp_path, query, source, amount):
    data_dir = write_folder(tmp_path / "data", budgets=[])
    for new_ids in ([1], [2], [3, 4]):
        for n in new_ids:
            write_file(
                tmp_path / "data" / f"{source}.parquet" / f"{n}.parquet",
                source,
                [NEW_ROWS[source](n)],
            )
        assert_same_rows(
            query(spark, data_dir, out.folder).select(amount),
            [(n + 1,) for n in range(new_ids[-1])],
        )


def test_replay_rejects_overwritten_source_file(out, tmp_path):
    replay_table(write_folder(tmp_path, ledger=[line("2024-01", 1)]), "ledger", out)
    with pytest.raises(FileExistsError, match="use another output folder"):
        replay_table(
            write_folder(tmp_path, ledger=[line("2024-01", 1), line("2024-02", 2)]),
            "ledger",
            out,
        )
