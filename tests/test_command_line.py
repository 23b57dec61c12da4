import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerkit.cli import build_parser, main
from ledgerkit.plans.catalog import named_queries
from tests.support.comparing import assert_same_rows
from tests.support.tables import line, money, restatement, write_file, write_folder

LINES = [line("2024-01-05", 10), line("2024-02-05", 20)]
BUDGETS = [("acme", "Retail", "Revenue", money(120))]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that replaces `{}` with `tmp_path` and returns a Parquet reader for that directory."""

    def run_command(command):
        main([arg.format(tmp_path) for arg in command.split()])
        return lambda path: spark.read.parquet(str(tmp_path / path))

    return run_command


def test_cli_arguments_are_parsed_by_parameter_type():
    parse = build_parser().parse_args
    assert parse(["kpi_snapshot", "data", "--as-of", "2024-07"]).as_of == dt.date(
        2024, 7, 1
    )
    assert parse(["period_growth", "data", "--look-back", "3", "6"]).look_back == [3, 6]
    assert parse(
        ["budget_from_actuals", "data", "--cost-factor", "0.9"]
    ).cost_factor == Decimal("0.9")
    with pytest.raises(SystemExit):
        parse(["ledger_report", "data", "out", "--file-format", "xml"])


def test_every_named_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in named_queries() if f"| `{name}` |" not in docs] == []


def test_saved_model_classifies_new_accounts(run, tmp_path):
    opened_at = dt.datetime(2024, 1, 1)
    labels = [
        (1, "acme", "Takings", "revenue", opened_at),
        (2, "acme", "Rent", "opex", opened_at),
    ]
    write_folder(
        tmp_path,
        account_labels=labels,
        ledger=[line("2024-01-01", 1, "Shop rent"), line(None, 1, None)],
    )
    run("suggest_account_roles {} --out-dir {}/out")
    read_table = run(
        "classify_accounts {}/ledger.parquet {}/out/role_model --save {}/out"
    )
    assert_same_rows(read_table("out/classify_accounts"), [("Shop rent", "opex")])


def test_query_result_is_printed_or_saved(run, tmp_path, capsys):
    write_folder(tmp_path, ledger=LINES, budgets=BUDGETS)
    run("ledger_report {} {}/report --file-format csv --as-of 2024-01")
    assert "2024-01-01" in capsys.readouterr().out
    assert list((tmp_path / "report").glob("releases/*/units/*.csv"))
    read_table = run("pnl_by_unit {} --month 2024-01 --save {}/saved")
    assert_same_rows(read_table("saved/pnl_by_unit").select("revenue"), [(10,)])


def test_book_and_restate_process_single_batches(run, tmp_path):
    write_folder(
        tmp_path,
        ledger=LINES,
        restatements=[restatement(1, "2024-01-01", 7, "2024-02-01")],
    )
    run("book {}/ledger.parquet 1 {}/out")
    read_table = run("restate {}/restatements.parquet {}/out")
    assert_same_rows(read_table("out/pnl").select("revenue"), [(10,), (20,)])
    assert_same_rows(read_table("out/actuals").select("value"), [(7,)])


def test_watch_ledger_ingests_inbox_files(run, tmp_path):
    write_file(tmp_path / "inbox" / "first.parquet", "ledger", LINES)
    write_folder(tmp_path, budgets=BUDGETS)
    read_table = run("watch_ledger {}/inbox {}/out --budgets-path {}/budgets.parquet")
    assert read_table("out/ledger").count() == read_table("out/pnl").count() == 2
    assert_same_rows(
        read_table("out/revenue_vs_budget").select("rev_vs_budget"), [(0.5,)]
    )


def test_report_accepts_custom_account_roles(run, tmp_path):
    write_folder(
        tmp_path,
        ledger=[*LINES, line("2024-02-05", 70, "Turnover"), line("2024-02", 5, "COGS")],
        budgets=[],
    )
    run('ledger_report {} {}/report --roles {{"revenue":["Turnover"]}}')
    read_table = run("released_table {}/report kpis --save {}/saved")
    assert_same_rows(
        read_table("saved/released_table").select("revenue", "ebitda"), [(70, 65)]
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["report_bundle", "inbox", "--roles", '{"revenue": "Turnover"}']
        )


def test_rejects_budget_factor_that_requires_rounding(run, tmp_path):
    write_folder(tmp_path, ledger=LINES)
    with pytest.raises(ValueError, match="at most seven decimals"):
        run("budget_from_actuals {} --cost-factor 0.12345678")
