"""End-to-end tests from a small input workbook to the output tables, using hand-calculated expected values."""

from decimal import Decimal

import pytest

from ledgerkit import AccountRoles, SheetTemplate
from ledgerkit.jobs.reporting import prepare_dashboard, report_from_sheets
from ledgerkit.operators.kpis import kpi_basis, format_kpi_values, latest
from ledgerkit.schemas import ACTUALS, BUDGET
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import get_latest_valid_workbooks
from ledgerkit.sources.workbooks import read_workbooks
from tests.support.comparing import assert_same_rows
from tests.support.tables import day, workbook_row, table
from tests.support.xlsx import template_sheets, xlsx

DECEMBER = day("2023-12")
JANUARY = day("2024-01")
FEBRUARY = day("2024-02")
ROWS = [
    ["Retail", "Revenue", 1000, 1100, 1210],
    [None, "COGS", 600, 660, 700],
    [None, "Sales & Marketing", 100, 110, 120],
    [None, "G&A", 50, 50, 60],
    [None, "R&D", 0, None, "n/a"],
    [],
    ["Online", "Revenue", 500, 400, 590],
    [None, "COGS", 250, 240, 290],
    [None, "Sales & Marketing", 80, 70, 90],
    [None, "G&A", 30, 30, 30],
    [None, "R&D", 15, 10, 20],
    [None, "Interest", 9, 9, 9],
]
BUDGET_ROWS = [
    ("Retail", "Revenue", 12000),
    ("Online", "Revenue", 6000),
    ("Retail", "COGS", 7000),
]


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    (input_dir / "2024").mkdir()
    sheets = template_sheets(["Dec/23", "Jan/24", "Feb/24"], ROWS, BUDGET_ROWS)
    (input_dir / "2024" / "acme ltd.XLSX").write_bytes(xlsx(sheets))
    (input_dir / "faulty.xlsx").write_text("made up for the test: not a workbook")
    (input_dir / "readme.txt").write_text("not a delivery")
    return get_latest_valid_workbooks(read_workbooks(spark, str(input_dir)))


@pytest.fixture(scope="module")
def report(spark, delivery, tmp_path_factory):
    return report_from_sheets(
        delivery, Output(spark, tmp_path_factory.mktemp("report"))
    )


@pytest.fixture(scope="module")
def dashboard(spark, delivery, tmp_path_factory):
    out = Output(spark, tmp_path_factory.mktemp("dashboard"))
    return prepare_dashboard(delivery, table(spark, "companies", []), out)


def filter_february(df):
    month_col = "month" if "month" in df.columns else "date"
    return df.where(df[month_col] == FEBRUARY).drop("entity", month_col)


def test_loads_actuals_and_budget_and_rejects_unreadable_file(report):
    assert (report["actuals"].schema, report["budget"].schema) == (ACTUALS, BUDGET)
    assert report["actuals"].count() == 33
    assert_same_rows(report["budget"], [("acme ltd", *row) for row in BUDGET_ROWS])
    assert_same_rows(
        report["rejected"].select("entity", "verdict"), [("faulty", "unreadable")]
    )


def test_computes_monthly_pnl(report):
    expected = [
        (DECEMBER, 1500, 850, 650, 275, 375, 650 / 1500, 0.25),
        (JANUARY, 1500, 900, 600, 270, 330, 0.4, 0.22),
        (FEBRUARY, 1800, 990, 810, 320, 490, 0.45, 490 / 1800),
    ]
    assert_same_rows(report["pnl"].drop("entity"), expected)


def test_computes_business_unit_metrics(report):
    expected = [
        ("Retail", 1210, 330, 330 / 1210, 1),
        ("Online", 590, 160, 160 / 590, 2),
    ]
    assert_same_rows(filter_february(report["units"]), expected)


def test_computes_kpis(report, dashboard):
    expected = [
        (DECEMBER, 1500, 375, 650 / 1500, 0.25, None, None, 1500, 375, 0.0),
        (JANUARY, 1500, 330, 0.4, 0.22, 0.0, None, 1500, 330, 0.0),
        (FEBRUARY, 1800, 490, 0.45, 490 / 1800, 0.2, None, 3300, 820, 0.1),
    ]
    assert_same_rows(dashboard["kpis"].drop("entity", "month_label"), expected)
    assert_same_rows(report["kpis"].drop("entity"), expected[-1:])


def test_formats_kpi_values(report):
    formatted_df = format_kpi_values(latest(kpi_basis(report["pnl"], report["budget"])))
    expected = (
        "February 2024",
        "$1,800k",
        "$490k",
        "45.0%",
        "27.2%",
        "+20.0%",
        None,
        "+10.0%",
        "pos",
        "pos",
    )
    assert_same_rows(filter_february(formatted_df), [expected])


def test_builds_chart_tables(dashboard):
    expected_steps = [
        (1, "Revenue", "absolute", 1800, 1800, 1800),
        (2, "COGS", "relative", -990, -990, 810),
        (3, "Gross Profit", "total", 0, 810, 810),
        (4, "OpEx", "relative", -320, -320, 490),
        (5, "EBITDA", "total", 0, 490, 490),
    ]
    assert_same_rows(filter_february(dashboard["waterfall"]), expected_steps)
    assert_same_rows(
        filter_february(dashboard["budget_bars"]),
        [("Actual", 3300), ("Budget (prorated)", 3000)],
    )
    shares_df = filter_february(dashboard["units"]).select(
        "business_unit", "revenue_share"
    )
    assert_same_rows(shares_df, [("Retail", 1210 / 1800), ("Online", 590 / 1800)])


def test_preview_preserves_raw_values(dashboard):
    preview_df = (
        dashboard["preview"]
        .where("row_idx = 9")
        .select("heading", "field", "cell_text")
    )
    assert_same_rows(
        preview_df,
        [
            ("Account", "account", "R&D"),
            ("Dec/23", "Dec/23", "0"),
            ("Feb/24", "Feb/24", "n/a"),
        ],
    )


def test_supports_custom_template_and_account_roles(spark, out):
    template = SheetTemplate("GuV", 1, "Plan", 1, "Sparte", "Konto", "Jahresplan")
    roles = AccountRoles(revenue=("Umsatz", "Miete"), cogs=("Ware",), opex=())
    sheets = {
        "GuV": [
            ["Sparte", "Konto", "Jan/24"],
            ["Nord", "Umsatz", 0.1],
            [None, "Miete", 0.2],
            [None, "Ware", 0.15],
        ],
        "Plan": [["Sparte", "Konto", "Jahresplan"], ["Nord", "Umsatz", 1.8]],
    }
    workbooks_df = table(spark, "workbooks", [workbook_row(1, xlsx(sheets))])
    kpis_df = report_from_sheets(
        get_latest_valid_workbooks(workbooks_df, template), out, roles
    )["kpis"]
    assert_same_rows(
        kpis_df.select("revenue", "ebitda", "rev_vs_budget"),
        [(Decimal("0.3"), Decimal("0.15"), 1.0)],
    )
