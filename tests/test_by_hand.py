"""Query tests on a small synthetic dataset, with expected results hand-computed from the intended behavior."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerkit import AccountRoles
from ledgerkit.commands import figures_known_on
from ledgerkit.plans.catalog import named_queries
from ledgerkit.sinks.files import files_folder
from ledgerkit.sinks.releases import ReleaseStore
from tests.support.comparing import assert_same_rows
from tests.support.tables import (
    day,
    workbook_row,
    line,
    money,
    restatement,
    write_folder,
)
from tests.support.xlsx import revenue_workbook, template_sheets, xlsx

DEC, JAN, FEB, MAR, JUN = map(
    day, ("2024-12", "2025-01", "2025-02", "2025-03", "2025-06")
)
LEDGER = [
    line("2024-12-31", 80, booked="2025-01-02"),
    line("2025-01-10", 100, booked="2025-01-10"),
    line("2025-01-11", 40, "COGS", booked="2025-02-20"),
    line("2025-01-12", 10, "g & a", booked="2025-01-12"),
    line("2025-03-01", 150, booked="2025-03-01"),
    line("2025-03-02", 50, unit="Online", booked="2025-03-01", memo="launch"),
    line("2025-03-03", 20, "R&D", unit=None, booked="2025-03-01"),
    line("2025-04-01", 999, None),
    line("2025-06-30", 30, "Turnover", entity="beta"),
]
BUDGETS = [
    ("acme", "Retail", "Revenue", money(2400)),
    ("acme", "Lab", "R&D", money(60)),
]
SHEET = [
    ["Business Unit", "Account", "Dec/24", "Jan/25", "Feb/25"],
    ["Retail", "Revenue", "80", "110", "5"],
]
BETA_SHEETS = template_sheets(
    ["Jan/25", "Mar/25"],
    [
        ["North", "Turnover", 10, 30],
        [None, "Revenue", 4, 1],
        [None, "Goods", 0, 6],
        ["East", "Revenue", 4, 2],
    ],
    [["North", "Turnover", 120], ["North", "Revenue", 999]],
)

DEC_FACTS = [("acme", DEC, "Retail", "Revenue", 80, 1)]
JAN_FACTS = [
    ("acme", JAN, "Retail", *entry, 1)
    for entry in [("Revenue", 100), ("COGS", 40), ("g & a", 10)]
]
MAR_FACTS = [
    ("acme", MAR, "Retail", "Revenue", 150, 1),
    ("acme", MAR, "Online", "Revenue", 50, 1),
    ("acme", MAR, None, "R&D", 20, 1),
]
STANDARD_TOTALS = {
    ("acme", DEC): (80, 0, 0, 0, 0),
    ("acme", JAN): (100, 40, 0, 0, 0),
    ("acme", MAR): (200, 0, 0, 0, 20),
    ("beta", JUN): (0, 0, 0, 0, 0),
}

EXPECTED_RESULTS = {
    "filter_month": JAN_FACTS,
    "filter_as_of": DEC_FACTS + JAN_FACTS,
    "filter_ytd": JAN_FACTS + MAR_FACTS,
    "filter_account": [("acme", "Retail", "Revenue", 2400)],
    "trend_series": [
        ("acme", DEC, 80, 80, 1),
        ("acme", JAN, 100, 60, 0.6),
        ("acme", MAR, 200, 180, 0.9),
    ],
    "margins": [
        ("acme", 2024, 1, 1),
        ("acme", 2025, 260 / 300, 0.8),
        ("beta", 2025, None, None),
    ],
    "format_unit_table": [
        ("acme", MAR, "Retail", "$150k", "$150k", "100.0%", 1),
        ("acme", MAR, "Online", "$50k", "$50k", "100.0%", 2),
        ("beta", JUN, "Retail", "$0k", "$0k", None, 1),
    ],
    "calendar_parts": [
        ("acme", day("2024-12-31"), DEC, 1, 2024, day("2023-12")),
        *(
            ("acme", day(f"2025-01-{day_of_month}"), JAN, 1, 2025, day("2024-01"))
            for day_of_month in (10, 11, 12)
        ),
        *(
            ("acme", day(f"2025-03-0{day_of_month}"), MAR, 1, 2025, day("2024-03"))
            for day_of_month in (1, 2, 3)
        ),
        ("beta", day("2025-06-30"), JUN, 1, 2025, day("2024-06")),
    ],
    "fill_missing_accounts": [
        (*company_month, account, total)
        for company_month, totals in STANDARD_TOTALS.items()
        for account, total in zip(
            ["Revenue", "COGS", "Sales & Marketing", "G&A", "R&D"], totals, strict=True
        )
    ],
    "blank_repeated_labels": [
        ("acme", "Online", "Revenue", 1, "Online"),
        ("acme", "Retail", "Revenue", 3, "Retail"),
        ("acme", "Retail", "COGS", 4, None),
        ("acme", "Retail", "g & a", 5, None),
        ("beta", "Retail", "Turnover", 1, "Retail"),
    ],
    "month_spine": [
        ("beta", day("2025-05"), "May/25", False),
        ("beta", JUN, "Jun/25", True),
    ],
    "available_months": [
        ("acme", DEC, "Dec 2024", DEC, JAN, False),
        ("acme", JAN, "Jan 2025", DEC, MAR, False),
        ("acme", MAR, "Mar 2025", JAN, MAR, True),
        ("beta", JUN, "Jun 2025", JUN, JUN, True),
    ],
    "latest_month_rows": [
        (1, "acme", day("2025-03-01"), "Retail", "Revenue", 150, None),
        (1, "acme", day("2025-03-02"), "Online", "Revenue", 50, "launch"),
        (1, "acme", day("2025-03-03"), None, "R&D", 20, None),
        (1, "beta", day("2025-06-30"), "Retail", "Turnover", 30, None),
    ],
    "pivot_month_account": [
        ("acme", DEC, 80, 0, 0, 0, 0, 0),
        ("acme", JAN, 100, 40, 0, 0, 0, 10),
        ("acme", MAR, 200, 0, 0, 0, 20, 0),
        ("beta", JUN, 0, 0, 0, 0, 0, 30),
    ],
    "pivot_unit_account": [
        ("acme", "Retail", 150, 0, 0, 0, 0, 0),
        ("acme", "Online", 50, 0, 0, 0, 0, 0),
    ],
    "ytd_totals": [("acme", 300, 240, 2)],
    "pnl_rollup": [
        ("unit", day("2024-10"), "acme", "Retail", 80, 0, 0, 80, 1),
        ("company", day("2024-10"), "acme", None, 80, 0, 0, 80, 1),
        ("portfolio", day("2024-10"), None, None, 80, 0, 0, 80, 1),
        ("unit", JAN, "acme", "Retail", 250, 40, 0, 210, 0.84),
        ("unit", JAN, "acme", "Online", 50, 0, 0, 50, 1),
        ("company", JAN, "acme", None, 300, 40, 20, 240, 0.8),
        ("portfolio", JAN, None, None, 300, 40, 20, 240, 0.8),
        ("unit", day("2025-04"), "beta", "Retail", 0, 0, 0, 0, None),
        ("company", day("2025-04"), "beta", None, 0, 0, 0, 0, None),
        ("portfolio", day("2025-04"), None, None, 0, 0, 0, 0, None),
    ],
    "pnl_by_role_scheme": [
        ("acme", DEC, "standard", 80, 0, 0, 0, 80, 1),
        ("acme", JAN, "standard", 100, 40, 0, 10, 60, 0.6),
        ("acme", MAR, "standard", 200, 0, 20, 0, 180, 0.9),
        ("beta", JUN, "trading", 30, 0, 0, 0, 30, 1),
    ],
    "unmapped_accounts": [("acme", "g & a", 1, 10, JAN, JAN, "G&A")],
    "budget_variance_by_line": [
        ("acme", "Retail", "Revenue", 250, 400, -0.375),
        ("acme", "Retail", "COGS", 40, 0, None),
        ("acme", "Retail", "g & a", 10, 0, None),
        ("acme", "Online", "Revenue", 50, 0, None),
        ("acme", None, "R&D", 20, 0, None),
        ("acme", "Lab", "R&D", 0, 10, -1),
        ("beta", "Retail", "Turnover", 30, 0, None),
    ],
    "budget_miss_ranking": [
        (DEC, 1, "acme", 80, 200, 120),
        (JAN, 1, "acme", 100, 200, 100),
        (MAR, 1, "acme", 300, 400, 100),
    ],
    "unit_kpis": [
        ("acme", "Retail", DEC, 80, 80, 1, 1, None, None, 80, 80, -0.6),
        ("acme", "Retail", JAN, 100, 60, 0.6, 0.6, 0.25, None, 100, 60, -0.5),
        ("acme", "Retail", MAR, 150, 150, 1, 1, 0.5, None, 250, 210, -0.375),
        ("acme", "Online", MAR, 50, 50, 1, 1, None, None, 50, 50, None),
        ("beta", "Retail", JUN, 0, 0, None, None, None, None, 0, 0, None),
    ],
    "unit_reconciliation": [("acme", MAR, 200, 180, 0, -20, 1)],
    "restatement_impact": [
        ("acme", DEC, 80, 0, 80, 0, 1),
        ("acme", JAN, 100, 100, 60, 75, 1),
    ],
    "restated_kpi_history": [
        ("acme", JAN, 100, 75, 0.75, 0.75, None, None, 100, 75, -0.5),
        ("acme", MAR, 200, 180, 1, 0.9, 1, None, 300, 255, -0.25),
        ("beta", JUN, 0, 0, None, None, None, None, 0, 0, None),
    ],
    "sheet_ledger_reconciliation": [
        ("acme", JAN, 110, 100, 110, 60, 3, 10, 50),
        ("acme", FEB, 5, 0, 5, 0, 0, 5, 5),
    ],
    "sort_units_by_revenue": [
        ("acme", MAR, "Online", 50, 50, 1, 1),
        ("acme", MAR, "Retail", 150, 150, 1, 2),
        ("beta", JUN, "Retail", 0, 0, None, 1),
    ],
    "fiscal_year_kpis": [
        ("acme", DEC, 2025, 10, 1, 80, 80, 80, 80, 1200, 100, -0.2),
        ("acme", JAN, 2025, 11, 2, 100, 60, 180, 140, 1200, 200, -0.1),
        ("acme", MAR, 2026, 1, 1, 200, 180, 200, 180, 0, 0, None),
        ("beta", JUN, 2025, 6, 1, 0, 0, 0, 0, 0, 0, None),
    ],
    "pnl_versions": [
        ("acme", DEC, 1, day("2025-01-02"), day("2025-02-05"), 80, 80),
        ("acme", DEC, 2, day("2025-02-05"), None, 0, 0),
        ("acme", JAN, 1, day("2025-01-10"), day("2025-02-03"), 100, 100),
        ("acme", JAN, 2, day("2025-02-03"), day("2025-02-04"), 100, 70),
        ("acme", JAN, 3, day("2025-02-04"), None, 100, 75),
        ("acme", MAR, 1, MAR, None, 200, 180),
    ],
    "dashboard_month_views": [
        (
            "acme",
            "acme",
            FEB,
            "Feb 2025",
            "February 2025",
            FEB,
            FEB,
            True,
            None,
            None,
            None,
            None,
            None,
        ),
        (
            "beta",
            "Beta Ltd",
            JAN,
            "Jan 2025",
            "January 2025",
            JAN,
            MAR,
            False,
            "East",
            1,
            4,
            4,
            1,
        ),
        (
            "beta",
            "Beta Ltd",
            JAN,
            "Jan 2025",
            "January 2025",
            JAN,
            MAR,
            False,
            "North",
            2,
            4,
            4,
            1,
        ),
        (
            "beta",
            "Beta Ltd",
            MAR,
            "Mar 2025",
            "March 2025",
            JAN,
            MAR,
            True,
            "East",
            1,
            2,
            2,
            1,
        ),
        (
            "beta",
            "Beta Ltd",
            MAR,
            "Mar 2025",
            "March 2025",
            JAN,
            MAR,
            True,
            "North",
            2,
            1,
            1,
            1,
        ),
    ],
    "role_scheme_report": [
        ("acme", "standard", FEB, 7, 0, 0, 0, 7, 1, 1, None, None, 7, 7, None),
        ("beta", "trading", MAR, 30, 6, 0, 3, 24, 0.8, 0.8, 2, None, 40, 34, 1),
    ],
}
OPTIONS = {
    "month_spine": {"last": JUN, "months": 2},
    "pivot_unit_account": {"month": MAR},
}
OPTIONS |= {"filter_month": {"month": JAN}, "filter_as_of": {"as_of": JAN}}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    wide_pnl = {
        "entity": ["acme"] * 2,
        "row_idx": [9, 5],
        "business_unit": [None, "Retail"],
    }
    wide_pnl |= {
        "account": ["COGS", "Revenue"],
        "jan_25": ["4", "3"],
        "dec_24": ["2", "1"],
    }
    pq.write_table(pa.table(wide_pnl), data_dir / "wide_pnl.parquet")
    standard_roles = {
        "Revenue": "revenue",
        "COGS": "cogs",
        "G&A": "opex",
        "R&D": "opex",
    }
    write_folder(
        data_dir,
        ledger=LEDGER,
        budgets=BUDGETS,
        companies=[("beta", "Beta Ltd", None, None, "trading")],
        role_schemes=[("trading", "Turnover", "revenue"), ("trading", "Goods", "cogs")]
        + [("standard", *account_role) for account_role in standard_roles.items()],
        restatements=[
            restatement(2, "2025-01-15", 30, "2025-02-03", account="COGS"),
            restatement(1, "2025-01-31", 25, "2025-02-04T23:59", account="COGS"),
            restatement(3, "2024-12-01", 5, "2025-02-05", withdrawn=True),
        ],
        sheet_cells=[
            ("acme", "P&L", r, c, "text", x)
            for r, row in enumerate(SHEET, 4)
            for c, x in enumerate(row, 1)
        ],
        fiscal_calendars=[("acme", 3), ("beta", 13)],
        fiscal_budgets=[
            ("acme", None, "Revenue", money(600), year)
            for year in (2025, 2025, 2024, None)
        ],
        workbooks=[
            workbook_row(1, revenue_workbook({"Feb/25": 7}, None)),
            workbook_row(2, xlsx(BETA_SHEETS), "beta"),
        ],
    )
    return lambda name, **options: named_queries()[name](
        spark, str(data_dir), **options
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(run, name):
    assert_same_rows(run(name, **OPTIONS.get(name, {})), EXPECTED_RESULTS[name])


def test_facts_are_numbered_by_month_then_sheet_row(run):
    assert_same_rows(
        run("sort_by_date").select("position", "value"),
        [(1, 1), (2, 2), (3, 3), (4, 4)],
    )


def test_point_in_time_query_reads_stored_versions(spark, run, out):
    run("pnl_versions", out_dir=out.folder)
    snapshot_df = figures_known_on(spark, out.folder, day("2025-02-03"))
    assert_same_rows(
        snapshot_df.select("date", "revenue", "ebitda"), [(DEC, 80, 80), (JAN, 100, 70)]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_role_override_applies_to_all_companies_and_report_pages(run, out):
    kpis_df = run(
        "role_scheme_report",
        out_dir=out.folder,
        roles=AccountRoles(revenue=("Turnover", "Revenue")),
    )
    assert_same_rows(
        kpis_df.select("entity", "revenue", "unmapped"),
        [("acme", 7, 0), ("beta", 33, 6)],
    )
    assert (
        "<b>$33k</b>"
        in Path(files_folder(ReleaseStore(out).get(), "pages"), "beta.html").read_text()
    )


def test_sheet_cells_are_unpivoted_and_aggregated_to_kpis(spark, tmp_path):
    sheets = {
        ("P&L", 4): [
            ["Business Unit", "Account", "Dec/24", "Jan/25"],
            ["Retail", "Revenue", "80", "100"],
        ],
        ("P&L", 7): [[None, "COGS", "n/a", "40"], ["Subtotal", None, "80", "60"]],
        ("Budget FY", 3): [
            ["Business Unit", "Account", "Full-Year Budget"],
            ["Retail", "Revenue", "960"],
        ],
    }
    cells = [
        ("acme", sheet, row_idx, col_idx, "text", text)
        for (sheet, start_row), rows in sheets.items()
        for row_idx, row in enumerate(rows, start_row)
        for col_idx, text in enumerate(row, 1)
    ]
    data_dir = write_folder(tmp_path, sheet_cells=cells)
    queries = named_queries()
    facts = [
        (5, DEC, "Revenue", 80),
        (5, JAN, "Revenue", 100),
        (7, DEC, "COGS", 0),
        (7, JAN, "COGS", 40),
    ]
    expected = [
        ("acme", row_idx, month, "Retail", account, value)
        for row_idx, month, account, value in facts
    ]
    assert_same_rows(queries["tidy_sheet_cells"](spark, data_dir), expected)
    expected_kpis = ("acme", JAN, 100, 60, 0.6, 0.6, 0.25, None, 100, 60, 0.25)
    assert_same_rows(queries["sheet_cells_report"](spark, data_dir), [expected_kpis])


def test_audit_lists_cells_coerced_to_zero(spark, tmp_path):
    wide_pnl = {
        "entity": ["acme"] * 3,
        "row_idx": [5, 6, 7],
        "business_unit": ["Retail", None, None],
    }
    wide_pnl |= {
        "account": ["Revenue", "COGS", None],
        "dec_24": ["0", None, "x"],
        "jan_25": ["1,234", " 7 ", None],
    }
    pq.write_table(pa.table(wide_pnl), tmp_path / "wide_pnl.parquet")
    expected = [
        ("acme", 5, JAN, "Revenue", "1,234", "not_a_number"),
        ("acme", 6, DEC, "COGS", None, "blank"),
    ]
    assert_same_rows(
        named_queries()["coerced_amounts_audit"](spark, str(tmp_path)), expected
    )


def test_allocation_splits_by_revenue_or_equally_and_skips_months_without_units(
    spark, tmp_path
):
    assigned = {
        "2025-01": [
            (300, "Revenue", "A"),
            (100, "Revenue", ""),
            (-50, "Revenue", "C"),
            (10, "COGS", "A"),
        ],
        "2025-02": [(-5, "Revenue", "A"), (9, "Interest", "B")],
        "2025-03": [],
    }
    unassigned = [(8, "Revenue", None), (40, "G&A", None)]
    ledger = [
        line(month, *posting)
        for month, postings in assigned.items()
        for posting in postings + unassigned
    ]
    expected = [
        ("acme", JAN, "A", 300, 10, 0.75, 6, 30, 266),
        ("acme", JAN, "", 100, 0, 0.25, 2, 10, 92),
        ("acme", JAN, "C", -50, 0, 0, 0, 0, -50),
        ("acme", FEB, "A", -5, 0, 0.5, 4, 20, -21),
        ("acme", FEB, "B", 0, 0, 0.5, 4, 20, -16),
        ("acme", MAR, None, 0, 0, 1, 8, 40, -32),
    ]
    assert_same_rows(
        named_queries()["allocate_unassigned"](
            spark, write_folder(tmp_path, ledger=ledger)
        ),
        expected,
    )
