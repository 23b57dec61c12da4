"""Tests for error-prone reporting rules, using small inputs and hand-computed expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit import BudgetRule
from ledgerkit.operators.budgeting import backtest, draft_budget
from ledgerkit.operators.growth import calendar_growth, line_growth, trailing_totals
from ledgerkit.operators.kpis import kpi_basis, compute_kpis
from ledgerkit.operators.ledger import postings
from ledgerkit.operators.pivots import pivot_months
from ledgerkit.operators.pnl import profit_and_loss
from ledgerkit.operators.quality import late_posting_impact, find_outliers
from ledgerkit.operators.units import ebitda_bridge, unit_lines, unit_table
from ledgerkit.operators.wide import month_cells, unpivot_months
from ledgerkit.plans.kpis import kpi_history, kpi_snapshot
from ledgerkit.rendering.spreadsheet import build_unit_blocks
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import day, fact, line, money, table


def history(spark, facts, annual_budget=None):
    budgets = table(
        spark, "budgets", [("acme", "Unopened", "Revenue", money(annual_budget))]
    )
    return (
        compute_kpis(kpi_basis(profit_and_loss(table(spark, "facts", facts)), budgets))
        .orderBy("month")
        .collect()
    )


def test_pnl_sums_duplicates_and_ignores_unrecognized_accounts(spark):
    facts = [
        fact("2024-01", 10),
        fact("2024-01", 10),
        fact("2024-01", 5, "revenue"),
        fact("2024-02", 9, "Interest"),
    ]
    expected = [
        (day("2024-01"), 20, 0, 20, 0, 20, 1.0, 1.0),
        (day("2024-02"), 0, 0, 0, 0, 0, None, None),
    ]
    assert_same_rows(
        profit_and_loss(table(spark, "facts", facts)).drop("entity"), expected
    )


def test_max_amounts_are_summed_without_precision_loss(spark):
    (month,) = history(
        spark,
        [fact("2024-01", "9999999999999999.9999")] * 3 + [fact("2024-01", "0.0001")],
    )
    assert month.revenue == month.ytd_ebitda == Decimal("29999999999999999.9998")


def test_mom_growth_skips_missing_months_and_keeps_negative_base(spark):
    revenue = {
        "2024-01": 10,
        "2024-02": 20,
        "2024-04": 40,
        "2024-05": 0,
        "2024-06": -100,
        "2024-07": 50,
    }
    months = history(spark, [fact(*entry) for entry in revenue.items()])
    assert [month.rev_mom for month in months] == [None, 1.0, 1.0, -1.0, None, -1.5]


def test_yoy_growth_requires_thirteen_months(spark):
    months = history(
        spark,
        [
            *[fact(f"2024-{month:02d}", month) for month in range(1, 13)],
            fact("2025-01", 13),
        ],
    )
    assert [month.rev_yoy for month in months] == [None] * 12 + [12.0]


def test_budget_is_prorated_by_months_present(spark):
    facts = [fact("2024-03", 100), fact("2024-04", 100), fact("2025-12", 150)]
    assert [month.rev_vs_budget for month in history(spark, facts, 1200)] == [
        0.0,
        0.0,
        0.5,
    ]
    assert [month.rev_vs_budget for month in history(spark, facts)] == [None] * 3


def test_kpi_snapshot_matches_latest_history_row_as_of_date(spark, awkward_dir):
    as_of = day("2024-07-15")
    history_rows = collect_rows(
        kpi_history(spark, awkward_dir).where(F.col("month") <= as_of).orderBy("month")
    )
    assert_same_rows(
        kpi_snapshot(spark, awkward_dir, as_of),
        {row[0]: row for row in history_rows}.values(),
    )


def test_calendar_growth_fills_missing_months(spark):
    pnl = profit_and_loss(
        table(spark, "facts", [fact("2023-12", 10), fact("2024-03", 40)])
    )
    months = calendar_growth(pnl).orderBy("date").select("filled", "revenue", "rev_mom")
    assert collect_rows(months) == [
        (False, 10, None),
        (True, 0, -1.0),
        (True, 0, None),
        (False, 40, None),
    ]


def test_line_growth_uses_requested_lag(spark):
    facts = table(
        spark, "facts", [fact("2024-01", 10), fact("2024-02", 99), fact("2024-05", 30)]
    )
    assert [
        row.growth_2 for row in line_growth(facts, [2]).orderBy("date").collect()
    ] == [None, None, 2.0]


def test_trailing_window_counts_months_where_line_is_absent(spark):
    facts = [
        fact("2024-01", 1),
        fact("2024-02", 9, "COGS"),
        fact("2024-06", 2),
        fact("2024-09", 4),
    ]
    totals = trailing_totals(table(spark, "facts", facts), months=2).where(
        "account = 'Revenue'"
    )
    assert_same_rows(
        totals.select("value", "trailing_total", "months_covered"),
        [(1, 1, 1), (2, 2, 2), (4, 6, 2)],
    )


def test_null_unit_rows_determine_latest_month_but_are_excluded_from_unit_table(spark):
    facts = [
        fact("2024-01", 5, unit="B"),
        fact("2024-01", 5, unit="A"),
        fact("2024-02", 7, unit=None),
    ]
    lines = unit_lines(table(spark, "facts", facts))
    assert unit_table(lines).isEmpty()
    january = unit_table(lines.where("date = DATE '2024-01-01'"))
    assert_same_rows(january.select("business_unit", "position"), [("A", 1), ("B", 2)])


def test_ebitda_bridge_includes_new_and_discontinued_units(spark):
    facts = [
        fact("2024-01", 10, unit="Old"),
        fact("2024-01", 4, "COGS", "Old"),
        fact("2024-03", 3, "G&A", "New"),
    ]
    bridge = ebitda_bridge(unit_lines(table(spark, "facts", facts))).drop(
        "entity", "date"
    )
    assert_same_rows(
        bridge,
        [(day("2024-01"), "Old", -10, 4, 0, -6), (day("2024-01"), "New", 0, 0, -3, -3)],
    )


def test_draft_budget_rounds_half_to_even(spark):
    rows = [
        fact("2024-01", 10, unit="A"),
        fact("2024-02", 30, unit="B"),
        fact("2024-02", 25, "COGS"),
    ]
    facts = table(spark, "facts", rows)
    assert_same_rows(
        draft_budget(facts).select("trailing_total", "budget"),
        [(10, 10), (30, 32), (25, 24)],
    )
    rule = BudgetRule(Decimal("2"), Decimal("0.5"), months=1)
    assert_same_rows(
        draft_budget(facts, rule).select("trailing_total", "budget"),
        [(30, 60), (25, 12)],
    )


def test_backtest_reuses_months_across_budgets_in_sparse_history(spark):
    lines = unit_lines(
        table(
            spark,
            "facts",
            [fact("2021-05", 100), fact("2022-05", 100), fact("2024-05", 35)],
        )
    )
    assert_same_rows(
        backtest(lines).drop("entity"),
        [(2022, 105, 1, 100, 1200 / 105 - 1), (2024, 210, 1, 35, 1.0)],
    )


@pytest.mark.parametrize(
    ("reporting_day", "expected"), [(8, [(1, 1, 3)]), (7, [(2, 0, 3)]), (9, [])]
)
def test_postings_booked_on_or_after_reporting_day_are_late(
    spark, reporting_day, expected
):
    lines = [
        line("2024-01-31", 1, booked="2024-02-07T23:59:59.999999"),
        line("2024-01-02", 2, booked="2024-02-08"),
    ]
    impact = late_posting_impact(postings(table(spark, "ledger", lines)), reporting_day)
    assert_same_rows(
        impact.select("late_rows", "first_revenue", "final_revenue"), expected
    )


def test_value_exactly_at_threshold_is_not_an_outlier(spark):
    values = ["0.0001"] * 5 + ["0.0002"] * 5 + ["0.0001", "0.0007"]
    low_spread_facts = [
        fact(f"2024-{month:02d}", value) for month, value in enumerate(values, 1)
    ]
    costs = [9] * 6 + [11] * 5 + [20]
    boundary_facts = [
        fact(f"2024-{month:02d}", value, "COGS") for month, value in enumerate(costs, 1)
    ]
    outliers = find_outliers(
        table(spark, "facts", low_spread_facts + boundary_facts)
    ).select("value", "typical", "spread")
    assert collect_rows(outliers) == [
        (Decimal("0.0007"), Decimal("0.00015"), Decimal("0.00005"))
    ]


def test_unpivot_months_round_trips_spreadsheet_layout(spark):
    months = ("1999-12", "2000-01")
    units = ("NA", "Retail")
    accounts = ("Revenue", "COGS", "Other")
    facts = [
        fact(month, len(unit + account), account, unit)
        for month in months
        for unit in units
        for account in accounts
    ]
    unit_blocks = build_unit_blocks(
        pivot_months(table(spark, "facts", facts), day("2000-01"), 2)
    )
    wide = unit_blocks.drop("business_unit").withColumnsRenamed(
        {"unit_label": "business_unit", "position": "row_idx"}
    )
    assert wide.where(F.col("business_unit").isNotNull()).count() == len(units)
    assert_same_rows(unpivot_months(wide).drop("row_idx"), facts)
    with pytest.raises(ValueError, match="does not name a month"):
        month_cells(wide.withColumn("total", F.lit("1")))
