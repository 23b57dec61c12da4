"""Tests for the physical plan properties that determine query cost on a large ledger."""

import re

import pytest

from ledgerkit.operators import ordering, skew, vintages
from ledgerkit.operators.quality import faulty_lines
from ledgerkit.operators.restatements import to_override_candidates
from ledgerkit.plans import (
    budgets,
    controls,
    kpis,
    models,
    portfolio,
    sheets,
    statements,
    units,
)
from ledgerkit.sources.tables import read_postings, read_table
from ledgerkit.sources.workbooks import decode

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query):
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (sheets.coerced_amounts_audit, 0),
        (statements.pnl_by_month, 1),
        (statements.pnl_waterfall, 1),
        (statements.pivot_month_account, 1),
        (controls.late_posting_impact, 1),
        (controls.unit_reconciliation, 1),
        (statements.pnl_rollup, 2),
        (kpis.calendar_growth, 2),
        (kpis.period_growth, 2),
        (controls.unusual_figures, 2),
        (models.cost_behaviour_fit, 2),
        (models.revenue_trend_fit, 2),
        (portfolio.approx_reporting_coverage, 2),
        (kpis.kpi_history, 3),
        (kpis.format_kpis, 3),
        (units.unit_kpis, 3),
        (budgets.revenue_vs_budget, 3),
    ],
)
def test_plan_limits_shuffles_and_ledger_scans_and_avoids_python(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert steps(plan).count("Exchange") == shuffles
    assert plan.count("ledger.parquet") <= 1
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(steps(plan))
    )
    assert "SinglePartition" not in plan


def test_unused_columns_are_pruned(plan_of):
    read_schema = "ReadSchema: struct<entity:string,posting_date:date,account:string,amount:decimal(20,4)>"
    assert read_schema in plan_of(statements.pnl_by_month)


def test_period_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of(statements.ytd_totals))
    assert "GreaterThanOrEqual(posting_date,2025-01-01)" in pushed_filters
    assert "LessThan(posting_date,2025-06-01)" in pushed_filters


def test_monthly_top_ten_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(budgets.budget_miss_ranking)
    )


def test_workbook_contents_are_scanned_once(plan_of):
    nodes = steps(
        plan_of(
            lambda spark, data_dir: decode(read_table(spark, data_dir, "workbooks"))
        )
    )
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 0)


def test_units_are_filtered_to_one_month_before_aggregation_and_ranking(
    plan_of, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 2**20)
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 10**6)
    nodes = steps(plan_of(units.pnl_by_unit))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (2, 2)
    assert nodes.index("BroadcastHashJoin") < nodes.index("HashAggregate")


def test_faulty_lines_filters_candidates_before_shuffling_full_rows(plan_of):
    nodes = steps(
        plan_of(
            lambda spark, data_dir: faulty_lines(read_table(spark, data_dir, "ledger"))
        )
    )
    assert "Filter" in nodes[nodes.index("BroadcastHashJoin") : nodes.index("Exchange")]


def test_pnl_versions_shuffles_at_business_unit_grain_only_once(plan_of):
    def build_versions(spark, data_dir):
        overrides = to_override_candidates(read_table(spark, data_dir, "restatements"))
        return vintages.pnl_versions(read_postings(spark, data_dir), overrides)

    shuffles = re.findall(r"hashpartitioning\(.*", plan_of(build_versions))
    assert ["business_unit" in keys for keys in shuffles] == [True, False, False]
