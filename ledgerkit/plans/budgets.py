"""Queries for budget variance and for drafting budgets from actuals."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.jobs.planning import write_budget_draft
from ledgerkit.operators import variance
from ledgerkit.operators.budgeting import backtest
from ledgerkit.operators.units import unit_lines
from ledgerkit.plans.shared import company_kpi_basis
from ledgerkit.schemas import cast_decimals_to_double
from ledgerkit.scratch import scratch_scope
from ledgerkit.settings import BudgetRule
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_postings, read_table

_YTD_BUDGET_COLUMNS = (
    "entity",
    "month",
    "months_present",
    "ytd_revenue",
    "annual_budget",
)


def annual_revenue_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the annual revenue budget across business units for each company that has one."""
    return cast_decimals_to_double(
        variance.annual_revenue_budget(read_table(spark, data_dir, "budgets"))
    )


def revenue_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's year-to-date revenue with its prorated budget as of its latest month."""
    latest_year = variance.latest_year(
        variance.yearly_revenue(read_postings(spark, data_dir))
    )
    revenue_with_budget = variance.with_annual_budget(
        latest_year, read_table(spark, data_dir, "budgets")
    )
    return cast_decimals_to_double(
        variance.with_variance(revenue_with_budget.select(*_YTD_BUDGET_COLUMNS))
    )


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `revenue_vs_budget` comparison as of each month."""
    return cast_decimals_to_double(
        variance.with_variance(
            company_kpi_basis(spark, data_dir).select(*_YTD_BUDGET_COLUMNS)
        )
    )


def budget_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and prorated budget values for the budget bar chart, per company and month."""
    return variance.budget_bars(company_kpi_basis(spark, data_dir))


def budget_miss_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the `top` companies per month, ranked by shortfall against their prorated revenue budget."""
    return cast_decimals_to_double(
        variance.rank_budget_misses(company_kpi_basis(spark, data_dir), top)
    )


def budget_variance_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare YTD actuals with prorated budget per unit and account, including lines with no budget or no actuals."""
    budgets = read_table(spark, data_dir, "budgets")
    return cast_decimals_to_double(
        variance.variance_by_line(read_postings(spark, data_dir), budgets)
    )


def budget_from_actuals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    revenue_factor: Decimal = BudgetRule.revenue_factor,
    cost_factor: Decimal = BudgetRule.cost_factor,
) -> DataFrame:
    """Draft and write each company's annual budget from its trailing twelve months of actuals."""
    with scratch_scope():
        ledger = read_table(spark, data_dir, "ledger")
        rule = BudgetRule(revenue_factor, cost_factor)
        return cast_decimals_to_double(
            write_budget_draft(ledger, Output(spark, out_dir), rule)
        )


def budget_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the budget rule by comparing each year's revenue with a budget drafted from the preceding months."""
    return cast_decimals_to_double(backtest(unit_lines(read_postings(spark, data_dir))))
