"""KPI and growth queries."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import growth
from ledgerkit.operators.budgeting import draft_budget
from ledgerkit.operators.fiscal import fiscal_ytd_vs_budget
from ledgerkit.operators.kpis import kpi_basis, format_kpi_values, compute_kpis, latest
from ledgerkit.operators.ledger import aggregate_monthly_figures
from ledgerkit.operators.pnl import profit_and_loss
from ledgerkit.operators.restatements import (
    to_override_candidates,
    get_latest_overrides,
    drop_withdrawn,
    apply_overrides,
)
from ledgerkit.plans.shared import company_kpi_basis
from ledgerkit.schemas import cast_decimals_to_double
from ledgerkit.scratch import materialize
from ledgerkit.sources.sales import build_sales_facts
from ledgerkit.sources.tables import read_postings, read_table


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's KPIs as of each reported month."""
    return cast_decimals_to_double(compute_kpis(company_kpi_basis(spark, data_dir)))


def kpi_snapshot(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Return each company's KPIs for its latest month, up to and including `as_of` if given."""
    return cast_decimals_to_double(
        compute_kpis(latest(company_kpi_basis(spark, data_dir, as_of)))
    )


def restated_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `kpi_history` with controllers' overrides and withdrawals applied."""
    overrides = get_latest_overrides(
        to_override_candidates(read_table(spark, data_dir, "restatements"))
    )
    pnl = profit_and_loss(
        drop_withdrawn(apply_overrides(read_postings(spark, data_dir), overrides))
    )
    return cast_decimals_to_double(
        compute_kpis(kpi_basis(pnl, read_table(spark, data_dir, "budgets")))
    )


def fiscal_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fiscal YTD totals and variance against that year's budget, using each company's fiscal calendar."""
    calendars, budgets = (
        read_table(spark, data_dir, name)
        for name in ("fiscal_calendars", "fiscal_budgets")
    )
    return cast_decimals_to_double(
        fiscal_ytd_vs_budget(
            profit_and_loss(read_postings(spark, data_dir)), calendars, budgets
        )
    )


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the `kpi_history` values as display strings with sign classes."""
    return format_kpi_values(company_kpi_basis(spark, data_dir))


def period_growth(
    spark: SparkSession, data_dir: str, look_back: Sequence[int] = (1, 12)
) -> DataFrame:
    """Compute growth per business unit and account for each lag in `look_back`, given in months."""
    return cast_decimals_to_double(
        growth.line_growth(
            aggregate_monthly_figures(read_postings(spark, data_dir)), look_back
        )
    )


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth, zero-filling missing calendar months."""
    return cast_decimals_to_double(
        growth.calendar_growth(profit_and_loss(read_postings(spark, data_dir)))
    )


def trailing_12_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month totals per business unit and account as of each month."""
    return cast_decimals_to_double(
        growth.trailing_totals(
            aggregate_monthly_figures(read_postings(spark, data_dir))
        )
    )


def sales_by_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard KPIs per supplier region from order line items and a draft budget."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("lineitem", "supplier", "nation", "region")
    ]
    facts = materialize(build_sales_facts(*tables), "sales")
    return cast_decimals_to_double(
        compute_kpis(kpi_basis(profit_and_loss(facts), draft_budget(facts)))
    )
