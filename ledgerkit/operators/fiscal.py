"""Fiscal years with a configurable start month, labeled by the calendar year in which they end."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.operators.variance import with_annual_budget, with_variance
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles

_FISCAL_YEAR_KEYS = ("entity", "fiscal_year")


def with_fiscal_periods(
    company_months: DataFrame, fiscal_calendars: DataFrame
) -> DataFrame:
    """Add `fiscal_year` and `fiscal_period` to company-months. An invalid `first_month` defaults to January."""
    configured_start = F.col("first_month")
    month = F.month("date")
    start_month = F.when(configured_start.between(1, 12), configured_start).otherwise(1)
    ends_next_year = (start_month > 1) & (month >= start_month)
    year = F.year("date") + ends_next_year.cast("long")
    period = F.pmod(month - start_month, 12) + 1
    fiscal_months = company_months.join(fiscal_calendars, "entity", "left").withColumns(
        {"fiscal_year": year, "fiscal_period": period}
    )
    return fiscal_months.drop("first_month")


def fiscal_ytd_vs_budget(
    pnl: DataFrame,
    fiscal_calendars: DataFrame,
    budgets: DataFrame,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compare each P&L month's fiscal year-to-date totals with the prorated budget for that fiscal year."""
    ytd_window = (
        Window.partitionBy(*_FISCAL_YEAR_KEYS)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ytd_totals = with_fiscal_periods(pnl, fiscal_calendars).select(
        "entity",
        F.col("date").alias("month"),
        "fiscal_year",
        "fiscal_period",
        F.count("*").over(ytd_window).alias("months_present"),
        "revenue",
        "ebitda",
        F.sum("revenue").over(ytd_window).alias("ytd_revenue"),
        F.sum("ebitda").over(ytd_window).alias("ytd_ebitda"),
    )
    ytd_with_budget = with_annual_budget(ytd_totals, budgets, _FISCAL_YEAR_KEYS, roles)
    return with_variance(ytd_with_budget.select(*ytd_totals.columns, "annual_budget"))
