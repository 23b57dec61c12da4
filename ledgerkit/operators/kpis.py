"""Headline KPIs as of each month.

`kpi_basis` computes the exact underlying amounts. Numeric KPIs, display text and budget views are all
projections of that table, which keeps them consistent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.display import format_money, format_percent, sign_class
from ledgerkit.functions.months import REPORT_PERIOD
from ledgerkit.functions.ratios import Ratio, growth, margin
from ledgerkit.operators.variance import revenue_variance, with_annual_budget
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles

KPI_MEASURES = (
    "revenue",
    "ebitda",
    "gross_margin",
    "ebitda_margin",
    "rev_mom",
    "rev_yoy",
    "ytd_revenue",
    "ytd_ebitda",
    "rev_vs_budget",
)


def kpi_basis(
    pnl: DataFrame,
    budgets: DataFrame,
    keys: Sequence[str] = ("entity",),
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Add lagged revenue, year-to-date totals and the annual revenue budget to a monthly P&L per `keys`.

    Lags and `months_present` count only months with data, the same budget applies to every year, and later months
    never affect a row's amounts. Apply any as-of cutoff before this step, but filter to single months only after it.
    """
    series_window = Window.partitionBy(*keys).orderBy("date")
    ytd_window = (
        Window.partitionBy(*keys, F.year("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    basis = pnl.withColumns(
        {
            "revenue_1_back": F.lag("revenue", 1).over(series_window),
            "revenue_12_back": F.lag("revenue", 12).over(series_window),
            "is_latest": F.lead("date").over(series_window).isNull(),
            "ytd_revenue": F.sum("revenue").over(ytd_window),
            "ytd_ebitda": F.sum("ebitda").over(ytd_window),
            "months_present": F.count("*").over(ytd_window),
        }
    )
    return with_annual_budget(basis, budgets, keys, roles).withColumnRenamed(
        "date", "month"
    )


def latest(basis: DataFrame) -> DataFrame:
    """Filter `kpi_basis` output to the latest month of each series."""
    return basis.where("is_latest")


def month_over_month() -> Ratio:
    """Return revenue growth from the previous month with data, using `kpi_basis` columns."""
    return growth(F.col("revenue"), F.col("revenue_1_back"))


def year_over_year() -> Ratio:
    """Return revenue growth over twelve months with data, using `kpi_basis` columns."""
    return growth(F.col("revenue"), F.col("revenue_12_back"))


def compute_kpis(basis: DataFrame, keys: Sequence[str] = ("entity",)) -> DataFrame:
    """Return `keys`, `month` and `KPI_MEASURES` for each `kpi_basis` row. Undefined ratios are null."""
    ratios = {
        "rev_mom": month_over_month(),
        "rev_yoy": year_over_year(),
        "rev_vs_budget": revenue_variance(),
    }
    fractions = {name: ratio.fraction() for name, ratio in ratios.items()}
    return basis.withColumns(fractions).select(*keys, "month", *KPI_MEASURES)


def format_kpi_values(basis: DataFrame) -> DataFrame:
    """Format the headline KPIs of each `kpi_basis` row as display text, with their sign classes."""
    mom = month_over_month()
    vs_budget = revenue_variance()
    return basis.select(
        "entity",
        "month",
        F.date_format("month", REPORT_PERIOD).alias("period"),
        format_money(F.col("revenue")).alias("revenue"),
        format_money(F.col("ebitda")).alias("ebitda"),
        format_percent(margin("gross_profit")).alias("gross_margin"),
        format_percent(margin("ebitda")).alias("ebitda_margin"),
        format_percent(mom, signed=True).alias("mom"),
        format_percent(year_over_year(), signed=True).alias("yoy"),
        format_percent(vs_budget, signed=True).alias("vs_budget"),
        sign_class(mom).alias("mom_class"),
        sign_class(vs_budget).alias("budget_class"),
    )


def period_totals(pnl: DataFrame) -> DataFrame:
    """Sum revenue and EBITDA and count months with data per company. Expects a P&L filtered to the year to date."""
    return pnl.groupBy("entity").agg(
        F.sum("revenue").alias("ytd_revenue"),
        F.sum("ebitda").alias("ytd_ebitda"),
        F.count("*").alias("months_present"),
    )
