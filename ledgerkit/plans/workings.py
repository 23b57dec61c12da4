"""Intermediate report calculations, each exposed as a table for tracing a reported figure back to its source."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions import amounts, display, months
from ledgerkit.functions.accounts import account_role
from ledgerkit.functions.ratios import margin
from ledgerkit.operators import kpis, periods, pivots, sheets, variance, wide
from ledgerkit.operators.growth import growth_over
from ledgerkit.operators.ledger import aggregate_monthly_figures
from ledgerkit.operators.ordering import number_rows
from ledgerkit.operators.pnl import line_totals, profit_and_loss, with_profit_lines
from ledgerkit.operators.units import drop_unassigned_rows
from ledgerkit.plans.shared import unit_kpi_basis
from ledgerkit.rendering.spreadsheet import build_unit_blocks
from ledgerkit.schemas import (
    COMPANY_MONTH_KEYS,
    FACT_KEYS,
    LINE_KEYS,
    UNIT_KEYS,
    UNIT_MONTH_KEYS,
    cast_decimals_to_double,
)
from ledgerkit.settings import DEFAULT_ROLES
from ledgerkit.sources.deliveries import load_cell_exports
from ledgerkit.sources.tables import read_postings, read_table


def rename_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three standard fields, unparsed, from the budget sheets of valid cell exports."""
    delivery = load_cell_exports(read_table(spark, data_dir, "sheet_cells"))
    return sheets.budget_entries(delivery.rows, delivery.accepted, delivery.key)


def drop_spacer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows without an account from the wide sheets."""
    return sheets.drop_spacer_rows(read_table(spark, data_dir, "wide_pnl"))


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and parsed value of each month cell in the wide sheets."""
    cells = wide.month_cells(read_table(spark, data_dir, "wide_pnl")).select(
        "entity", "row_idx", "date", "typed"
    )
    return cast_decimals_to_double(
        cells.withColumn("value", amounts.coerce_amount(F.col("typed")))
    )


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sheets and number each company's facts by month, then by sheet row."""
    facts = wide.unpivot_months(read_table(spark, data_dir, "wide_pnl"))
    return cast_decimals_to_double(number_rows(facts, ["entity"], ["date", "row_idx"]))


def blank_repeated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrange each company's ledger row labels in unit blocks, with the unit name on the first row only."""
    return build_unit_blocks(
        drop_unassigned_rows(read_postings(spark, data_dir))
        .select(*LINE_KEYS)
        .distinct()
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per company and posting date, with the reporting month, year and prior-year month."""
    postings_by_day = read_postings(spark, data_dir).groupBy(
        "entity", "posting_date", F.col("date").alias("month")
    )
    calendar_cols = {"year": F.year("month"), "year_before": F.add_months("month", -12)}
    return postings_by_day.agg(F.count("*").alias("postings")).withColumns(
        calendar_cols
    )


def filter_month(
    spark: SparkSession, data_dir: str, month: dt.date = dt.date(2025, 6, 1)
) -> DataFrame:
    """Return totals by unit and account for a single month."""
    return cast_decimals_to_double(
        aggregate_monthly_figures(
            periods.filter_to_month(read_postings(spark, data_dir), month)
        )
    )


def filter_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 3, 1)
) -> DataFrame:
    """Return monthly totals by unit and account, up to and including the `as_of` month."""
    return cast_decimals_to_double(
        aggregate_monthly_figures(
            periods.filter_through_month(read_postings(spark, data_dir), as_of)
        )
    )


def filter_ytd(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 5, 1)
) -> DataFrame:
    """Return monthly totals by unit and account for the year-to-date period ending at `as_of`."""
    return cast_decimals_to_double(
        aggregate_monthly_figures(
            periods.filter_year_to_date(read_postings(spark, data_dir), as_of)
        )
    )


def filter_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each company's budget rows to revenue accounts."""
    return cast_decimals_to_double(
        variance.filter_revenue_accounts(read_table(spark, data_dir, "budgets"))
    )


def account_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each company's accounts and map them to P&L lines using the default roles."""
    role = account_role(DEFAULT_ROLES).alias("account_role")
    postings_by_account = read_postings(spark, data_dir).groupBy(
        "entity", "account", role
    )
    return cast_decimals_to_double(
        postings_by_account.agg(amounts.total("value").alias("total"))
    )


def fill_missing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every standard account for each company and month, filling accounts without postings with 0."""
    facts = read_postings(spark, data_dir)
    return cast_decimals_to_double(
        pivots.fill_missing_accounts(facts, COMPANY_MONTH_KEYS, DEFAULT_ROLES.accounts)
    )


def opex_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each company's monthly operating expenses over the opex accounts it uses."""
    return cast_decimals_to_double(
        line_totals(read_postings(spark, data_dir), COMPANY_MONTH_KEYS).select(
            *COMPANY_MONTH_KEYS, "opex"
        )
    )


def profit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, costs, gross profit and EBITDA per unit and month, including unassigned lines."""
    return cast_decimals_to_double(
        with_profit_lines(line_totals(read_postings(spark, data_dir), UNIT_MONTH_KEYS))
    )


def margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's gross and EBITDA margin per calendar year, as ratios of the year's totals."""
    annual_pnl = profit_and_loss(
        read_postings(spark, data_dir).withColumn("year", F.year("date")),
        ["entity", "year"],
    )
    return annual_pnl.select("entity", "year", "gross_margin", "ebitda_margin")


def _revenue_growth(
    spark: SparkSession, data_dir: str, name: str, rows_back: int
) -> DataFrame:
    monthly_totals = line_totals(read_postings(spark, data_dir), COMPANY_MONTH_KEYS)
    return cast_decimals_to_double(
        monthly_totals.select(
            *COMPANY_MONTH_KEYS,
            "revenue",
            growth_over("revenue", rows_back).alias(name),
        )
    )


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its growth since the company's previous month with data."""
    return _revenue_growth(spark, data_dir, "rev_mom", 1)


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its growth over twelve months, counting only the company's months with data."""
    return _revenue_growth(spark, data_dir, "rev_yoy", 12)


def prorate_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each company's annual revenue budget for periods of one to twelve months."""
    annual_budget = variance.annual_revenue_budget(
        read_table(spark, data_dir, "budgets")
    )
    budget_periods = annual_budget.withColumn(
        "months_present", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    return cast_decimals_to_double(
        budget_periods.withColumn("prorated_budget", variance.prorated_budget())
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly figure and its reported value, rounded half to even to whole thousands."""
    rounded = amounts.round_half_even(F.col("value")).alias("rounded")
    return cast_decimals_to_double(
        aggregate_monthly_figures(read_postings(spark, data_dir)).select(
            *FACT_KEYS, "value", rounded
        )
    )


def format_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each company's months as labels for sheets, the month picker, reports and charts."""
    patterns = {
        "sheet_heading": months.SHEET_HEADING,
        "picker_label": months.PICKER_LABEL,
        "report_period": months.REPORT_PERIOD,
        "chart_caption": months.CHART_CAPTION,
    }
    labels = {
        name: F.date_format("date", pattern) for name, pattern in patterns.items()
    }
    return periods.present_months(read_postings(spark, data_dir)).withColumns(labels)


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the five amounts of each monthly P&L for display."""
    amount_cols = ("revenue", "cogs", "gross_profit", "opex", "ebitda")
    formatted_cols = [
        display.format_money(F.col(name)).alias(name) for name in amount_cols
    ]
    return profit_and_loss(read_postings(spark, data_dir)).select(
        *COMPANY_MONTH_KEYS, *formatted_cols
    )


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each unit's monthly gross margin and revenue growth as percentages."""
    return unit_kpi_basis(spark, data_dir).select(
        *UNIT_KEYS,
        "month",
        display.format_percent(margin("gross_profit")).alias("gross_margin"),
        display.format_percent(kpis.month_over_month(), signed=True).alias("mom"),
    )


def sign_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive or negative display class for each unit's monthly revenue growth and budget variance."""
    return unit_kpi_basis(spark, data_dir).select(
        *UNIT_KEYS,
        "month",
        display.sign_class(kpis.month_over_month()).alias("mom_class"),
        display.sign_class(variance.revenue_variance()).alias("budget_class"),
    )
