"""Company-level profit and loss statements and pivoted views of the ledger."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import pivots
from ledgerkit.operators.kpis import period_totals
from ledgerkit.operators.periods import filter_through_month, filter_year_to_date
from ledgerkit.operators.pnl import (
    profit_and_loss,
    quarterly_rollup,
    select_trend_series,
    waterfall,
)
from ledgerkit.operators.schemes import pnl_by_scheme
from ledgerkit.schemas import COMPANY_MONTH_KEYS, cast_decimals_to_double
from ledgerkit.sources.tables import read_postings, read_table


def pnl_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, costs, gross profit, EBITDA, and gross and EBITDA margins per company and month."""
    return cast_decimals_to_double(profit_and_loss(read_postings(spark, data_dir)))


def pnl_by_role_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly P&L, classifying each company's accounts by its own role scheme."""
    companies = read_table(spark, data_dir, "companies")
    schemes = read_table(spark, data_dir, "role_schemes")
    pnl = cast_decimals_to_double(
        pnl_by_scheme(read_postings(spark, data_dir), companies, schemes)
    )
    return pnl.select(
        *COMPANY_MONTH_KEYS,
        "scheme",
        "revenue",
        "cogs",
        "opex",
        "unmapped",
        "ebitda",
        "ebitda_margin"
    )


def pnl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the quarterly P&L to unit, company and portfolio level in one table."""
    return cast_decimals_to_double(
        quarterly_rollup(read_postings(spark, data_dir)).drop(
            "gross_profit", "gross_margin"
        )
    )


def pnl_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-step revenue-to-EBITDA waterfall per company and month."""
    return cast_decimals_to_double(
        waterfall(profit_and_loss(read_postings(spark, data_dir)))
    )


def trend_series(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 3, 1)
) -> DataFrame:
    """Monthly revenue, EBITDA and EBITDA margin of every company through the month `as_of`."""
    return cast_decimals_to_double(
        select_trend_series(
            profit_and_loss(filter_through_month(read_postings(spark, data_dir), as_of))
        )
    )


def ytd_totals(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 5, 1)
) -> DataFrame:
    """Return each company's total revenue and EBITDA from January through the `as_of` month."""
    return cast_decimals_to_double(
        period_totals(
            profit_and_loss(filter_year_to_date(read_postings(spark, data_dir), as_of))
        )
    )


def pivot_month_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each company's monthly totals into one column per standard account and one for all others."""
    return cast_decimals_to_double(
        pivots.pivot_accounts(read_postings(spark, data_dir), COMPANY_MONTH_KEYS)
    )


def pivot_months(
    spark: SparkSession,
    data_dir: str,
    last: dt.date = dt.date(2025, 8, 1),
    months: int = 24,
) -> DataFrame:
    """Pivot the ledger for controllers: one row per unit and account, one column per month through `last`."""
    return cast_decimals_to_double(
        pivots.pivot_months(read_postings(spark, data_dir), last, months)
    )
