"""Company financials broken down by business unit."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import units
from ledgerkit.operators.kpis import compute_kpis
from ledgerkit.operators.periods import filter_to_month
from ledgerkit.operators.pivots import pivot_accounts
from ledgerkit.plans.shared import unit_kpi_basis
from ledgerkit.schemas import UNIT_KEYS, cast_decimals_to_double
from ledgerkit.sources.tables import read_postings


def _unit_table(
    spark: SparkSession, data_dir: str, month: dt.date | None, ascending: bool = False
) -> DataFrame:
    facts = read_postings(spark, data_dir)
    return units.unit_table_from_facts(
        filter_to_month(facts, month) if month else facts, ascending
    )


def pnl_by_unit(
    spark: SparkSession, data_dir: str, month: dt.date | None = None
) -> DataFrame:
    """Return each unit's revenue, EBITDA and margin, ranked by descending revenue.

    `month` defaults to each company's latest month.
    """
    return cast_decimals_to_double(_unit_table(spark, data_dir, month))


def sort_units_by_revenue(
    spark: SparkSession, data_dir: str, month: dt.date | None = None
) -> DataFrame:
    """Return `pnl_by_unit` ranked by ascending revenue, the plotting order of a horizontal bar chart."""
    return cast_decimals_to_double(_unit_table(spark, data_dir, month, ascending=True))


def format_unit_table(
    spark: SparkSession, data_dir: str, month: dt.date | None = None
) -> DataFrame:
    """Return the `pnl_by_unit` table as formatted strings, in display order."""
    return units.format_figures(_unit_table(spark, data_dir, month))


def pivot_unit_account(
    spark: SparkSession, data_dir: str, month: dt.date = dt.date(2025, 6, 1)
) -> DataFrame:
    """Pivot each unit's totals for `month` into one column per standard account and one for all others."""
    return cast_decimals_to_double(
        pivot_accounts(
            units.drop_unassigned_rows(
                filter_to_month(read_postings(spark, data_dir), month)
            ),
            UNIT_KEYS,
        )
    )


def unit_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's share of its company's revenue, with its EBITDA margin, in every month."""
    return cast_decimals_to_double(
        units.revenue_mix(units.unit_lines(read_postings(spark, data_dir)))
    )


def allocate_unassigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate amounts booked without a unit across units, so that unit EBITDA sums to company EBITDA."""
    return cast_decimals_to_double(
        units.allocate_unassigned(units.unit_lines(read_postings(spark, data_dir)))
    )


def ebitda_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's month-over-month EBITDA change by unit and P&L line."""
    return cast_decimals_to_double(
        units.ebitda_bridge(units.unit_lines(read_postings(spark, data_dir)))
    )


def unit_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's monthly KPIs, measured against its own budget."""
    return cast_decimals_to_double(
        compute_kpis(unit_kpi_basis(spark, data_dir), UNIT_KEYS)
    )
