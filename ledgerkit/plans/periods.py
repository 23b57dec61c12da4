"""Reporting period queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import periods
from ledgerkit.schemas import cast_decimals_to_double
from ledgerkit.sources.tables import read_postings, read_table


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's month picker options, with the default selection and the previous and next months."""
    return periods.available_months(read_postings(spark, data_dir))


def month_spine(
    spark: SparkSession,
    data_dir: str,
    last: dt.date = dt.date(2025, 8, 1),
    months: int = 24,
) -> DataFrame:
    """Build a monthly date spine through `last` for each registered company, flagging the months it reported."""
    companies = read_table(spark, data_dir, "companies")
    return periods.month_spine(companies, read_postings(spark, data_dir), last, months)


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest month, which is its default reporting month."""
    return periods.latest_months(read_postings(spark, data_dir))


def latest_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal lines for each company's latest month."""
    postings = read_postings(spark, data_dir)
    latest_postings = cast_decimals_to_double(
        periods.filter_to_latest_month(
            postings, spread_by=["journal_id", "business_unit", "account"]
        )
    )
    return latest_postings.select(
        "journal_id",
        "entity",
        "posting_date",
        "business_unit",
        "account",
        "amount",
        "memo",
    )
