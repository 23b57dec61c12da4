"""Cross-company queries: ownership groups, peer benchmarks and portfolio-wide statistics."""

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import portfolio
from ledgerkit.operators.ownership import consolidate, find_ultimate_parents
from ledgerkit.operators.pnl import profit_and_loss
from ledgerkit.schemas import cast_decimals_to_double
from ledgerkit.sources.tables import read_postings, read_table


def ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's ultimate parent, flagging cycles in the ownership hierarchy."""
    return find_ultimate_parents(read_table(spark, data_dir, "companies"))


def group_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the monthly P&L of each company and its direct and indirect subsidiaries."""
    consolidated_pnl = consolidate(
        read_postings(spark, data_dir), read_table(spark, data_dir, "companies")
    )
    return cast_decimals_to_double(
        consolidated_pnl.drop("gross_profit", "gross_margin")
    )


def approx_margin_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate EBITDA margin quartiles per sector and month for peer benchmarking."""
    pnl = profit_and_loss(read_postings(spark, data_dir))
    return portfolio.margin_benchmarks(pnl, read_table(spark, data_dir, "companies"))


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of companies, business units and journals per month and per year."""
    return portfolio.reporting_coverage(read_postings(spark, data_dir))


def approx_posting_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of posting size per account and year, for use as review thresholds."""
    return portfolio.posting_thresholds(read_postings(spark, data_dir))
