"""Ledger data quality checks that flag issues for controllers to fix."""

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.jobs.loading import check_ledger
from ledgerkit.operators import quality, schemes
from ledgerkit.operators.ledger import aggregate_monthly_figures
from ledgerkit.schemas import cast_decimals_to_double
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import load_cell_exports
from ledgerkit.sources.tables import read_postings, read_table


def validate_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count incomplete and duplicate ledger rows per company, and write them out.

    Reports skip these rows, treat them as zero, leave them unassigned or double-count them.
    """
    return cast_decimals_to_double(
        check_ledger(read_table(spark, data_dir, "ledger"), Output(spark, out_dir))
    )


def unit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where unit totals do not reconcile to the company total because rows have no business unit."""
    return cast_decimals_to_double(
        quality.reconcile_units(read_postings(spark, data_dir))
    )


def sheet_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where revenue or EBITDA differs between a company's exported P&L sheet and its ledger."""
    delivery = load_cell_exports(
        read_table(spark, data_dir, "sheet_cells"), pnl_only=True
    )
    return cast_decimals_to_double(
        quality.reconcile_sources(delivery.facts(), read_postings(spark, data_dir))
    )


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are not mapped to a P&L line, suggesting corrections for misspelled names."""
    companies = read_table(spark, data_dir, "companies")
    role_schemes = read_table(spark, data_dir, "role_schemes")
    return cast_decimals_to_double(
        schemes.unmapped_accounts(
            read_postings(spark, data_dir), companies, role_schemes
        )
    )


def late_posting_impact(
    spark: SparkSession, data_dir: str, reporting_day: int = 8
) -> DataFrame:
    """Compare monthly totals as of `reporting_day` of the next month with final totals including late postings."""
    return cast_decimals_to_double(
        quality.late_posting_impact(read_postings(spark, data_dir), reporting_day)
    )


def unusual_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly figures that are outliers within their own time series and are likely data entry errors."""
    return cast_decimals_to_double(
        quality.find_outliers(aggregate_monthly_figures(read_postings(spark, data_dir)))
    )
