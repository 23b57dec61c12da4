"""Queries over spreadsheets delivered as cell exports (`sheet_cells`) or in a wide-format template (`wide_pnl`)."""

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.jobs.reporting import report_from_sheets
from ledgerkit.operators import headings, wide
from ledgerkit.plans.shared import refreshing
from ledgerkit.schemas import cast_decimals_to_double
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import load_cell_exports
from ledgerkit.sources.tables import read_table


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of each sheet's raw cells with their column headers, excluding banner rows."""
    return headings.promote_header(read_table(spark, data_dir, "sheet_cells"))


def parse_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each P&L column header as a month, flagging unparseable headers and duplicate months."""
    return headings.parse_month_headings(read_table(spark, data_dir, "sheet_cells"))


def tidy_sheet_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert exported P&L sheets to long-format facts. Invalid sheets are written to `rejected` with the reason."""
    delivery = load_cell_exports(
        read_table(spark, data_dir, "sheet_cells"), pnl_only=True
    )
    Output(spark, out_dir).write("rejected", delivery.rejected)
    return cast_decimals_to_double(delivery.facts())


def sheet_cells_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all report tables for the companies that send cell exports, and return their KPIs."""
    with refreshing(spark, out_dir, "the cell export report") as draft:
        delivery = load_cell_exports(read_table(spark, data_dir, "sheet_cells"))
        return cast_decimals_to_double(report_from_sheets(delivery, draft)["kpis"])


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill business units onto the account rows of the wide sheets, recording each unit's source row."""
    filled = wide.forward_fill_units(read_table(spark, data_dir, "wide_pnl"))
    return filled.select(
        "entity", "row_idx", "business_unit", "unit_row_idx", "account"
    )


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sheets to long-format facts, treating blank cells as zero."""
    return cast_decimals_to_double(
        wide.unpivot_months(read_table(spark, data_dir, "wide_pnl"))
    )


def coerced_amounts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts entered in the wide sheets that are coerced to zero during parsing, for controllers to fix."""
    return wide.find_coerced_amounts(read_table(spark, data_dir, "wide_pnl"))
