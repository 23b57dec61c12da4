"""Load source data into normalized tables, recording all rejected files and quarantined rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ledgerkit.concurrency import run_concurrently
from ledgerkit.operators.ledger import (
    aggregate_monthly_figures,
    postings,
    skipped_lines,
)
from ledgerkit.operators.ordering import with_range_positions, sort_into_ranges
from ledgerkit.operators.quality import summarize_faults, faulty_lines
from ledgerkit.operators.versions import mark_current
from ledgerkit.schemas import ACTUALS, BUDGET, FACT_KEYS, conform_to_schema
from ledgerkit.settings import DEFAULT_TEMPLATE, SheetTemplate
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import Delivery, all_versions
from ledgerkit.sources.workbooks import extract_cells, decode, get_file_statuses


def scan_files(
    workbooks: DataFrame, out: Output, sheets: Collection[str] | None = None
) -> DataFrame:
    """Extract the cells of `workbooks`, optionally limited to `sheets`. Corrupt files are listed in `unreadable`."""
    decoded = out.write("sheet_rows", decode(workbooks, sheets))
    out.write("unreadable", get_file_statuses(decoded).dropna(subset="damage"))
    return extract_cells(decoded)


def validate_files(
    workbooks: DataFrame, out: Output, template: SheetTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Validate each file and return its `verdict` and `is_current` flag. Invalid files are listed in `rejected`."""
    delivery = all_versions(workbooks, template)
    out.write("rejected", delivery.rejected)
    return mark_current(delivery.verdicts())


def load_sheets(
    delivery: Delivery, out: Output, tables: Collection[str] = ("actuals", "budget")
) -> dict[str, DataFrame]:
    """Write the delivery's `actuals`, its `budget` or both, and the list of `rejected` spreadsheets."""
    writers = {
        "actuals": lambda: out.write(
            "actuals", conform_to_schema(delivery.facts(), ACTUALS, "actuals")
        ),
        "budget": lambda: out.write(
            "budget", conform_to_schema(delivery.budget(), BUDGET, "budget")
        ),
    }
    selected_writers = {table: writers[table] for table in tables}
    return run_concurrently(
        out.spark,
        **selected_writers,
        rejected=lambda: out.write("rejected", delivery.rejected)
    )


def load_ledger(ledger: DataFrame, out: Output) -> DataFrame:
    """Aggregate the ledger into monthly `actuals`, sorted by company and date; invalid lines go to `quarantine`.

    Returns the stored figures with their `position` in the company's history.
    """
    figures = sort_into_ranges(aggregate_monthly_figures(postings(ledger)), FACT_KEYS)
    tables = run_concurrently(
        out.spark,
        actuals=lambda: out.write("actuals", figures),
        quarantine=lambda: out.write("quarantine", skipped_lines(ledger)),
    )
    return with_range_positions(tables["actuals"], ["entity"])


def check_ledger(ledger: DataFrame, out: Output) -> DataFrame:
    """Write lines that fail data quality checks to `faulty_lines` with their reasons, and return counts per company."""
    return summarize_faults(ledger, out.write("faulty_lines", faulty_lines(ledger)))
