"""Build and maintain persisted tables derived from the ledger and the workbooks.

The incremental queries backfill by replaying the history in the data directory batch by batch. For
daily runs, call the underlying jobs with each new batch instead.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.jobs.exporting import export_ledger, read_exported_cells
from ledgerkit.jobs.ledger_refresh import RestatedActuals, add_bookings
from ledgerkit.jobs.loading import load_ledger
from ledgerkit.jobs.reporting import report_from_ledger
from ledgerkit.jobs.workbook_refresh import extend_history, refresh_current_actuals
from ledgerkit.operators import vintages
from ledgerkit.operators.restatements import (
    to_override_candidates,
    compute_override_impact,
    get_latest_overrides,
)
from ledgerkit.plans.shared import refreshing
from ledgerkit.schemas import COMPANY_MONTH_KEYS, TIMESTAMP_NTZ, cast_decimals_to_double
from ledgerkit.scratch import scratch_scope
from ledgerkit.sinks.merging import COMPANY_BUCKETS, MONTH_BUCKETS
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_postings, read_table
from ledgerkit.sources.workbooks import read_workbooks


def monthly_actuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the ledger into a persisted monthly fact table sorted by date, quarantining invalid lines."""
    return cast_decimals_to_double(
        load_ledger(read_table(spark, data_dir, "ledger"), Output(spark, out_dir))
    )


def write_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Write the latest report as Parquet, overwrite it with a CSV report for `as_of`, and return the CSV unit table."""
    with scratch_scope():
        ledger = read_table(spark, data_dir, "ledger")
        budgets = read_table(spark, data_dir, "budgets")
        out = Output(spark, out_dir)
        report_from_ledger(ledger, budgets, out, "parquet")
        return cast_decimals_to_double(
            report_from_ledger(ledger, budgets, out, "csv", as_of)["units"].drop(
                "position"
            )
        )


def export_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each company's ledger and budget as an XLSX workbook, then read back and return the P&L cells."""
    with refreshing(spark, out_dir, "the workbook export", with_files=True) as out:
        ledger = read_table(spark, data_dir, "ledger")
        budgets = read_table(spark, data_dir, "budgets")
        export_ledger(ledger, budgets, out)
    return read_exported_cells(out)


def _run_in_two_batches(
    workbooks: DataFrame, job: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Simulate incremental arrival by running `job` on the first half of the workbooks, then on all of them."""
    median_id = workbooks.agg(F.percentile_approx("workbook_id", 0.5)).first()[0]
    job(workbooks.where(F.col("workbook_id") <= F.lit(median_id)))
    return job(workbooks)


def refresh_actuals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = COMPANY_BUCKETS,
) -> DataFrame:
    """Incrementally refresh actuals from each company's latest valid workbook and return monthly control totals."""
    refresh_job = partial(
        refresh_current_actuals, out=Output(spark, out_dir), buckets=buckets
    )
    actuals = _run_in_two_batches(read_workbooks(spark, data_dir), refresh_job)
    actuals_by_month = actuals.groupBy(*COMPANY_MONTH_KEYS, "workbook_id")
    return cast_decimals_to_double(
        actuals_by_month.agg(F.count("*").alias("facts"), F.sum("value").alias("total"))
    )


def merge_workbook_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = COMPANY_BUCKETS,
) -> DataFrame:
    """Merge rolling workbooks into one history table, taking each month from the latest file that contains it."""
    merge_job = partial(extend_history, out=Output(spark, out_dir), buckets=buckets)
    history = _run_in_two_batches(read_workbooks(spark, data_dir), merge_job)
    return cast_decimals_to_double(history.drop("saved_at"))


def incremental_pnl_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[dt.date] = (dt.date(2025, 7, 1), dt.date(2025, 8, 1)),
    buckets: int = MONTH_BUCKETS,
) -> DataFrame:
    """Build the monthly P&L table incrementally from batches of bookings split at the start of each cutoff date.

    The last batch is submitted twice to simulate a scheduler retry. The load is idempotent, so it is applied once.
    """
    ledger = read_table(spark, data_dir, "ledger")
    out = Output(spark, out_dir)
    cutoff_filters = [
        F.col("booked_at") >= F.lit(cutoff).cast(TIMESTAMP_NTZ)
        for cutoff in sorted(cutoffs)
    ]
    batches = [
        ledger.where(start & ~end)
        for start, end in pairwise([F.lit(True), *cutoff_filters, F.lit(False)])
    ]
    for batch_id, bookings in enumerate(batches, 1):
        add_bookings(bookings, batch_id, out, buckets=buckets)
    pnl = add_bookings(batches[-1], len(batches), out, buckets=buckets)
    return cast_decimals_to_double(pnl.drop("gross_profit", "gross_margin"))


def apply_restatements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = MONTH_BUCKETS,
) -> DataFrame:
    """Write the ledger's monthly actuals, then merge in controller overrides as updates, inserts and deletes."""
    actuals = RestatedActuals(Output(spark, out_dir), buckets)
    actuals.load(read_table(spark, data_dir, "ledger"))
    actuals.restate(read_table(spark, data_dir, "restatements"))
    return cast_decimals_to_double(actuals.read())


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of controller overrides on each company's monthly revenue and EBITDA."""
    overrides = get_latest_overrides(
        to_override_candidates(read_table(spark, data_dir, "restatements"))
    )
    return cast_decimals_to_double(
        compute_override_impact(read_postings(spark, data_dir), overrides)
    )


def pnl_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    known_on: dt.date | None = None,
) -> DataFrame:
    """Write the version history of monthly revenue and EBITDA; return it in full, or as of `known_on` if given."""
    overrides = to_override_candidates(read_table(spark, data_dir, "restatements"))
    versions = Output(spark, out_dir).write(
        "versions", vintages.pnl_versions(read_postings(spark, data_dir), overrides)
    )
    return cast_decimals_to_double(
        vintages.get_versions_as_of(versions, known_on) if known_on else versions
    )
