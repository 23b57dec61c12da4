"""Helpers shared by the named query modules."""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators.kpis import kpi_basis
from ledgerkit.operators.periods import filter_through_month
from ledgerkit.operators.pnl import profit_and_loss
from ledgerkit.operators.units import drop_unassigned_rows
from ledgerkit.schemas import UNIT_KEYS, UNIT_MONTH_KEYS
from ledgerkit.scratch import scratch_scope
from ledgerkit.sinks.files import require_file_access
from ledgerkit.sinks.releases import Draft, ReleaseStore
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_postings, read_table


def company_kpi_basis(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Return the exact amounts used to compute each company's KPIs, for each month through `as_of`."""
    pnl = profit_and_loss(filter_through_month(read_postings(spark, data_dir), as_of))
    return kpi_basis(pnl, read_table(spark, data_dir, "budgets"))


def unit_kpi_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact amounts used to compute each business unit's KPIs, from its own postings and budget."""
    pnl = profit_and_loss(
        drop_unassigned_rows(read_postings(spark, data_dir)), UNIT_MONTH_KEYS
    )
    return kpi_basis(pnl, read_table(spark, data_dir, "budgets"), UNIT_KEYS)


@contextmanager
def refreshing(
    spark: SparkSession, out_dir: str | None, job: str, with_files: bool = False
) -> Iterator[Draft]:
    """Yield a draft that fully replaces the previous output of `job`. Intermediate tables are removed on exit."""
    output = Output(spark, out_dir)
    if with_files:
        require_file_access(output)
    with scratch_scope(), ReleaseStore(output).replacing(job) as draft:
        yield draft
