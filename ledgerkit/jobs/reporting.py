"""Build report tables from spreadsheets or the ledger, and precompute dashboard tables."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.concurrency import run_concurrently
from ledgerkit.functions.months import PICKER_LABEL, REPORT_PERIOD
from ledgerkit.jobs.loading import load_sheets
from ledgerkit.operators.kpis import KPI_MEASURES, kpi_basis, compute_kpis, latest
from ledgerkit.operators.ledger import postings
from ledgerkit.operators.periods import available_months, filter_through_month
from ledgerkit.operators.pnl import waterfall
from ledgerkit.operators.units import (
    company_pnl,
    monthly_unit_tables,
    unit_lines,
    unit_table,
)
from ledgerkit.operators.variance import budget_bars
from ledgerkit.rendering.content import with_company_name
from ledgerkit.schemas import require_columns
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles
from ledgerkit.sinks.releases import ReleaseStore
from ledgerkit.sinks.tables import Output, require_format
from ledgerkit.sources.deliveries import Delivery


def write_statements(
    lines: DataFrame,
    budgets: DataFrame,
    out: Output,
    roles: AccountRoles,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write and return `pnl`, `units` and `kpis`, computed from the output of `unit_lines`."""
    pnl = company_pnl(lines)
    kpis = compute_kpis(latest(kpi_basis(pnl, budgets, roles=roles)))
    return run_concurrently(
        out.spark,
        pnl=lambda: out.write("pnl", pnl, file_format),
        units=lambda: out.write("units", unit_table(lines), file_format),
        kpis=lambda: out.write("kpis", kpis, file_format),
    )


def report_from_sheets(
    delivery: Delivery, out: Output, roles: AccountRoles = DEFAULT_ROLES
) -> dict[str, DataFrame]:
    """Write and return `actuals`, `budget`, `rejected`, the monthly `pnl`, and the latest `units` and `kpis`."""
    loaded = load_sheets(delivery, out)
    return loaded | write_statements(
        unit_lines(loaded["actuals"], roles), loaded["budget"], out, roles
    )


def report_from_ledger(
    ledger: DataFrame,
    budgets: DataFrame,
    out: Output,
    file_format: str = "parquet",
    as_of: dt.date | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
) -> dict[str, DataFrame]:
    """Publish and return `pnl`, `units` and `kpis` as Parquet or CSV, including only months through `as_of`.

    The tables replace the previous report atomically. If validation or a write fails, that report stays in place.
    """
    require_format(file_format)
    require_columns(budgets, ["entity", "account", "budget"], "budgets")
    facts = filter_through_month(postings(ledger), as_of)
    with ReleaseStore(out).replacing("the ledger report") as draft:
        return write_statements(
            unit_lines(facts, roles), budgets, draft, roles, file_format
        )


def _write_sorted_by_company(out: Output, name: str, table: DataFrame) -> DataFrame:
    """Write `table` sorted by `entity` within partitions, so that a filter on one company skips most Parquet pages."""
    return out.write(name, table.sortWithinPartitions("entity"))


def _build_month_view_steps(
    delivery: Delivery, lines: DataFrame, companies: DataFrame, out: Output
) -> dict[str, Callable]:
    """Return the callables that write the `prepare_month_views` tables, keyed by table name."""
    picker = with_company_name(available_months(lines), companies).withColumnRenamed(
        "date", "month"
    )
    period = F.date_format("month", REPORT_PERIOD).alias("period")
    picker = picker.select(
        "entity", "company", "month", "month_label", period, *picker.columns[-3:]
    )
    return {
        "months": lambda: _write_sorted_by_company(out, "months", picker),
        "units": lambda: _write_sorted_by_company(
            out, "units", monthly_unit_tables(lines)
        ),
        "rejected": lambda: _write_sorted_by_company(
            out, "rejected", delivery.rejected
        ),
    }


def prepare_month_views(
    delivery: Delivery,
    companies: DataFrame,
    out: Output,
    roles: AccountRoles = DEFAULT_ROLES,
) -> dict[str, DataFrame]:
    """Write and return `months` (picker options with company names), the ranked `units` per month, and `rejected`."""
    return run_concurrently(
        out.spark,
        **_build_month_view_steps(
            delivery, unit_lines(delivery.facts(), roles), companies, out
        ),
    )


def prepare_dashboard(
    delivery: Delivery,
    companies: DataFrame,
    out: Output,
    roles: AccountRoles = DEFAULT_ROLES,
) -> dict[str, DataFrame]:
    """Write and return dashboard tables precomputed for every month, so that selecting a month only needs a filter.

    The tables are `kpis` (which also holds the trends), `waterfall`, `budget_bars`, the raw `preview` of the
    P&L sheets, and those written by `prepare_month_views`.
    """
    loaded = run_concurrently(
        out.spark,
        lines=lambda: unit_lines(delivery.facts(), roles),
        budget=delivery.budget,
    )
    return write_dashboard(
        delivery, loaded["lines"], loaded["budget"], companies, out, roles
    )


def write_dashboard(
    delivery: Delivery,
    lines: DataFrame,
    budget: DataFrame,
    companies: DataFrame,
    out: Output,
    roles: AccountRoles,
) -> dict[str, DataFrame]:
    """Write and return the `prepare_dashboard` tables from a delivery's precomputed `unit_lines` and `budget`."""

    def write_headline_tables() -> dict[str, DataFrame]:
        basis = materialize(
            kpi_basis(company_pnl(lines), budget, roles=roles), "kpi-basis"
        )
        month_label = F.date_format("month", PICKER_LABEL).alias("month_label")
        tables = {
            "kpis": compute_kpis(basis).select(
                "entity", "month", month_label, *KPI_MEASURES
            ),
            "waterfall": waterfall(basis.withColumnRenamed("month", "date")),
            "budget_bars": budget_bars(basis),
        }
        return run_concurrently(
            out.spark,
            **{
                name: partial(_write_sorted_by_company, out, name, tables[name])
                for name in tables
            },
        )

    results = run_concurrently(
        out.spark,
        headlines=write_headline_tables,
        preview=lambda: _write_sorted_by_company(out, "preview", delivery.preview()),
        **_build_month_view_steps(delivery, lines, companies, out),
    )
    return results.pop("headlines") | results
