"""End-to-end pipeline from spreadsheets to report tables and HTML, for companies with different charts of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.concurrency import run_concurrently
from ledgerkit.functions.accounts import PNL_LINES
from ledgerkit.jobs.loading import load_sheets
from ledgerkit.jobs.publishing import write_html_reports
from ledgerkit.operators.kpis import KPI_MEASURES, kpi_basis, compute_kpis, latest
from ledgerkit.operators.pnl import build_statement, sum_columns
from ledgerkit.operators.schemes import line_totals_by_scheme, with_roles
from ledgerkit.operators.units import unit_table
from ledgerkit.rendering.content import ReportContent, headlines
from ledgerkit.schemas import COMPANY_MONTH_KEYS, UNIT_MONTH_KEYS
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import Delivery

_TOTAL_COLUMNS = (*PNL_LINES, "unmapped")
# Identity mapping for rows whose account has already been replaced by its role.
_IDENTITY_ROLES = AccountRoles(*((line,) for line in PNL_LINES))


def report_by_scheme(
    delivery: Delivery,
    companies: DataFrame,
    out: Output,
    roles: DataFrame | AccountRoles = DEFAULT_ROLES,
) -> dict[str, DataFrame]:
    """Write and return `actuals`, `budget`, `rejected`, `pnl`, `units` and `kpis`, and write each company's HTML report.

    `roles` is either a table of role schemes, assigned per company in `companies`, or one mapping for all companies.
    """
    loaded = load_sheets(delivery, out)
    lines = materialize(
        line_totals_by_scheme(loaded["actuals"], UNIT_MONTH_KEYS, companies, roles),
        "unit-lines",
    )
    pnl = build_statement(
        lines.groupBy(*COMPANY_MONTH_KEYS, "scheme").agg(*sum_columns(_TOTAL_COLUMNS))
    )
    tables = run_concurrently(
        out.spark,
        pnl=lambda: out.write("pnl", pnl),
        units=lambda: out.write("units", unit_table(lines)),
    )

    budget = with_roles(loaded["budget"], companies, roles).withColumn(
        "account", F.col("account_role")
    )
    basis = materialize(
        latest(kpi_basis(tables["pnl"], budget, roles=_IDENTITY_ROLES)), "kpi-basis"
    )
    kpis = compute_kpis(basis, ["entity", "scheme", *_TOTAL_COLUMNS[1:]])
    tables["kpis"] = out.write(
        "kpis",
        kpis.select("entity", "scheme", "month", *_TOTAL_COLUMNS, *KPI_MEASURES[1:]),
    )
    write_html_reports(
        ReportContent(headlines(basis, companies), tables["pnl"], tables["units"]), out
    )
    return loaded | tables
