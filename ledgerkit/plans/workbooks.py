"""Read, validate and report on manually maintained XLSX workbooks."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.jobs.archiving import WorkbookArchive
from ledgerkit.jobs.loading import load_sheets, scan_files, validate_files
from ledgerkit.jobs.publishing import publish_documents, publish_pages
from ledgerkit.jobs.releasing import (
    backfill_releases,
    get_release_history,
    get_release_revisions,
)
from ledgerkit.jobs.reporting import (
    prepare_dashboard,
    prepare_month_views,
    report_from_sheets,
)
from ledgerkit.jobs.scheme_reporting import report_by_scheme
from ledgerkit.operators.sheets import zeroed_amounts
from ledgerkit.operators.units import month_views
from ledgerkit.operators.versions import changed_figures
from ledgerkit.plans.shared import refreshing
from ledgerkit.schemas import TIMESTAMP_NTZ, cast_decimals_to_double
from ledgerkit.scratch import materialize_with_cleanup, scratch_scope
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import all_versions, get_latest_valid_workbooks
from ledgerkit.sources.tables import read_companies, read_roles
from ledgerkit.sources.workbooks import read_workbooks

_DEFAULT_CUTOFFS = (dt.date(2025, 9, 10),)


def scan_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets: Sequence[str] | None = None,
) -> DataFrame:
    """Return the cells of every workbook, optionally limited to `sheets`, and write a list of unreadable files."""
    return scan_files(read_workbooks(spark, data_dir), Output(spark, out_dir), sheets)


def archive_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new workbooks into the versioned archive and return its log, with duplicate deliveries flagged."""
    archive = WorkbookArchive(Output(spark, out_dir))
    archive.take_in(data_dir)
    return archive.log()


def validate_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each workbook's validation result, flagging each company's current one. Rejections are persisted."""
    results = materialize_with_cleanup(
        lambda: validate_files(read_workbooks(spark, data_dir), Output(spark, out_dir)),
        "verdicts",
    )
    return results.select("workbook_id", "entity", "verdict", "is_current")


def load_actuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the P&L sheet of each company's latest valid workbook as long-format monthly facts."""
    with scratch_scope():
        delivery = get_latest_valid_workbooks(read_workbooks(spark, data_dir))
        return cast_decimals_to_double(
            load_sheets(delivery, Output(spark, out_dir), ["actuals"])["actuals"]
        )


def load_budget(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the budget sheet of each company's latest valid workbook."""
    with scratch_scope():
        delivery = get_latest_valid_workbooks(read_workbooks(spark, data_dir))
        return cast_decimals_to_double(
            load_sheets(delivery, Output(spark, out_dir), ["budget"])["budget"]
        )


def workbook_amounts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells coerced to zero in each company's latest valid workbook, for its controller to fix."""
    workbooks = read_workbooks(spark, data_dir)
    return materialize_with_cleanup(
        lambda: zeroed_amounts(get_latest_valid_workbooks(workbooks).typed_facts()),
        "zeroed-amounts",
    )


def workbook_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts added, removed or changed between consecutive valid workbook versions."""

    def compute_changes() -> DataFrame:
        delivery = all_versions(read_workbooks(spark, data_dir))
        return changed_figures(delivery.facts(), delivery.accepted)

    return cast_decimals_to_double(
        materialize_with_cleanup(compute_changes, "changed-figures")
    )


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write the actuals, budget, monthly P&L, unit P&L and KPI tables from the workbooks, and return the KPIs."""
    with refreshing(spark, out_dir, "the workbook report") as out:
        delivery = get_latest_valid_workbooks(read_workbooks(spark, data_dir))
        return cast_decimals_to_double(report_from_sheets(delivery, out, roles)["kpis"])


def dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write the dashboard tables for every company and month, and return the KPIs."""
    with refreshing(spark, out_dir, "the dashboard") as out:
        delivery = get_latest_valid_workbooks(read_workbooks(spark, data_dir))
        companies = read_companies(spark, data_dir)
        return cast_decimals_to_double(
            prepare_dashboard(delivery, companies, out, roles)["kpis"]
        )


def dashboard_month_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write and return the dashboard view for each month: company title, month picker navigation and ranked units."""
    with refreshing(spark, out_dir, "the month views") as out:
        delivery = get_latest_valid_workbooks(read_workbooks(spark, data_dir))
        companies = read_companies(spark, data_dir)
        tables = prepare_month_views(delivery, companies, out, roles)
    return cast_decimals_to_double(month_views(tables["months"], tables["units"]))


def role_scheme_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roles: AccountRoles | None = None,
) -> DataFrame:
    """Write all report tables and pages using each company's role scheme, or `roles` for all companies if given."""
    with refreshing(spark, out_dir, "the report by scheme", with_files=True) as out:
        delivery = get_latest_valid_workbooks(read_workbooks(spark, data_dir))
        companies = read_companies(spark, data_dir)
        tables = report_by_scheme(
            delivery, companies, out, roles or read_roles(spark, data_dir)
        )
    return cast_decimals_to_double(tables["kpis"])


def management_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write each company's monthly report as an HTML page, and return its formatted metrics along with the page."""
    with refreshing(spark, out_dir, "the report pages", with_files=True) as out:
        delivery = get_latest_valid_workbooks(read_workbooks(spark, data_dir))
        companies = read_companies(spark, data_dir)
        return out.write("reports", publish_pages(delivery, companies, out, roles))


def report_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write each company's monthly report as an A4 PDF with three charts, and return the list of files."""
    with refreshing(spark, out_dir, "the report documents", with_files=True) as out:
        delivery = get_latest_valid_workbooks(read_workbooks(spark, data_dir))
        return publish_documents(delivery, read_companies(spark, data_dir), out, roles)


def publish_report_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[dt.date] = _DEFAULT_CUTOFFS,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Publish one release per cutoff date plus one from all files, and return the release history for comparison.

    Each release contains the tables, dashboard and PDFs. A cutoff's release uses the files saved before
    that date. Reruns are idempotent and add only what is missing.
    """
    out = Output(spark, out_dir)
    cutoff_filters = [
        F.col("saved_at") < F.lit(cutoff).cast(TIMESTAMP_NTZ)
        for cutoff in sorted(cutoffs)
    ]
    with scratch_scope():
        workbooks = read_workbooks(spark, data_dir)
        companies = read_companies(spark, data_dir)
        backfill_releases(
            workbooks, [*cutoff_filters, F.lit(True)], companies, out, roles
        )
    return cast_decimals_to_double(get_release_history(out))


def release_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[dt.date] = _DEFAULT_CUTOFFS,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Return the published monthly P&L amounts revised, added or removed by files saved since the last cutoff date.

    Runs `publish_report_releases` first to publish any releases missing from `out_dir`.
    """
    out = Output(spark, out_dir)
    publish_report_releases(spark, data_dir, out.folder, cutoffs, roles)
    return cast_decimals_to_double(get_release_revisions(out, len(cutoffs) + 1))
