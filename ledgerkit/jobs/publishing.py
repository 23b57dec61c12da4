"""Publish each company's management report as HTML or PDF."""

from pyspark.sql import DataFrame

from ledgerkit.concurrency import run_concurrently
from ledgerkit.formats.pdf_writer import PageElement, pack_document
from ledgerkit.formats.tasks import pack_text
from ledgerkit.functions.file_names import file_name
from ledgerkit.operators.kpis import kpi_basis
from ledgerkit.operators.units import company_pnl, unit_lines, unit_table
from ledgerkit.rendering.content import ReportContent, headlines
from ledgerkit.rendering.marks import DRAWING_ORDER
from ledgerkit.rendering.paper import document_marks
from ledgerkit.rendering.web import build_page_fragments, assemble_pages
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles
from ledgerkit.sinks.files import require_file_access, write_files
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import Delivery


def _build_report_content(
    delivery: Delivery, companies: DataFrame, out: Output, roles: AccountRoles
) -> ReportContent:
    """Compute the report content, and write the list of `rejected` spreadsheets."""
    require_file_access(out)
    loaded = run_concurrently(
        out.spark,
        lines=lambda: unit_lines(delivery.facts(), roles),
        budget=delivery.budget,
        rejected=lambda: out.write("rejected", delivery.rejected),
    )
    pnl = company_pnl(loaded["lines"])
    basis = kpi_basis(pnl, loaded["budget"], roles=roles)
    tables = run_concurrently(
        out.spark,
        headlines=lambda: materialize(headlines(basis, companies), "headlines"),
        pnl=lambda: materialize(pnl, "pnl"),
        units=lambda: materialize(unit_table(loaded["lines"]), "units"),
    )
    return ReportContent(**tables)


def write_html_reports(content: ReportContent, out: Output) -> DataFrame:
    """Write `pages/files/<entity>.html` for every company in `content`, and return each `page`."""
    pages = materialize(assemble_pages(build_page_fragments(content)), "pages")
    write_files(
        out, "pages", pages.select("*", file_name("html")), (), ["page"], pack_text
    )
    return pages


def write_pdf_reports(content: ReportContent, out: Output) -> DataFrame:
    """Write `documents/files/<entity>.pdf` for every company of `content`, and return the list of files."""
    page_elements = document_marks(content).select("*", file_name("pdf"))
    return write_files(
        out,
        "documents",
        page_elements,
        ["page", *DRAWING_ORDER],
        PageElement._fields,
        pack_document,
    )


def publish_pages(
    delivery: Delivery,
    companies: DataFrame,
    out: Output,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write `pages/files/<entity>.html` for every company, and return its formatted headlines with the `page`."""
    content = _build_report_content(delivery, companies, out, roles)
    return content.headlines.join(write_html_reports(content, out), "entity")


def publish_documents(
    delivery: Delivery,
    companies: DataFrame,
    out: Output,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write `documents/files/<entity>.pdf` for every company, and return the list of files.

    A file whose names have characters outside Western European scripts is listed with a `warning`.
    """
    return write_pdf_reports(
        _build_report_content(delivery, companies, out, roles), out
    )
