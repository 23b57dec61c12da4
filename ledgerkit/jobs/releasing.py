"""Refresh report tables, dashboard tables and PDFs, and publish them together as a numbered release."""

import hashlib
from collections.abc import Callable, Sequence
from contextvars import copy_context
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.concurrency import run_concurrently
from ledgerkit.jobs.loading import load_sheets
from ledgerkit.jobs.publishing import write_pdf_reports
from ledgerkit.jobs.reporting import write_dashboard, write_statements
from ledgerkit.operators.kpis import kpi_basis
from ledgerkit.operators.revisions import diff_statements
from ledgerkit.operators.units import unit_lines
from ledgerkit.rendering.content import ReportContent, headlines
from ledgerkit.schemas import WORKBOOKS, conform_to_schema
from ledgerkit.scratch import materialize, scratch_scope
from ledgerkit.settings import (
    DEFAULT_ROLES,
    DEFAULT_TEMPLATE,
    AccountRoles,
    SheetTemplate,
)
from ledgerkit.sinks.files import require_file_access
from ledgerkit.sinks.releases import Draft, Release, ReleaseStore
from ledgerkit.sinks.seals import (
    CHECKSUM_TABLE,
    find_checksum_mismatches,
    write_checksums,
)
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import (
    Delivery,
    all_versions,
    get_latest_valid_workbooks,
)


class IncompleteReleaseError(ValueError):
    """Raised when a release is rejected because it is missing too many of the live release's companies."""


def _fingerprint_inputs(
    workbooks: DataFrame, companies: DataFrame, *settings: object
) -> str:
    """Hash the inputs and settings. File content is not read, since a modified file gets a new id."""
    tables = conform_to_schema(workbooks, WORKBOOKS, "workbooks").drop(
        "content"
    ), companies.select("entity", "company_name")
    checksums = [
        tuple(df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20)"))).first())
        for df in tables
    ]
    return hashlib.sha256(repr((checksums, settings)).encode()).hexdigest()


def _detect_changes(
    delivery: Delivery, kpis: DataFrame, previous: Release | None
) -> DataFrame:
    """Return each reported company's source workbook, flagged as `new`, `updated` or `unchanged` since `previous`."""
    sources = delivery.accepted.select("entity", "workbook_id").join(
        kpis, "entity", "left_semi"
    )
    if previous is None:
        return sources.withColumn("change", F.lit("new"))
    previous_id = F.col("previous_id")
    change = (
        F.when(previous_id.isNull(), "new")
        .when(previous_id == F.col("workbook_id"), "unchanged")
        .otherwise("updated")
    )
    previous_sources = previous.read("changes").select(
        "entity", F.col("workbook_id").alias("previous_id")
    )
    return sources.join(previous_sources, "entity", "left").select(
        "entity", "workbook_id", change.alias("change")
    )


def _check_company_coverage(
    reported: DataFrame, previous: Release, max_lost: float
) -> None:
    """Raise if the fraction of `previous` companies missing from `reported` (one row per company) exceeds `max_lost`."""
    joined = previous.read("changes").join(
        reported.select("entity", F.lit(True).alias("stays")), "entity", "left"
    )
    missing_entity = F.when(F.col("stays").isNull(), F.col("entity"))
    previous_count, missing_count, example = joined.agg(
        F.count("*"), F.count(missing_entity), F.min(missing_entity)
    ).first()
    if missing_count and missing_count / previous_count > max_lost:
        raise IncompleteReleaseError(
            f"{missing_count} of the {previous_count} companies in release {previous.number} would be lost, such as {example!r}; "
            "that release stays live"
        )


def _write_release(
    delivery: Delivery,
    companies: DataFrame,
    previous: Release | None,
    draft: Draft,
    roles: AccountRoles,
    max_lost: float,
) -> None:
    """Write all release outputs from a single stored fact table, which is aggregated once."""
    report = draft.section("report")
    loaded = load_sheets(delivery, report)
    lines = unit_lines(loaded["actuals"], roles)
    budget = loaded["budget"]

    def write_report_outputs() -> None:
        tables = write_statements(lines, budget, report, roles)
        if previous and max_lost < 1:
            _check_company_coverage(tables["kpis"], previous, max_lost)
        draft.write("changes", _detect_changes(delivery, tables["kpis"], previous))
        report_headlines = materialize(
            headlines(kpi_basis(tables["pnl"], budget, roles=roles), companies),
            "headlines",
        )
        write_pdf_reports(
            ReportContent(report_headlines, tables["pnl"], tables["units"]), draft
        )

    def write_dashboard_outputs() -> None:
        write_dashboard(
            delivery, lines, budget, companies, draft.section("dashboard"), roles
        )

    run_concurrently(
        draft.spark, report=write_report_outputs, dashboard=write_dashboard_outputs
    )


def publish_release(
    workbooks: DataFrame,
    companies: DataFrame,
    out: Output,
    release_no: int | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
    template: SheetTemplate = DEFAULT_TEMPLATE,
    max_lost: float = 1.0,
    unpack: Callable[[], Delivery] | None = None,
) -> Release:
    """Publish the `report` and `dashboard` sections, the PDF `documents` and the `changes` as the next release.

    Safe to retry after an interruption. If the live release was built from the same inputs, it is returned and
    nothing is published. A scheduler that numbers its runs can instead pass the next `release_no`: that release
    is published exactly once, even if the inputs are unchanged. Each release stores the `checksums` of its files.

    A partially copied inbox would produce a consistent but incomplete report. To prevent that, set
    `max_lost` to the maximum fraction of the live release's companies that may be missing from the new one.

    Pass `unpack` to supply a faster equivalent of calling `get_latest_valid_workbooks` on `workbooks`.
    """
    if not 0 <= max_lost <= 1:
        raise ValueError(f"max_lost is a share from 0 to 1, not {max_lost}")
    require_file_access(out)
    releases = ReleaseStore(out)
    fingerprint = _fingerprint_inputs(workbooks, companies, roles, template)
    previous = releases.live()
    next_release_no = previous.number + 1 if previous else 1
    if release_no is None and previous and previous.inputs == fingerprint:
        return previous
    if release_no not in (None, next_release_no):
        if (
            release_no not in releases.numbers()
            or releases.get(release_no).inputs != fingerprint
        ):
            raise ValueError(
                f"release {release_no} cannot be made from these inputs; the next release is {next_release_no}"
            )
        return releases.get(release_no)
    with scratch_scope(), releases.adding(
        "reports, dashboards and documents", fingerprint
    ) as draft:
        delivery = (
            unpack() if unpack else get_latest_valid_workbooks(workbooks, template)
        )
        _write_release(delivery, companies, previous, draft, roles, max_lost)
        write_checksums(draft)
    return releases.get(next_release_no)


def backfill_releases(
    workbooks: DataFrame,
    predicates: Sequence[Column],
    companies: DataFrame,
    out: Output,
    roles: AccountRoles = DEFAULT_ROLES,
) -> None:
    """Publish any missing releases, building release N (starting at 1) from the files matching the Nth predicate.

    Each file is parsed and validated once across all releases, and not at all if no release is missing.
    """
    with scratch_scope():
        # Bind the parsed files to this scratch scope so that they outlive the release that first loads them.
        load_all_versions = cache(partial(copy_context().run, all_versions, workbooks))

        def load_delivery(predicate: Column) -> Delivery:
            return load_all_versions().where(predicate).current()

        for release_no, release_predicate in enumerate(predicates, 1):
            publish_release(
                workbooks.where(release_predicate),
                companies,
                out,
                release_no,
                roles,
                unpack=partial(load_delivery, release_predicate),
            )


def roll_back(out: Output, release_no: int) -> Release:
    """Make release `release_no` live again. If it has checksums, verify them first and raise on a mismatch."""
    releases = ReleaseStore(out)
    target_release = releases.get(release_no)
    if CHECKSUM_TABLE in target_release.tables:
        with scratch_scope():
            if (
                mismatch := find_checksum_mismatches(target_release)
                .orderBy("name")
                .first()
            ):
                raise ValueError(
                    f"release {release_no} is damaged and cannot be restored: {mismatch.name} is {mismatch.problem}"
                )
    return releases.restore(release_no)


def get_release_revisions(
    out: Output, release_no: int | None = None, base_release_no: int | None = None
) -> DataFrame:
    """Compare the P&L of release `release_no` against `base_release_no` using `diff_statements`.

    Defaults to the live release and the one before it. Release 0 is empty, so a diff against it marks all rows `added`.
    """
    releases = ReleaseStore(out)
    release = releases.get(release_no)
    base_release_no = release.number - 1 if base_release_no is None else base_release_no
    after = release.read("report/pnl")
    before = (
        releases.get(base_release_no).read("report/pnl")
        if base_release_no
        else after.where(F.lit(False))
    )
    return diff_statements(before, after).select(
        F.lit(release.number).cast("long").alias("release_no"), "*"
    )


def summarize_release(release: Release) -> DataFrame:
    """Return each company's headline KPIs, source workbook, month count and `change` status for a release."""
    month_counts = (
        release.read("dashboard/kpis")
        .groupBy("entity")
        .agg(F.count("*").alias("dashboard_months"))
    )
    joined = (
        release.read("report/kpis")
        .join(release.read("changes"), "entity")
        .join(month_counts, "entity")
    )
    summary_cols = (
        "month",
        "revenue",
        "ebitda",
        "rev_vs_budget",
        "dashboard_months",
        "change",
    )
    return joined.select(
        F.lit(release.number).cast("long").alias("release_no"),
        "entity",
        "workbook_id",
        *summary_cols,
    )


def get_release_history(out: Output) -> DataFrame:
    """Union the `summarize_release` output of every stored release up to the live one, and add an `is_live` flag."""
    releases = ReleaseStore(out)
    live_release_no = releases.get().number
    summaries = (
        summarize_release(releases.get(release_no))
        for release_no in releases.numbers()
        if release_no <= live_release_no
    )
    return reduce(DataFrame.union, summaries).withColumn(
        "is_live", F.col("release_no") == live_release_no
    )
