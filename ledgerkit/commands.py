"""Operational commands that complement the named queries. Each processes one batch or streams from an inbox."""

import datetime as dt
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.jobs.ledger_refresh import RestatedActuals, add_bookings
from ledgerkit.jobs.releasing import (
    publish_release,
    summarize_release,
    get_release_revisions,
    roll_back,
)
from ledgerkit.jobs.reporting import report_from_ledger
from ledgerkit.models.account_names import RoleModel
from ledgerkit.operators.vintages import get_versions_as_of
from ledgerkit.schemas import BUDGETS, conform_to_schema
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles
from ledgerkit.sinks.merging import COMPANY_BUCKETS, MONTH_BUCKETS
from ledgerkit.sinks.releases import ReleaseStore
from ledgerkit.sinks.seals import find_checksum_mismatches
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_companies, read_table
from ledgerkit.sources.workbooks import (
    read_workbooks,
    unwatched_workbooks,
    watch_workbook_folder,
)
from ledgerkit.streaming.feeds import await_all, read_table_stream
from ledgerkit.streaming.ledger import ingest_lines, track_budget, track_pnl
from ledgerkit.streaming.restatements import track_overrides
from ledgerkit.streaming.workbooks import SWEEP_SECONDS, track_kpis


def ledger_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    file_format: Literal["parquet", "csv"] = "parquet",
    as_of: dt.date | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write the monthly P&L, unit table and KPIs from the ledger, optionally as of a given month."""
    ledger = read_table(spark, data_dir, "ledger")
    budgets = read_table(spark, data_dir, "budgets")
    return report_from_ledger(
        ledger, budgets, Output(spark, out_dir), file_format, as_of, roles
    )["kpis"]


def release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    number: int | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
    max_lost: float = 1.0,
) -> DataFrame:
    """Publish report tables, dashboard tables and PDFs as the next release if any input has changed.

    The release is rejected if the fraction of the live release's companies missing from it exceeds `max_lost`.
    """
    workbooks = read_workbooks(spark, data_dir)
    companies = read_companies(spark, data_dir)
    published = publish_release(
        workbooks, companies, Output(spark, out_dir), number, roles, max_lost=max_lost
    )
    return summarize_release(published)


def list_releases(spark: SparkSession, out_dir: str) -> DataFrame:
    """List the releases retained in an output directory, with their paths and tables."""
    store = ReleaseStore(Output(spark, out_dir))
    intact_releases = [
        entry for entry in map(store.get, store.numbers()) if entry.is_intact()
    ]
    rows = [
        (
            entry.number,
            entry is intact_releases[-1],
            entry.published_at,
            entry.folder,
            [*entry.tables],
            entry.restored_from,
        )
        for entry in intact_releases
    ]
    schema = "release_no long, is_live boolean, published_at string, folder string, tables array<string>, restored_from long"
    return spark.createDataFrame(rows, schema)


def released_table(
    spark: SparkSession, out_dir: str, table: str, number: int | None = None
) -> DataFrame:
    """Read a table from release `number`, defaulting to the live release."""
    return ReleaseStore(Output(spark, out_dir)).get(number).read(table)


def compare_releases(
    spark: SparkSession,
    out_dir: str,
    number: int | None = None,
    since: int | None = None,
) -> DataFrame:
    """Return monthly P&L amounts that differ between two releases, by default the live and previous ones."""
    return get_release_revisions(Output(spark, out_dir), number, since)


def verify_release(
    spark: SparkSession, out_dir: str, number: int | None = None
) -> DataFrame:
    """List missing, modified or unexpected files in release `number`, defaulting to the live release."""
    return find_checksum_mismatches(ReleaseStore(Output(spark, out_dir)).get(number))


def restore_release(spark: SparkSession, out_dir: str, number: int) -> DataFrame:
    """Roll back to an earlier release, which stays live until an input changes, and list the releases."""
    roll_back(Output(spark, out_dir), number)
    return list_releases(spark, out_dir)


def book(
    spark: SparkSession,
    lines_path: str,
    batch: int,
    out_dir: str,
    roles: AccountRoles = DEFAULT_ROLES,
    buckets: int = MONTH_BUCKETS,
) -> DataFrame:
    """Add one numbered batch of journal lines to the stored monthly P&L."""
    return add_bookings(
        spark.read.parquet(lines_path), batch, Output(spark, out_dir), roles, buckets
    )


def restate(
    spark: SparkSession,
    restatements_path: str,
    out_dir: str,
    buckets: int = MONTH_BUCKETS,
) -> DataFrame:
    """Merge new restatements into the actuals written by `apply_restatements`."""
    actuals = RestatedActuals(Output(spark, out_dir), buckets)
    actuals.restate(spark.read.parquet(restatements_path))
    return actuals.read()


def figures_known_on(spark: SparkSession, out_dir: str, day: dt.date) -> DataFrame:
    """Return the monthly figures as of a past refresh date from the table written by `pnl_versions`."""
    return get_versions_as_of(
        spark.read.parquet(Output(spark, out_dir).path("versions")), day
    )


def classify_accounts(
    spark: SparkSession, accounts_path: str, model_path: str
) -> DataFrame:
    """Predict a role for each distinct `account` in a table, using a model saved by `suggest_account_roles`."""
    account_names = (
        spark.read.parquet(accounts_path).select("account").dropna().distinct()
    )
    return RoleModel.load(model_path).suggest(account_names)


def watch_ledger(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    budgets_path: str | None = None,
    every: str | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
    buckets: int = MONTH_BUCKETS,
) -> None:
    """Ingest a stream of journal lines from a directory and update the P&L, plus variance if budgets are given."""
    lines = read_table_stream(spark, inbox, "ledger")
    out = Output(spark, out_dir)
    queries = [
        *ingest_lines(lines, out, every),
        track_pnl(lines, out, every, roles, buckets),
    ]
    if budgets_path:
        budgets = conform_to_schema(
            spark.read.parquet(budgets_path), BUDGETS, "budgets"
        )
        queries.append(track_budget(lines, budgets, out, every, roles, buckets))
    await_all(queries)


def watch_restatements(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    every: str | None = None,
    buckets: int = MONTH_BUCKETS,
) -> None:
    """Stream restatements from a directory and update the active overrides."""
    await_all(
        [
            track_overrides(
                read_table_stream(spark, inbox, "restatements"),
                Output(spark, out_dir),
                every,
                buckets,
            )
        ]
    )


def watch_workbooks(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    every: str | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
    buckets: int = COMPANY_BUCKETS,
    sweep_seconds: float = SWEEP_SECONDS,
) -> None:
    """Stream XLSX files from a directory and update each company's KPIs."""
    workbook_stream = watch_workbook_folder(spark, inbox)
    out = Output(spark, out_dir)
    sweep_options = {
        "unwatched": partial(unwatched_workbooks, spark, inbox),
        "sweep_seconds": sweep_seconds,
    }
    await_all(
        [
            track_kpis(
                workbook_stream,
                out,
                every,
                roles=roles,
                buckets=buckets,
                **sweep_options
            )
        ]
    )


COMMANDS = (
    ledger_report,
    release,
    list_releases,
    released_table,
    compare_releases,
    verify_release,
    restore_release,
    book,
    restate,
    figures_known_on,
    classify_accounts,
    watch_ledger,
    watch_restatements,
    watch_workbooks,
)
