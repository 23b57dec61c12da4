"""Streaming jobs for journal lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.functions.amounts import total
from ledgerkit.functions.months import truncate_to_month
from ledgerkit.operators.ledger import is_usable, postings, skipped_lines
from ledgerkit.operators.pnl import profit_and_loss
from ledgerkit.operators.variance import (
    latest_year,
    with_annual_budget,
    with_variance,
    yearly_revenue,
)
from ledgerkit.schemas import (
    COMPANY_MONTH_KEYS,
    DATE,
    DOUBLE,
    INTEGER,
    LEDGER,
    LONG,
    MONTHLY_PNL,
    TEXT,
    TOTAL,
    table_schema,
)
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles
from ledgerkit.sinks.merging import (
    COMPANY_BUCKETS,
    MONTH_BUCKETS,
    MergedTable,
    partition_by_company,
    partition_by_month,
    anti_join_on_keys,
)
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_if_present
from ledgerkit.streaming.feeds import start, start_merge_stream

QUARANTINE = table_schema(LEDGER, reason=TEXT)
BUDGET_PROGRESS = table_schema(
    entity=TEXT,
    year=INTEGER,
    month=DATE,
    months_present=LONG,
    ytd_revenue=TOTAL,
    annual_budget=TOTAL,
    prorated_budget=DOUBLE,
    rev_vs_budget=DOUBLE,
)


def ingest_lines(
    lines: DataFrame, out: Output, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid lines to the `ledger` table and invalid lines, with a rejection reason, to `quarantine`.

    Spark's file sink logs the files of each committed batch, which guarantees exactly-once writes.
    """
    tables = {"ledger": lines.where(is_usable()), "quarantine": skipped_lines(lines)}
    return [
        start(
            df.writeStream.format("parquet").option("path", out.path(name)),
            out,
            name,
            every,
        )
        for name, df in tables.items()
    ]


def get_control_totals(out: Output) -> DataFrame:
    """Return control totals for the lines written by `ingest_lines`, per company, month and `status`."""
    accepted = read_if_present(out.spark, out.path("ledger"), LEDGER).withColumn(
        "reason", F.lit("accepted")
    )
    return (
        accepted.unionByName(
            read_if_present(out.spark, out.path("quarantine"), QUARANTINE)
        )
        .groupBy(
            "entity",
            truncate_to_month("posting_date").alias("month"),
            F.col("reason").alias("status"),
        )
        .agg(F.count("*").alias("row_count"), total("amount").alias("total"))
    )


def pnl_table(out: Output, buckets: int = MONTH_BUCKETS) -> MergedTable:
    """Return the table maintained by `track_pnl`."""
    return MergedTable(out, "pnl", MONTHLY_PNL, partition_by_month(buckets))


def track_pnl(
    lines: DataFrame,
    out: Output,
    every: str | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
    buckets: int = MONTH_BUCKETS,
) -> StreamingQuery:
    """Incrementally update the monthly P&L. The streaming state holds three sums per company and month."""
    table = pnl_table(out, buckets)
    pnl = profit_and_loss(postings(lines), roles=roles)
    return start_merge_stream(
        pnl,
        lambda updates: table.upsert(updates, COMPANY_MONTH_KEYS),
        out,
        "pnl",
        every,
    )


def budget_progress_table(out: Output, buckets: int = COMPANY_BUCKETS) -> MergedTable:
    """Return the table maintained by `track_budget`."""
    return MergedTable(
        out, "revenue_vs_budget", BUDGET_PROGRESS, partition_by_company(buckets)
    )


def track_budget(
    lines: DataFrame,
    budgets: DataFrame,
    out: Output,
    every: str | None = None,
    roles: AccountRoles = DEFAULT_ROLES,
    buckets: int = COMPANY_BUCKETS,
) -> StreamingQuery:
    """Incrementally update year-to-date revenue versus budget for each company's latest year.

    The streaming state holds one row per company and year. A late-arriving line for an earlier year updates the
    state but does not replace the row in the output table.
    """
    table = budget_progress_table(out, buckets)

    def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        variances = with_variance(with_annual_budget(updates, budgets, roles=roles))
        return latest_year(
            anti_join_on_keys(existing, updates, ["entity", "year"]).unionByName(
                variances
            )
        )

    revenue = yearly_revenue(postings(lines), roles)
    return start_merge_stream(
        revenue,
        lambda updates: table.merge(updates, merge_updates),
        out,
        "revenue_vs_budget",
        every,
    )
