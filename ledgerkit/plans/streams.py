"""Replay the history in a data directory through the streaming jobs. Each query returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.schemas import cast_decimals_to_double
from ledgerkit.sinks.merging import COMPANY_BUCKETS, MONTH_BUCKETS
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_table
from ledgerkit.streaming import ledger, restatements, workbooks
from ledgerkit.streaming.feeds import await_all, replay_table


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest journal lines into a table exactly once, quarantine invalid ones, and return control totals."""
    out = Output(spark, out_dir)
    await_all(ledger.ingest_lines(replay_table(data_dir, "ledger", out), out))
    return cast_decimals_to_double(ledger.get_control_totals(out))


def stream_pnl_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = MONTH_BUCKETS,
) -> DataFrame:
    """Update each company's monthly P&L as journal lines arrive."""
    out = Output(spark, out_dir)
    ledger.track_pnl(
        replay_table(data_dir, "ledger", out), out, buckets=buckets
    ).awaitTermination()
    return cast_decimals_to_double(ledger.pnl_table(out, buckets).read())


def stream_revenue_vs_budget(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = COMPANY_BUCKETS,
) -> DataFrame:
    """Track each company's year-to-date revenue against budget, rolling over with each new month and year."""
    out = Output(spark, out_dir)
    budgets = read_table(spark, data_dir, "budgets")
    ledger.track_budget(
        replay_table(data_dir, "ledger", out), budgets, out, buckets=buckets
    ).awaitTermination()
    return cast_decimals_to_double(
        ledger.budget_progress_table(out, buckets).read().drop("year", "annual_budget")
    )


def stream_restatements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = MONTH_BUCKETS,
) -> DataFrame:
    """Maintain the active override for each monthly amount from a stream with late and duplicate rows."""
    out = Output(spark, out_dir)
    restatements.track_overrides(
        replay_table(data_dir, "restatements", out), out, buckets=buckets
    ).awaitTermination()
    overrides = cast_decimals_to_double(
        restatements.overrides_table(out, buckets).read()
    )
    return overrides.select(
        "entity", "date", "business_unit", "account", "restatement_id", "value"
    )


def stream_workbook_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = COMPANY_BUCKETS,
) -> DataFrame:
    """Refresh a company's KPIs whenever a newer valid workbook arrives for it."""
    out = Output(spark, out_dir)
    workbooks.track_kpis(
        replay_table(data_dir, "workbooks", out), out, buckets=buckets
    ).awaitTermination()
    return cast_decimals_to_double(
        workbooks.kpi_table(out, buckets)
        .read()
        .where(F.col("month").isNotNull())
        .drop("saved_at")
    )
