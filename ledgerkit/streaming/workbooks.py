"""Streaming job for workbooks."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.concurrency import run_concurrently
from ledgerkit.jobs.workbook_refresh import FileLog
from ledgerkit.operators.kpis import kpi_basis, compute_kpis, latest
from ledgerkit.operators.pnl import profit_and_loss
from ledgerkit.operators.versions import VERSION_COLUMNS, get_latest_files
from ledgerkit.schemas import (
    DATE,
    DOUBLE,
    LONG,
    TIMESTAMP_NTZ,
    TEXT,
    TOTAL,
    table_schema,
)
from ledgerkit.scratch import materialize, scratch_scope
from ledgerkit.settings import (
    DEFAULT_ROLES,
    DEFAULT_TEMPLATE,
    AccountRoles,
    SheetTemplate,
)
from ledgerkit.sinks.merging import COMPANY_BUCKETS, MergedTable, partition_by_company
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import get_latest_valid_workbooks
from ledgerkit.streaming.feeds import start_merge_stream

SWEEP_SECONDS = 900.0
CURRENT_KPIS = table_schema(
    entity=TEXT,
    workbook_id=LONG,
    saved_at=TIMESTAMP_NTZ,
    month=DATE,
    revenue=TOTAL,
    ebitda=TOTAL,
    gross_margin=DOUBLE,
    ebitda_margin=DOUBLE,
    rev_mom=DOUBLE,
    rev_yoy=DOUBLE,
    ytd_revenue=TOTAL,
    ytd_ebitda=TOTAL,
    rev_vs_budget=DOUBLE,
)


def kpi_table(out: Output, buckets: int = COMPANY_BUCKETS) -> MergedTable:
    """Return the table maintained by `track_kpis`.

    If a company's latest file has no facts, it gets a row with a null `month` so older files cannot replace it.
    """
    return MergedTable(out, "kpis", CURRENT_KPIS, partition_by_company(buckets))


def _deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate by `workbook_id`, shuffling file contents only if there are duplicates or cores would be idle."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    ids = files.select("workbook_id", F.spark_partition_id().alias("split"))
    num_rows, num_files, num_partitions = ids.agg(
        F.count("*"), F.count_distinct("workbook_id"), F.count_distinct("split")
    ).first()
    if num_rows == num_files and num_partitions >= min(cores, num_files):
        return files
    return files.repartition(max(cores, num_partitions), "workbook_id").dropDuplicates(
        ["workbook_id"]
    )


def track_kpis(
    workbooks: DataFrame,
    out: Output,
    every: str | None = None,
    template: SheetTemplate = DEFAULT_TEMPLATE,
    roles: AccountRoles = DEFAULT_ROLES,
    buckets: int = COMPANY_BUCKETS,
    unwatched: Callable[[], DataFrame] | None = None,
    sweep_seconds: float = SWEEP_SECONDS,
) -> StreamingQuery:
    """Maintain the KPIs from each company's latest valid workbook, and log invalid files in `rejected`.

    `unwatched` returns the files that the streaming source skips. It is called at startup, and after a micro-batch
    if at least `sweep_seconds` have elapsed since the previous sweep.
    """
    table, quarantine = kpi_table(out, buckets), FileLog(out, "rejected")

    def merge(files: DataFrame) -> None:
        delivery = get_latest_valid_workbooks(files, template)
        basis = kpi_basis(
            profit_and_loss(delivery.facts(), roles=roles),
            delivery.budget(),
            roles=roles,
        )
        results = delivery.accepted.select("entity", *VERSION_COLUMNS).join(
            compute_kpis(latest(basis)), "entity", "left"
        )
        run_concurrently(
            out.spark,
            kpis=lambda: table.merge(
                results,
                lambda existing, updates: get_latest_files(
                    existing.unionByName(updates)
                ),
            ),
            rejected=lambda: quarantine.add(delivery.rejected),
        )

    next_sweep = time.monotonic()

    def merge_unwatched() -> None:
        nonlocal next_sweep
        if unwatched is None or time.monotonic() < next_sweep:
            return
        unwatched_files = materialize(unwatched(), "unwatched")
        if not unwatched_files.isEmpty():
            merge(quarantine.unlisted(unwatched_files))
        next_sweep = time.monotonic() + sweep_seconds

    def merge_batch(batch_df: DataFrame) -> None:
        merge(_deduplicate_files(batch_df))
        merge_unwatched()

    with scratch_scope():
        merge_unwatched()
    return start_merge_stream(workbooks, merge_batch, out, "kpis", every)
