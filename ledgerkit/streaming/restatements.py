"""Streaming job for restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.operators.restatements import (
    to_override_candidates,
    get_latest_overrides,
)
from ledgerkit.schemas import ACTUALS, FACT_KEYS, LONG, table_schema
from ledgerkit.sinks.merging import MONTH_BUCKETS, MergedTable, partition_by_month
from ledgerkit.sinks.tables import Output
from ledgerkit.streaming.feeds import start_merge_stream

OVERRIDES = table_schema(ACTUALS, restatement_id=LONG)


def overrides_table(out: Output, buckets: int = MONTH_BUCKETS) -> MergedTable:
    """Return the table maintained by `track_overrides`."""
    return MergedTable(out, "overrides", OVERRIDES, partition_by_month(buckets))


def track_overrides(
    restatements: DataFrame,
    out: Output,
    every: str | None = None,
    buckets: int = MONTH_BUCKETS,
) -> StreamingQuery:
    """Upsert the latest override for each fact key and delete withdrawn overrides.

    The streaming state retains the latest record per key, including withdrawals, so late or redelivered rows
    cannot overwrite a newer override or restore a deleted one.
    """
    table = overrides_table(out, buckets)

    def merge(latest_overrides: DataFrame) -> None:
        table.upsert(latest_overrides, FACT_KEYS, delete_where=F.col("withdrawn"))

    return start_merge_stream(
        get_latest_overrides(to_override_candidates(restatements)),
        merge,
        out,
        "overrides",
        every,
    )
