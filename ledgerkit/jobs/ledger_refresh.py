"""Incrementally update the stored monthly tables with new bookings and restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.ledger import aggregate_monthly_figures, postings
from ledgerkit.operators.periods import present_months
from ledgerkit.operators.pnl import build_statement, line_totals, sum_columns
from ledgerkit.operators.restatements import (
    to_override_candidates,
    get_latest_overrides,
    drop_withdrawn,
)
from ledgerkit.operators.skew import join_lookup
from ledgerkit.schemas import (
    ACTUALS,
    COMPANY_MONTH_KEYS,
    FACT_KEYS,
    BOOLEAN,
    INTEGER,
    LINE_KEYS,
    LONG,
    TIMESTAMP_NTZ,
    MONTHLY_PNL,
    RESTATEMENTS,
    TOTAL,
    conform_to_schema,
    table_schema,
)
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles
from ledgerkit.sinks.merging import (
    MONTH_BUCKETS,
    MergedTable,
    partition_by_month,
    anti_join_on_keys,
)
from ledgerkit.sinks.tables import Output

RUNNING_PNL_SCHEMA = table_schema(MONTHLY_PNL, last_batch=INTEGER)
RESTATED_ACTUALS_SCHEMA = table_schema(
    ACTUALS,
    value=TOTAL,
    restatement_id=LONG,
    issued_at=TIMESTAMP_NTZ,
    withdrawn=BOOLEAN,
)


def add_bookings(
    bookings: DataFrame,
    batch_id: int,
    out: Output,
    roles: AccountRoles = DEFAULT_ROLES,
    buckets: int = MONTH_BUCKETS,
) -> DataFrame:
    """Merge newly booked ledger lines into the stored `pnl` table, and return the updated table.

    Late-arriving lines update the month they belong to, and only its affected `buckets` are rewritten. The
    `batch_id` is recorded, so replaying a batch is a no-op.
    """

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.select(incoming.columns).unionByName(incoming)
        return build_statement(
            combined.groupBy(*COMPANY_MONTH_KEYS).agg(
                *sum_columns(), F.max("last_batch").alias("last_batch")
            )
        )

    pnl = MergedTable(out, "pnl", RUNNING_PNL_SCHEMA, partition_by_month(buckets))
    totals = line_totals(postings(bookings), COMPANY_MONTH_KEYS, roles).withColumn(
        "last_batch", F.lit(batch_id)
    )
    pnl.merge(totals, merge_totals, batch=str(batch_id))
    return pnl.read()


class RestatedActuals:
    """The stored `actuals` table: the ledger's monthly figures, overridden by restatements.

    A withdrawn figure is kept as a tombstone with `withdrawn` set and the value 0, so that an older,
    late-arriving restatement cannot restore it. Merges of figures and restatements are idempotent
    and may run in any order.
    """

    def __init__(self, out: Output, buckets: int = MONTH_BUCKETS) -> None:
        self._table = MergedTable(
            out, "actuals", RESTATED_ACTUALS_SCHEMA, partition_by_month(buckets)
        )

    def load(self, ledger: DataFrame) -> None:
        """Overwrite the company-months present in `ledger` with its totals, preserving restated figures."""

        def overwrite_months(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            if existing.isEmpty():
                return incoming.unionByName(existing, allowMissingColumns=True)
            is_restated = F.col("restatement_id").isNotNull()
            reloaded_months = materialize(present_months(incoming), "reloaded-months")
            unaffected = join_lookup(
                existing.where(~is_restated),
                reloaded_months,
                COMPANY_MONTH_KEYS,
                LINE_KEYS,
                "left_anti",
            )
            return self._overridden(
                incoming.unionByName(unaffected.select(incoming.columns)),
                existing.where(is_restated),
            )

        self._table.merge(
            aggregate_monthly_figures(postings(ledger), clustered=True).drop(
                "postings"
            ),
            overwrite_months,
        )

    def restate(self, restatements: DataFrame) -> None:
        """Upsert or soft-delete each figure for which `restatements` has a newer version than the table."""

        def apply_restatements(existing: DataFrame, candidates: DataFrame) -> DataFrame:
            existing_overrides = existing.where(F.col("restatement_id").isNotNull())
            return self._overridden(
                existing,
                get_latest_overrides(existing_overrides.unionByName(candidates)),
            )

        self._table.merge(
            to_override_candidates(
                conform_to_schema(restatements, RESTATEMENTS, "restatements")
            ),
            apply_restatements,
            keys=FACT_KEYS,
        )

    def read(self) -> DataFrame:
        """Read the current figures, excluding tombstones, each with the `restatement_id` that set it, if any."""
        return drop_withdrawn(self._table.read()).drop("issued_at")

    @staticmethod
    def _overridden(figures: DataFrame, overrides: DataFrame) -> DataFrame:
        return anti_join_on_keys(figures, overrides, FACT_KEYS).unionByName(
            overrides, allowMissingColumns=True
        )
