"""Apply controllers' overrides to monthly figures.

An *override* is a figure with the `issued_at`, `restatement_id`, `withdrawn` and `value` of the
restatement currently in effect for it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import ebitda_effect, is_revenue
from ledgerkit.functions.amounts import zero_if_null, total
from ledgerkit.functions.months import truncate_to_month
from ledgerkit.schemas import COMPANY_MONTH_KEYS, FACT_KEYS
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles


def to_override_candidates(restatements: DataFrame) -> DataFrame:
    """Convert restatements to candidate overrides. Withdrawals and null amounts get the value 0."""
    return restatements.select(
        "entity",
        truncate_to_month("for_month").alias("date"),
        "business_unit",
        "account",
        "issued_at",
        "restatement_id",
        "withdrawn",
        zero_if_null(F.when(~F.col("withdrawn"), F.col("amount"))).alias("value"),
    )


def get_latest_overrides(candidates: DataFrame) -> DataFrame:
    """Return the latest issued candidate for each figure, breaking ties by highest id. Supports streaming input.

    Withdrawals are kept as tombstones: they must still take precedence over older candidates that arrive late.
    """
    latest = F.max(F.struct("issued_at", "restatement_id", "withdrawn", "value"))
    return (
        candidates.groupBy(*FACT_KEYS)
        .agg(latest.alias("winner"))
        .select(*FACT_KEYS, "winner.*")
    )


def apply_overrides(facts: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return each figure's `booked` total, its `value` after the current `overrides`, and the `withdrawn` flag.

    `withdrawn` is null for a figure with no matching override.
    """
    combined = facts.select(*FACT_KEYS, F.col("value").alias("booked")).unionByName(
        overrides.select(*FACT_KEYS, "value", "withdrawn"), allowMissingColumns=True
    )
    return combined.groupBy(*FACT_KEYS).agg(
        total("booked").alias("booked"),
        F.coalesce(F.max("value"), total("booked")).alias("value"),
        F.max("withdrawn").alias("withdrawn"),
    )


def drop_withdrawn(figures: DataFrame) -> DataFrame:
    """Filter out withdrawn figures and drop the `withdrawn` column."""
    return figures.where(~F.col("withdrawn").eqNullSafe(True)).drop("withdrawn")


def compute_override_impact(
    facts: DataFrame, overrides: DataFrame, roles: AccountRoles = DEFAULT_ROLES
) -> DataFrame:
    """Compute revenue and EBITDA before and after the current `overrides` for each month that has any."""
    before, after = F.col("booked"), F.col("value")
    figures = apply_overrides(facts, overrides)
    monthly_totals = figures.groupBy(*COMPANY_MONTH_KEYS).agg(
        total(before, is_revenue(roles)).alias("revenue_before"),
        total(after, is_revenue(roles)).alias("revenue_after"),
        total(ebitda_effect(before, roles)).alias("ebitda_before"),
        total(ebitda_effect(after, roles)).alias("ebitda_after"),
        F.count("withdrawn").alias("figures_restated"),
    )
    return monthly_totals.where(F.col("figures_restated") > 0)
