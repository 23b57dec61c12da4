"""Reconstruct the point-in-time history of monthly figures from postings and restatements."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import ebitda_effect, is_revenue
from ledgerkit.functions.amounts import zero_if_null, total
from ledgerkit.operators.skew import aggregate_partitioned
from ledgerkit.schemas import COMPANY_MONTH_KEYS, FACT_KEYS, UNIT_MONTH_KEYS
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles


def _daily_changes(postings: DataFrame, overrides: DataFrame) -> DataFrame:
    """Compute each figure's `change` per `day` with a posting or override. Overrides also supersede later postings."""
    override = F.struct("issued_at", "restatement_id", "value").alias("override")
    events = postings.select(
        *FACT_KEYS, F.to_date("booked_at").alias("day"), "value"
    ).unionByName(
        overrides.select(*FACT_KEYS, F.to_date("issued_at").alias("day"), override),
        allowMissingColumns=True,
    )
    # Partition by unit and month so the window needs no shuffle and accounts are pre-aggregated before the next one.
    daily_aggregates = total("value").alias("booked"), F.max("override").alias(
        "override"
    )
    daily_totals = aggregate_partitioned(
        events, [*FACT_KEYS, "day"], UNIT_MONTH_KEYS, *daily_aggregates
    )
    window = Window.partitionBy(*FACT_KEYS).orderBy("day")
    as_of_value = F.coalesce(
        F.last("override.value", ignorenulls=True).over(window),
        F.sum("booked").over(window),
    )
    change = F.col("known") - zero_if_null(F.lag("known").over(window))
    return daily_totals.withColumn("known", as_of_value).withColumn("change", change)


def pnl_versions(
    postings: DataFrame, overrides: DataFrame, roles: AccountRoles = DEFAULT_ROLES
) -> DataFrame:
    """Build an SCD Type 2 history of each company-month's revenue and EBITDA, with a `version` per day either changed.

    `overrides` is the full output of `to_override_candidates`, including superseded restatements. A version is valid
    from `valid_from` (inclusive) to `valid_to` (exclusive), which is null for the current version. Every window
    partition holds at most one row per day.
    """
    change = F.col("change")
    is_pnl_account = F.col("account").isin(*roles.accounts)
    window = Window.partitionBy(*COMPANY_MONTH_KEYS).orderBy("valid_from")
    return (
        _daily_changes(postings.where(is_pnl_account), overrides.where(is_pnl_account))
        .groupBy(*COMPANY_MONTH_KEYS, F.col("day").alias("valid_from"))
        .agg(
            total(change, is_revenue(roles)).alias("revenue"),
            total(ebitda_effect(change, roles)).alias("ebitda"),
        )
        .where("revenue <> 0 OR ebitda <> 0")
        .select(
            *COMPANY_MONTH_KEYS,
            F.row_number().over(window).cast("long").alias("version"),
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            *[F.sum(name).over(window).alias(name) for name in ("revenue", "ebitda")],
        )
    )


def get_versions_as_of(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the `pnl_versions` rows that were valid at the end of the `as_of` date."""
    return versions.where(
        (F.col("valid_from") <= as_of)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    )
