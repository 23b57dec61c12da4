"""Regression, forecasting and account classification queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.jobs.planning import write_forecast, write_role_suggestions
from ledgerkit.models.regression import fit_cost_behaviour, fit_revenue_trend
from ledgerkit.operators.pnl import line_totals
from ledgerkit.operators.units import drop_unassigned_rows
from ledgerkit.schemas import UNIT_MONTH_KEYS, cast_decimals_to_double
from ledgerkit.scratch import scratch_scope
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_postings, read_table


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Forecast each company's revenue for the 12 months after `last`, alongside the rule-based budget and actuals."""
    with scratch_scope():
        return cast_decimals_to_double(
            write_forecast(
                read_table(spark, data_dir, "ledger"), Output(spark, out_dir), last
            )
        )


def revenue_trend_fit(
    spark: SparkSession, data_dir: str, origin: dt.date = dt.date(2022, 1, 1)
) -> DataFrame:
    """Estimate each business unit's baseline revenue at `origin`, monthly growth and seasonal amplitude."""
    return fit_revenue_trend(
        line_totals(
            drop_unassigned_rows(read_postings(spark, data_dir)), UNIT_MONTH_KEYS
        ),
        origin,
    )


def cost_behaviour_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business unit's fixed cost, variable cost ratio and break-even revenue."""
    return fit_cost_behaviour(
        line_totals(
            drop_unassigned_rows(read_postings(spark, data_dir)), UNIT_MONTH_KEYS
        )
    )


def suggest_account_roles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Predict a P&L role for each new or unlabelled account, using a model trained on older account names."""
    labels = read_table(spark, data_dir, "account_labels")
    suggestions = write_role_suggestions(labels, Output(spark, out_dir), learn_before)
    return suggestions.select("label_id", "account", "account_role", "suggested_role")
