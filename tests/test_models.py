"""Tests for regression parameter recovery, and for forecast and role suggestion accuracy on held-out data."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions.months import shift_month
from ledgerkit.jobs.planning import write_forecast, write_role_suggestions
from ledgerkit.models.account_names import RoleModel
from ledgerkit.models.forecast import forecast_revenue
from ledgerkit.models.regression import fit_cost_behaviour, fit_revenue_trend
from ledgerkit.operators.pnl import profit_and_loss
from ledgerkit.schemas import UNIT_MONTH_KEYS
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_table
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import day, fact, table

ORIGIN = day("2022-01")
LAST = day("2024-12")
NEW_YEAR = day("2025-01")


def series(month_offsets, amount_fn, **dimensions):
    return [
        fact(str(shift_month(ORIGIN, t)), f"{amount_fn(t):.4f}", **dimensions)
        for t in month_offsets
    ]


def test_revenue_fit_recovers_trend_and_seasonality(spark):
    def seasonal_revenue(t):
        return 1e9 * 1.02**t * 1.3 ** math.sin(math.pi * t / 6 + 1)

    facts = [
        *series([-5, *range(0, 40, 2)], seasonal_revenue, unit="Seasonal"),
        *series([1, 3], lambda t: -t + 1, unit="Seasonal"),
        *series(range(13), lambda t: 7, unit="Flat"),
        *series(range(12), lambda t: t + 1, unit="Too short"),
        *series(range(0, 120, 6), lambda t: t + 1, unit="Twice a year"),
    ]
    fits = fit_revenue_trend(
        profit_and_loss(table(spark, "facts", facts), UNIT_MONTH_KEYS), ORIGIN
    ).drop("entity")
    assert_same_rows(
        fits, [("Seasonal", 21, 1e9, 1.02, 1.3), ("Flat", 13, 7.0, 1.0, 1.0)]
    )


def test_break_even_requires_fixed_costs_and_contribution_margin(spark):
    costs = {
        "Usual": (30, 0.4),
        "No fixed": (0, 0.3),
        "No contribution": (5.2, 1),
        "Only fixed": (8, 0),
    }
    facts = series(range(12), lambda t: 9, unit="Same revenue")
    for unit, (fixed, rate) in costs.items():
        facts += series(range(12), lambda t: 0.1 + t * t, unit=unit)
        facts += series(
            range(12),
            lambda t, a=fixed, b=rate: a + b * (0.1 + t * t),
            unit=unit,
            account="G&A",
        )
    fits = fit_cost_behaviour(
        profit_and_loss(table(spark, "facts", facts), UNIT_MONTH_KEYS)
    ).drop("entity", "months_used")
    break_even = {"Usual": 50.0, "Only fixed": 8.0}
    assert_same_rows(
        fits,
        [
            (unit, *coefficients, break_even.get(unit))
            for unit, coefficients in costs.items()
        ],
    )


def test_forecast_covers_eligible_entities_with_baseline_and_actuals(spark):
    facts = [
        *series(range(38), lambda t: 1e9 * 1.01**t, entity="growing"),
        *series(range(12, 36), lambda t: -12, entity="never positive"),
        *series(range(13, 36), lambda t: 5, entity="too short"),
        *series(range(35), lambda t: 5, entity="stopped"),
    ]
    forecasts = forecast_revenue(profit_and_loss(table(spark, "facts", facts)), LAST)
    baseline = sum(1e9 * 1.01**t for t in range(24, 36)) * 1.05 / 12
    expected = []
    for t in range(36, 48):
        month = shift_month(ORIGIN, t)
        trend = 1e9 * 1.01**t
        expected.append(("growing", month, trend, baseline, trend if t < 38 else None))
        expected.append(("never positive", month, -12.6, -12.6, None))
    assert_same_rows(forecasts, expected)


def test_forecast_extrapolates_fourfold_annual_growth(spark):
    pnl = profit_and_loss(
        table(spark, "facts", series(range(36), lambda t: 1e9 * 4 ** (t / 12)))
    )
    assert_same_rows(
        forecast_revenue(pnl, LAST).select("forecast"),
        [(1e9 * 4 ** (t / 12),) for t in range(36, 48)],
    )


def test_forecast_beats_baseline_without_data_leakage(spark, samples, out):
    ledger = read_table(spark, str(samples / "sf0.01"), "ledger")
    forecasts = write_forecast(ledger, out, LAST).drop("actual")
    errors = spark.read.parquet(out.path("forecast_errors")).first()
    assert errors.months >= 100
    assert errors.forecast_error < 0.5 * errors.baseline_error

    altered = ledger.withColumn(
        "amount",
        F.when(F.col("posting_date") >= NEW_YEAR, 1).otherwise(F.col("amount")),
    )
    assert sorted(
        collect_rows(write_forecast(altered, Output(spark), LAST).drop("actual"))
    ) == sorted(collect_rows(forecasts))


def test_role_suggestions_are_accurate_without_data_leakage(spark, samples, out):
    labels = read_table(spark, str(samples / "sf0.01"), "account_labels")
    suggestions = write_role_suggestions(labels, out, NEW_YEAR).drop("account_role")
    score = spark.read.parquet(out.path("accuracy")).first()
    assert score.checked >= 100
    assert score.accuracy > 0.85

    role = F.when(F.year("opened_at") >= NEW_YEAR.year, "other").otherwise(
        F.col("account_role")
    )
    altered = write_role_suggestions(
        labels.withColumn("account_role", role), Output(spark), NEW_YEAR
    )
    assert_same_rows(altered.drop("account_role"), suggestions)


def accounts(spark, *name_role_pairs):
    opened_at = dt.datetime(2024, 12, 31, 23, 59)
    rows = [
        (account_id, "acme", name, role, opened_at)
        for account_id, (name, role) in enumerate(name_role_pairs)
    ]
    return table(spark, "account_labels", rows)


def test_saved_model_ignores_case_and_whitespace(spark, out):
    write_role_suggestions(
        accounts(spark, ("Shop Takings", "revenue"), ("Office Rent", "opex")),
        out,
        NEW_YEAR,
    )
    unseen = accounts(
        spark,
        ("  4000 TAKINGS ", "revenue"),
        ("ofice rent", "opex"),
        ("", None),
        ("🌱", None),
    )
    for row in RoleModel.load(out.path("role_model")).suggest(unseen).collect():
        assert row.suggested_role in (
            [row.account_role] if row.account_role else ["revenue", "opex"]
        )


@pytest.mark.parametrize("known_role", ["cogs", None])
def test_suggests_only_roles_seen_in_training(spark, out, known_role):
    suggestions = write_role_suggestions(
        accounts(spark, ("", known_role), ("Sales", None)), out, NEW_YEAR
    )
    assert {row.suggested_role for row in suggestions.collect()} == {known_role}
