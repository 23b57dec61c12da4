"""Forecast twelve months of revenue per company from its own growth and seasonality.

Growth is the median year-over-year change. A calendar month's level is the median detrended historical
revenue of that month and the two adjacent months. Using medians makes both estimates robust to data entry
errors and partially reported months, and no functional form is assumed for seasonality.
"""

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.months import months_since, shift_month
from ledgerkit.operators.periods import filter_between_months, filter_through_month
from ledgerkit.schemas import COMPANY_MONTH_KEYS
from ledgerkit.settings import DEFAULT_BUDGET_RULE, BudgetRule

MIN_HISTORY_MONTHS = 24


def _predict_revenue(history: DataFrame, cutoff_month: dt.date) -> DataFrame:
    """Predict `expected` revenue per company for each of the next twelve months, keeping only finite values."""
    company_window = Window.partitionBy("entity")
    prior_year_log_revenue = F.first("log_revenue").over(
        company_window.orderBy("t").rangeBetween(-12, -12)
    )
    growth = F.coalesce(F.median("change").over(company_window) / 12, F.lit(0.0))
    t, months_ahead = F.col("t"), F.col("ahead")
    return (
        history.where(F.col("revenue") > 0)
        .withColumns(
            {"t": months_since("date", cutoff_month), "log_revenue": F.ln("revenue")}
        )
        .withColumn("change", F.col("log_revenue") - prior_year_log_revenue)
        .withColumn("growth", growth)
        .withColumn(
            "ahead",
            F.explode(
                F.array(
                    *[F.pmod(t + offset - 1, F.lit(12)) + 1 for offset in (-1, 0, 1)]
                )
            ),
        )
        .groupBy(
            "entity", F.add_months(F.lit(cutoff_month), months_ahead).alias("date")
        )
        .agg(
            F.median(F.col("log_revenue") + F.col("growth") * (months_ahead - t)).alias(
                "level"
            )
        )
        .select(*COMPANY_MONTH_KEYS, F.exp("level").alias("expected"))
        .where(F.col("expected") < math.inf)
    )


def forecast_revenue(
    pnl: DataFrame, cutoff_month: dt.date, rule: BudgetRule = DEFAULT_BUDGET_RULE
) -> DataFrame:
    """Return the `forecast` for the twelve months after `cutoff_month`, fitted only on data through that month.

    A company needs data for `cutoff_month` and at least `MIN_HISTORY_MONTHS` months of history. The output also
    includes `baseline`, the budget from `rule` spread evenly and used as a fallback when there is no prediction,
    and `actual` revenue where available. `pnl` is scanned multiple times.
    """
    cutoff_month = cutoff_month.replace(day=1)
    horizon = [shift_month(cutoff_month, months_ahead) for months_ahead in range(1, 13)]
    history = filter_through_month(pnl, cutoff_month).select(
        *COMPANY_MONTH_KEYS, "revenue"
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("entity").orderBy(F.desc("date"))
    )
    trailing_revenue = F.sum(F.when(F.col("recency") <= rule.months, F.col("revenue")))
    baselines = (
        history.withColumn("recency", recency_rank)
        .groupBy("entity")
        .agg(
            (
                (F.count("*") >= MIN_HISTORY_MONTHS) & (F.max("date") == cutoff_month)
            ).alias("qualifies"),
            (trailing_revenue.cast("double") * float(rule.revenue_factor) / 12).alias(
                "baseline"
            ),
        )
        .where("qualifies")
    )
    actuals = filter_between_months(pnl, horizon[0], horizon[-1]).select(
        *COMPANY_MONTH_KEYS, F.col("revenue").alias("actual")
    )
    return (
        baselines.withColumn("date", F.explode(F.lit(horizon)))
        .join(_predict_revenue(history, cutoff_month), list(COMPANY_MONTH_KEYS), "left")
        .join(actuals, list(COMPANY_MONTH_KEYS), "left")
        .select(
            *COMPANY_MONTH_KEYS,
            F.coalesce("expected", "baseline").alias("forecast"),
            "baseline",
            "actual",
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the count of `months` with positive actuals and each prediction's median relative error."""
    actual = F.col("actual").cast("double")
    errors = [
        F.percentile_approx(F.abs(F.col(name) - actual) / actual, 0.5).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    ]
    return forecasts.where(actual > 0).agg(F.count("*").alias("months"), *errors)
