"""Least-squares regressions per business unit, solved in closed form from aggregated moments."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.months import count_months_of_year, months_since
from ledgerkit.schemas import UNIT_KEYS

# Thirteen months guarantee a repeated calendar month, which is needed to separate trend from seasonality.
_TREND_MIN_MONTHS = 13
_TREND_MIN_SEASONS = 3
# Relative differences below this tolerance are treated as floating-point error.
_ROUNDOFF_TOLERANCE = 1e-13


def fit_revenue_trend(unit_pnl: DataFrame, origin: dt.date) -> DataFrame:
    """Fit ln(revenue) = a + b*t + c*sin(pi*t/6) + d*cos(pi*t/6) per unit, using months with positive revenue.

    `t` is the number of months since `origin`. `base_revenue` is the trend at the origin, `monthly_factor` is its
    monthly growth factor, and `peak_factor` is the ratio of the seasonal peak to the trend. Units with too few
    months for a unique solution are excluded.
    """
    angle = F.pmod("t", F.lit(12)) * (math.pi / 6)
    observations = (
        unit_pnl.where(F.col("revenue") > 0)
        .withColumn("t", months_since("date", origin))
        .withColumns({"s": F.sin(angle), "c": F.cos(angle), "y": F.ln("revenue")})
    )
    covariance_pairs = ("tt", "ts", "tc", "ty", "ss", "sc", "sy", "cc", "cy")
    moments = (
        observations.groupBy(*UNIT_KEYS)
        .agg(
            F.count("*").alias("months_used"),
            count_months_of_year("date").alias("seasons"),
            *[F.avg(name).alias(name) for name in "tscy"],
            *[F.covar_pop(*pair).alias(pair) for pair in covariance_pairs],
        )
        .where(
            (F.col("months_used") >= _TREND_MIN_MONTHS)
            & (F.col("seasons") >= _TREND_MIN_SEASONS)
        )
    )
    tt, ts, tc, ty, ss, sc, sy, cc, cy = map(F.col, covariance_pairs)

    def fit_seasonal_terms(cov_sin: Column, cov_cos: Column) -> tuple[Column, Column]:
        """Return a variable's sine and cosine coefficients, given its covariances with those terms."""
        determinant = ss * cc - sc * sc
        return (cov_sin * cc - cov_cos * sc) / determinant, (
            cov_cos * ss - cov_sin * sc
        ) / determinant

    # Partial out seasonality from time to estimate growth, then fit the seasonal terms to the detrended values.
    time_sin_coef, time_cos_coef = fit_seasonal_terms(ts, tc)
    slope = (ty - time_sin_coef * sy - time_cos_coef * cy) / (
        tt - time_sin_coef * ts - time_cos_coef * tc
    )
    growth = F.col("growth")
    sin_coef, cos_coef = fit_seasonal_terms(sy - growth * ts, cy - growth * tc)
    intercept = (
        F.col("y") - growth * F.col("t") - sin_coef * F.col("s") - cos_coef * F.col("c")
    )
    return moments.withColumn("growth", slope).select(
        *UNIT_KEYS,
        "months_used",
        F.exp(intercept).alias("base_revenue"),
        F.exp(growth).alias("monthly_factor"),
        F.exp(F.hypot(sin_coef, cos_coef)).alias("peak_factor"),
    )


def fit_cost_behaviour(unit_pnl: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit monthly cost = `fixed_cost` + `variable_rate` * revenue per unit and compute the break-even point.

    `break_even_revenue` is null unless both fixed cost and contribution margin are positive. Units with
    fewer than `min_months` months or with constant revenue are excluded.
    """
    revenue = F.col("revenue")
    cost = F.col("cogs") + F.col("opex")
    unit_window = Window.partitionBy(*UNIT_KEYS)
    # Subtract the minimum in decimal arithmetic to preserve precision for small changes in large amounts.
    observations = unit_pnl.withColumns(
        {
            "cost": cost,
            "x": revenue - F.min(revenue).over(unit_window),
            "y": cost - F.min(cost).over(unit_window),
        }
    )
    fits = observations.groupBy(*UNIT_KEYS).agg(
        F.count("*").alias("months_used"),
        F.regr_slope("y", "x").alias("variable_rate"),
        *[
            (F.sum(name).cast("double") / F.count("*")).alias(f"mean_{name}")
            for name in ("revenue", "cost")
        ],
    )
    rate = F.col("variable_rate")
    mean_cost = F.col("mean_cost")
    fixed_cost = F.col("fixed_cost")
    intercept = mean_cost - rate * F.col("mean_revenue")
    break_even = F.when(
        (fixed_cost > 0) & (1 - rate > _ROUNDOFF_TOLERANCE), fixed_cost / (1 - rate)
    )
    return (
        fits.where((F.col("months_used") >= min_months) & rate.isNotNull())
        .withColumn(
            "fixed_cost",
            F.when(
                F.abs(intercept) > _ROUNDOFF_TOLERANCE * F.abs(mean_cost), intercept
            ).otherwise(0.0),
        )
        .select(
            *UNIT_KEYS,
            "months_used",
            "fixed_cost",
            "variable_rate",
            break_even.alias("break_even_revenue"),
        )
    )
