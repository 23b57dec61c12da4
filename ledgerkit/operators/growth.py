"""Period-over-period growth rates and trailing totals.

Each window partition holds one series of monthly totals, so its size is bounded by the number of months
regardless of posting volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import zero_if_null
from ledgerkit.functions.ratios import growth
from ledgerkit.operators.periods import calendars
from ledgerkit.operators.skew import join_lookup
from ledgerkit.schemas import COMPANY_MONTH_KEYS, LINE_KEYS
from ledgerkit.scratch import materialize


def growth_over(
    column: str, lag_rows: int, partition_keys: Sequence[str] = ("entity",)
) -> Column:
    """Return the growth of `column` from `lag_rows` rows earlier, or null if the base is missing or zero.

    The lag counts rows, not calendar months, so a missing month shifts the comparison.
    """
    if lag_rows < 1:
        raise ValueError(f"growth must look back at least one row, not {lag_rows}")
    base = F.lag(column, lag_rows).over(
        Window.partitionBy(*partition_keys).orderBy("date")
    )
    return growth(F.col(column), base).fraction()


def line_growth(monthly_figures: DataFrame, lags: Sequence[int] = (1, 12)) -> DataFrame:
    """Return monthly figures with a `growth_<n>` column for each row offset in `lags`."""
    rates = [
        growth_over("value", lag, LINE_KEYS).alias(f"growth_{lag}") for lag in lags
    ]
    return monthly_figures.select(*LINE_KEYS, "date", "value", *rates)


def calendar_growth(pnl: DataFrame) -> DataFrame:
    """Compute MoM and YoY revenue growth by calendar month. Missing months are zero-filled and flagged `filled`."""
    next_date = F.lead("date").over(Window.partitionBy("entity").orderBy("date"))
    date_ranges = pnl.select(
        "entity",
        "revenue",
        F.col("date").alias("start"),
        F.coalesce(F.add_months(next_date, -1), "date").alias("end"),
    )
    is_filled = F.col("date") > F.col("start")
    months = date_ranges.withColumn(
        "date", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 MONTH")))
    ).select(
        *COMPANY_MONTH_KEYS,
        is_filled.alias("filled"),
        F.when(is_filled, 0).otherwise(F.col("revenue")).alias("revenue"),
    )
    return months.withColumns(
        {"rev_mom": growth_over("revenue", 1), "rev_yoy": growth_over("revenue", 12)}
    )


def trailing_totals(monthly_figures: DataFrame, months: int = 12) -> DataFrame:
    """Return each monthly figure with its line's rolling total over the last `months` months with data.

    The window counts every month in which the company has data, even if the line itself has none.
    """
    company_calendars = materialize(calendars(monthly_figures), "calendars")
    joined = join_lookup(
        monthly_figures, company_calendars, ["entity"], spread_by=LINE_KEYS
    )
    numbered = joined.withColumn(
        "month_number", F.array_position("months", F.col("date"))
    )
    line_window = Window.partitionBy(*LINE_KEYS).orderBy("month_number")
    # Two cumulative sums are cheaper than a sliding window sum, which Spark recomputes for every row.
    running_total = F.sum("value").over(
        line_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    total_before_window = F.sum("value").over(
        line_window.rangeBetween(Window.unboundedPreceding, -months)
    )
    return numbered.select(
        *LINE_KEYS,
        "date",
        "value",
        (running_total - zero_if_null(total_before_window)).alias("trailing_total"),
        F.least("month_number", F.lit(months)).alias("months_covered"),
    )
