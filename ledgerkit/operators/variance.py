"""Compare actuals against budget.

A budget is an annual amount that is not tied to a specific year. It is prorated by the number of months with data
in the calendar year, which is less than the month number if the company started late or skipped a month.
A year-to-date (YTD) summary is a row with `month`, `months_present`, `ytd_revenue` and `annual_budget`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import is_revenue
from ledgerkit.functions.amounts import zero_if_null, total
from ledgerkit.functions.months import count_months_of_year
from ledgerkit.functions.ratios import (
    Ratio,
    budget_variance,
    prorate,
    shortfall_in_twelfths,
)
from ledgerkit.operators.ordering import first_row_per_group
from ledgerkit.operators.skew import join_lookup
from ledgerkit.schemas import LINE_KEYS, require_columns
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles


def filter_revenue_accounts(
    budgets: DataFrame, roles: AccountRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return the budget rows for revenue accounts."""
    return budgets.where(is_revenue(roles))


def annual_revenue_budget(
    budgets: DataFrame,
    keys: Sequence[str] = ("entity",),
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Sum the revenue budget by `keys`, including duplicate rows and units without postings."""
    require_columns(budgets, [*keys, "account", "budget"], "budgets")
    return (
        filter_revenue_accounts(budgets, roles)
        .groupBy(*keys)
        .agg(total("budget").alias("annual_budget"))
    )


def with_annual_budget(
    rows: DataFrame,
    budgets: DataFrame,
    keys: Sequence[str] = ("entity",),
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Add `annual_budget`, defaulting to 0. Expects at most one row per `keys` and month."""
    joined = rows.join(annual_revenue_budget(budgets, keys, roles), list(keys), "left")
    return joined.withColumn("annual_budget", zero_if_null("annual_budget"))


def prorated_budget() -> Column:
    """Prorate a YTD summary's annual budget by its number of months with data."""
    return prorate(F.col("annual_budget"), F.col("months_present"))


def revenue_variance() -> Ratio:
    """Return a YTD summary's revenue divided by its prorated budget, minus 1."""
    return budget_variance(
        F.col("ytd_revenue"), F.col("annual_budget"), F.col("months_present")
    )


def yearly_revenue(facts: DataFrame, roles: AccountRoles = DEFAULT_ROLES) -> DataFrame:
    """Compute the last `month`, `months_present` and `ytd_revenue` per company and `year`. Supports streaming input."""
    return facts.groupBy("entity", F.year("date").alias("year")).agg(
        F.max("date").alias("month"),
        count_months_of_year("date").alias("months_present"),
        total("value", is_revenue(roles)).alias("ytd_revenue"),
    )


def latest_year(yearly_totals: DataFrame) -> DataFrame:
    """Return the latest `yearly_revenue` row for each company."""
    return first_row_per_group(yearly_totals, ["entity"], [F.desc("year")])


def with_variance(ytd_summaries: DataFrame) -> DataFrame:
    """Add `prorated_budget` and `rev_vs_budget`, which is null without a budget."""
    return ytd_summaries.withColumns(
        {
            "prorated_budget": prorated_budget(),
            "rev_vs_budget": revenue_variance().fraction(),
        }
    )


def budget_bars(ytd_summaries: DataFrame) -> DataFrame:
    """Unpivot each YTD summary into two labelled amounts: actual revenue and the prorated budget."""
    amounts = {
        "Actual": F.col("ytd_revenue").cast("double"),
        "Budget (prorated)": prorated_budget(),
    }
    return ytd_summaries.withColumns(amounts).unpivot(
        ["entity", "month"], list(amounts), "label", "amount"
    )


def rank_budget_misses(ytd_summaries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` companies per month with the largest shortfall against a positive budget.

    Spark also applies the rank limit before the shuffle, so a month's task receives only the top candidates
    from each input partition rather than every company.
    """
    shortfall_twelfths = shortfall_in_twelfths(
        F.col("ytd_revenue"), F.col("annual_budget"), F.col("months_present")
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("behind"), "entity")
    return (
        ytd_summaries.withColumn("behind", shortfall_twelfths)
        .where((F.col("annual_budget") > 0) & (F.col("behind") > 0))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(
            "month",
            F.col("position").cast("long"),
            "entity",
            "ytd_revenue",
            prorated_budget().alias("prorated_budget"),
            (F.col("behind").cast("double") / 12).alias("shortfall"),
        )
    )


def variance_by_line(facts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compare each company's latest year with its prorated budget, for every unit and account in either input."""
    latest_years = latest_year(yearly_revenue(facts)).selectExpr(
        "entity", "year AS latest_year", "months_present"
    )
    actuals = facts.groupBy(*LINE_KEYS, F.year("date").alias("year")).agg(
        total("value").alias("value")
    )
    budget_rows = budgets.where(F.col("account").isNotNull()).select(
        *LINE_KEYS, "budget"
    )
    combined = join_lookup(
        actuals.unionByName(budget_rows, allowMissingColumns=True),
        materialize(latest_years, "latest-years"),
        ["entity"],
        spread_by=LINE_KEYS,
    )
    lines = (
        combined.where(F.col("year").isNull() | (F.col("year") == F.col("latest_year")))
        .groupBy(*LINE_KEYS, "months_present")
        .agg(total("value").alias("ytd_actual"), total("budget").alias("annual_budget"))
    )
    variance = budget_variance(
        F.col("ytd_actual"), F.col("annual_budget"), F.col("months_present")
    )
    return lines.select(
        *LINE_KEYS,
        "ytd_actual",
        prorated_budget().alias("prorated_budget"),
        variance.fraction().alias("variance")
    )
