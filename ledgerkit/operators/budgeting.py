"""Draft budgets from recent actuals and backtest the budget rule on historical data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import is_revenue
from ledgerkit.functions.amounts import round_half_even, total
from ledgerkit.functions.months import count_months_of_year
from ledgerkit.functions.ratios import budget_variance
from ledgerkit.operators.periods import calendars
from ledgerkit.operators.skew import join_lookup, with_group_aggregates
from ledgerkit.schemas import COMPANY_MONTH_KEYS, LINE_KEYS
from ledgerkit.scratch import materialize
from ledgerkit.settings import (
    DEFAULT_BUDGET_RULE,
    DEFAULT_ROLES,
    AccountRoles,
    BudgetRule,
)


def _target(trailing_total: Column, factor: Column) -> Column:
    # Reserve ten digits of precision for the factor; a wider product would lose scale before rounding.
    return round_half_even(
        trailing_total.cast("decimal(27,4)") * factor.cast("decimal(10,7)")
    )


def draft_budget(
    facts: DataFrame,
    rule: BudgetRule = DEFAULT_BUDGET_RULE,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute a whole-number `budget` for each business unit and account from its `trailing_total`.

    The total covers the company's latest `rule.months` months with data. Shorter histories are not scaled up.
    """
    start_month = F.element_at("months", -F.least(F.size("months"), F.lit(rule.months)))
    period_starts = calendars(facts).select("entity", start_month.alias("start"))
    monthly_totals = facts.groupBy(*LINE_KEYS, "date").agg(
        total("value").alias("value")
    )
    factor = F.when(is_revenue(roles), F.lit(rule.revenue_factor)).otherwise(
        F.lit(rule.cost_factor)
    )
    return (
        join_lookup(
            monthly_totals,
            materialize(period_starts, "budget-periods"),
            ["entity"],
            spread_by=LINE_KEYS,
        )
        .where(F.col("date") >= F.col("start"))
        .groupBy(*LINE_KEYS)
        .agg(F.sum("value").alias("trailing_total"))
        .withColumn("budget", _target(F.col("trailing_total"), factor))
    )


def backtest(
    unit_totals: DataFrame, rule: BudgetRule = DEFAULT_BUDGET_RULE
) -> DataFrame:
    """Compare each year's revenue in `unit_lines` output with the budget `rule` would have drafted for it.

    A month contributes to the budget of every later year that begins within the next `rule.months` months
    with data. That is usually one year, but can be several if the history has long gaps.
    """
    lookahead_window = (
        Window.partitionBy("entity").orderBy("date").rowsBetween(1, rule.months)
    )
    budgets = (
        with_group_aggregates(
            unit_totals,
            COMPANY_MONTH_KEYS,
            ["business_unit"],
            years=F.collect_set(F.year("date")).over(lookahead_window),
        )
        .withColumn("year", F.explode(F.array_remove("years", F.year("date"))))
        .groupBy("entity", "year", "business_unit")
        .agg(_target(F.sum("revenue"), F.lit(rule.revenue_factor)).alias("budget"))
        .groupBy("entity", "year")
        .agg(F.sum("budget").alias("annual_budget"))
    )
    actuals = unit_totals.groupBy("entity", F.year("date").alias("year")).agg(
        count_months_of_year("date").alias("months_present"),
        F.sum("revenue").alias("revenue"),
    )
    variance = budget_variance(
        F.col("revenue"), F.col("annual_budget"), F.col("months_present")
    )
    return budgets.join(actuals, ["entity", "year"]).withColumn(
        "rev_vs_budget", variance.fraction()
    )
