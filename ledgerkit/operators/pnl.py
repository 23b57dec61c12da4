"""Profit and loss (P&L) statements at any grain, and the views derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import PNL_LINES, line_conditions
from ledgerkit.functions.amounts import total
from ledgerkit.functions.ratios import margin
from ledgerkit.schemas import COMPANY_MONTH_KEYS
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles

PNL_MEASURES = (
    "revenue",
    "cogs",
    "gross_profit",
    "opex",
    "ebitda",
    "gross_margin",
    "ebitda_margin",
)


def conditional_totals(conditions: Mapping[str, Column]) -> list[Column]:
    """Build one conditional sum of `value` per named condition. Unlike `pivot`, this needs only one shuffle."""
    return [
        total("value", condition).alias(name) for name, condition in conditions.items()
    ]


def line_totals(
    facts: DataFrame,
    group_by: Sequence[Column | str],
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Sum `revenue`, `cogs` and `opex` per group. Accounts without a role add nothing but still produce a row."""
    return facts.groupBy(*group_by).agg(*conditional_totals(line_conditions(roles)))


def sum_columns(columns: Sequence[str] = PNL_LINES) -> list[Column]:
    """Build sum expressions that roll totals up to a coarser grain, preserving column names."""
    return [F.sum(column).alias(column) for column in columns]


def with_profit_lines(totals: DataFrame) -> DataFrame:
    """Add `gross_profit` and `ebitda` to line totals."""
    gross_profit = F.col("revenue") - F.col("cogs")
    return totals.withColumns(
        {"gross_profit": gross_profit, "ebitda": gross_profit - F.col("opex")}
    )


def with_margins(profits: DataFrame) -> DataFrame:
    """Add `gross_margin` and `ebitda_margin` as fractions of each row's revenue, or null if revenue is 0."""
    return profits.withColumns(
        {
            "gross_margin": margin("gross_profit").fraction(),
            "ebitda_margin": margin("ebitda").fraction(),
        }
    )


def build_statement(totals: DataFrame) -> DataFrame:
    """Build a full P&L statement from line totals, with `PNL_MEASURES` after all other columns."""
    other_columns = [column for column in totals.columns if column not in PNL_MEASURES]
    return with_margins(with_profit_lines(totals)).select(*other_columns, *PNL_MEASURES)


def profit_and_loss(
    facts: DataFrame,
    group_by: Sequence[str] = COMPANY_MONTH_KEYS,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute the P&L statement and margins for each group of `facts`, by default per company and month."""
    return build_statement(line_totals(facts, group_by, roles))


def select_trend_series(pnl: DataFrame) -> DataFrame:
    """Select the three trend chart series from a monthly P&L."""
    return pnl.select(*COMPANY_MONTH_KEYS, "revenue", "ebitda", "ebitda_margin")


def waterfall(pnl: DataFrame) -> DataFrame:
    """Explode each monthly P&L row into five waterfall steps from revenue to EBITDA.

    Subtotal steps have a `delta` of 0 and display the running total; other steps display their delta.
    """
    revenue, cogs, gross_profit, opex, ebitda = map(F.col, PNL_MEASURES[:5])

    def build_step(
        number: int,
        label: str,
        measure: str,
        running_total: Column,
        delta: Column | None = None,
    ) -> Column:
        return F.struct(
            F.lit(number).alias("step"),
            F.lit(label).alias("label"),
            F.lit(measure).alias("measure"),
            (F.lit(0) if delta is None else delta).alias("delta"),
            (running_total if delta is None else delta).alias("shown"),
            running_total.alias("running_total"),
        )

    steps = F.array(
        build_step(1, "Revenue", "absolute", revenue, delta=revenue),
        build_step(2, "COGS", "relative", gross_profit, delta=-cogs),
        build_step(3, "Gross Profit", "total", gross_profit),
        build_step(4, "OpEx", "relative", ebitda, delta=-opex),
        build_step(5, "EBITDA", "total", ebitda),
    )
    return pnl.select(*COMPANY_MONTH_KEYS, F.inline(steps))


def quarterly_rollup(
    facts: DataFrame, roles: AccountRoles = DEFAULT_ROLES
) -> DataFrame:
    """Build quarterly statements at each `level`: `unit`, `company` and `portfolio`.

    Facts without a business unit count toward their company but get no unit row. Facts are pre-aggregated
    by unit, so only those totals are replicated across the three grouping sets.
    """
    grain = ("quarter", "entity", "business_unit")
    unit_totals = line_totals(
        facts.withColumn("quarter", F.trunc("date", "quarter")), grain, roles
    )
    level = (
        F.when(F.grouping("entity") == 1, "portfolio")
        .when(F.grouping("business_unit") == 1, "company")
        .otherwise("unit")
    )
    level_totals = (
        unit_totals.groupingSets([grain, grain[:2], grain[:1]], *grain)
        .agg(level.alias("level"), *sum_columns())
        .where((F.col("level") != "unit") | F.col("business_unit").isNotNull())
    )
    return build_statement(level_totals.select("level", *grain, *PNL_LINES))
