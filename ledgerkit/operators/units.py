"""Break down company figures by business unit.

Facts without a unit are included in company totals but are not treated as a separate unit. Nothing here assumes
that a company has few units.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import PNL_LINES
from ledgerkit.functions.display import format_money, format_percent
from ledgerkit.functions.ratios import Ratio, margin
from ledgerkit.operators.ordering import number_rows
from ledgerkit.operators.periods import filter_to_company_months
from ledgerkit.operators.pnl import build_statement, line_totals, sum_columns
from ledgerkit.operators.skew import join_lookup, with_group_aggregates
from ledgerkit.schemas import COMPANY_MONTH_KEYS, UNIT_MONTH_KEYS
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles

UNIT_MEASURES = ("revenue", "ebitda", "ebitda_margin")


def drop_unassigned_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `business_unit`. An empty string is a valid unit name."""
    return rows.where(F.col("business_unit").isNotNull())


def unit_lines(facts: DataFrame, roles: AccountRoles = DEFAULT_ROLES) -> DataFrame:
    """Sum P&L lines per company, month and unit (including null), materialized for reuse by the views below."""
    return materialize(line_totals(facts, UNIT_MONTH_KEYS, roles), "unit-lines")


def company_pnl(lines: DataFrame) -> DataFrame:
    """Roll up `unit_lines` to a monthly P&L per company."""
    return build_statement(lines.groupBy(*COMPANY_MONTH_KEYS).agg(*sum_columns()))


def _rank_units(
    units: DataFrame, max_group_size: int | None, ascending: bool = False
) -> DataFrame:
    order_by = [F.asc("revenue") if ascending else F.desc("revenue"), "business_unit"]
    return number_rows(units, COMPANY_MONTH_KEYS, order_by, max_group_size or 0)


def _rank_latest_month_units(
    rows: DataFrame, to_lines: Callable[[DataFrame], DataFrame], ascending: bool
) -> DataFrame:
    """Rank units in each company's latest month, filtering first so that only that month is aggregated and ranked."""
    latest = materialize(
        rows.groupBy("entity").agg(
            F.max("date").alias("date"), F.count("*").alias("rows")
        ),
        "latest",
    )
    lines = to_lines(
        filter_to_company_months(
            drop_unassigned_rows(rows), latest.drop("rows"), ["business_unit"]
        )
    )
    ranked = _rank_units(lines, latest.agg(F.max("rows")).first()[0], ascending)
    return build_statement(ranked).select(*UNIT_MONTH_KEYS, *UNIT_MEASURES, "position")


def unit_table(lines: DataFrame, ascending: bool = False) -> DataFrame:
    """Return unit figures for each company's latest month in `unit_lines`. For another month, filter the input first.

    `position` ranks a company's units by revenue, largest first unless `ascending`; ties are broken by name.
    """
    return _rank_latest_month_units(lines, lambda df: df, ascending)


def unit_table_from_facts(
    facts: DataFrame, ascending: bool = False, roles: AccountRoles = DEFAULT_ROLES
) -> DataFrame:
    """Build the `unit_table` directly from facts, aggregating only the latest month."""
    return _rank_latest_month_units(
        facts, lambda df: line_totals(df, UNIT_MONTH_KEYS, roles), ascending
    )


def format_figures(table: DataFrame) -> DataFrame:
    """Format the `UNIT_MEASURES` columns as display text, in a `unit_table` or any other table that has them."""
    return table.withColumns(
        {
            "revenue": format_money(F.col("revenue")),
            "ebitda": format_money(F.col("ebitda")),
            "ebitda_margin": format_percent(margin("ebitda")),
        }
    )


def revenue_mix(lines: DataFrame) -> DataFrame:
    """Compute each unit's monthly figures and its `revenue_share` among the company's units, from `unit_lines`."""
    units = with_group_aggregates(
        drop_unassigned_rows(lines),
        COMPANY_MONTH_KEYS,
        ["business_unit"],
        all_units=F.sum("revenue"),
    )
    share = Ratio(F.col("revenue"), F.col("all_units")).fraction()
    return build_statement(units).select(
        *UNIT_MONTH_KEYS, *UNIT_MEASURES, share.alias("revenue_share")
    )


def monthly_unit_tables(lines: DataFrame) -> DataFrame:
    """Return the `revenue_mix` of `unit_lines` with each unit's monthly `position`, ranked as in `unit_table`."""
    return _rank_units(
        revenue_mix(lines),
        lines.groupBy(*COMPANY_MONTH_KEYS).count().agg(F.max("count")).first()[0],
    )


def month_views(month_options: DataFrame, unit_tables: DataFrame) -> DataFrame:
    """Left join materialized `month_options` to `monthly_unit_tables`. A month with no units gets one row with nulls."""
    join_keys = ["entity", "month"]
    unit_columns = ["business_unit", "position", *UNIT_MEASURES]
    units = unit_tables.select("entity", F.col("date").alias("month"), *unit_columns)
    unmatched_months = month_options.join(
        units.where("position = 1"), join_keys, "left_anti"
    )
    views = join_lookup(units, month_options, join_keys, ["position"]).unionByName(
        unmatched_months, allowMissingColumns=True
    )
    return views.select(*month_options.columns, *unit_columns)


def allocate_unassigned(lines: DataFrame) -> DataFrame:
    """Allocate unassigned amounts in `unit_lines` to each month's units, so that they sum to the company total.

    Allocation is pro rata to positive revenue, or equal if no unit has any. A month without units keeps one row,
    with a null unit, that receives the full amount.
    """
    has_unit = F.col("business_unit").isNotNull()
    cost = F.col("cogs") + F.col("opex")
    total_weight = F.col("positive")
    weight = F.when(has_unit & (F.col("revenue") > 0), F.col("revenue")).otherwise(0)
    lines_with_totals = with_group_aggregates(
        lines.withColumn("cost", cost),
        COMPANY_MONTH_KEYS,
        ["business_unit"],
        units=F.count("business_unit"),
        positive=F.sum(weight),
        pooled_revenue=F.sum(F.when(has_unit, 0).otherwise(F.col("revenue"))),
        pooled_cost=F.sum(F.when(has_unit, 0).otherwise(F.col("cost"))),
    )
    share = F.when(total_weight > 0, Ratio(weight, total_weight).fraction()).otherwise(
        1 / F.greatest("units", F.lit(1))
    )
    direct_amounts = {
        name: F.when(has_unit, F.col(name)).otherwise(0) for name in ("revenue", "cost")
    }
    loaded_ebitda = (
        direct_amounts["revenue"]
        - direct_amounts["cost"]
        + share * (F.col("pooled_revenue") - F.col("pooled_cost"))
    )
    return lines_with_totals.where(has_unit | (F.col("units") == 0)).select(
        *UNIT_MONTH_KEYS,
        *(amount.alias(name) for name, amount in direct_amounts.items()),
        share.alias("share"),
        *(
            (share * F.col(f"pooled_{name}")).alias(f"allocated_{name}")
            for name in direct_amounts
        ),
        loaded_ebitda.alias("loaded_ebitda"),
    )


def ebitda_bridge(lines: DataFrame) -> DataFrame:
    """Compute the EBITDA change since the company's previous month with data, by unit and line, from `unit_lines`.

    Each unit-month is emitted twice: unchanged in its own month, and negated in the company's next month.
    Summing these entries handles units that start, pause or stop without needing an outer join.
    """
    company_window = Window.partitionBy("entity").orderBy("date")
    with_adjacent_months = with_group_aggregates(
        lines,
        COMPANY_MONTH_KEYS,
        ["business_unit"],
        before=F.lag("date").over(company_window),
        after=F.lead("date").over(company_window),
    )
    signed_entries = F.array(
        F.struct(
            F.col("date"),
            F.col("before").alias("previous_month"),
            F.lit(1).alias("sign"),
        ),
        F.struct(
            F.col("after").alias("date"),
            F.col("date").alias("previous_month"),
            F.lit(-1).alias("sign"),
        ),
    )
    revenue, cogs, opex = (F.sum(F.col(line) * F.col("sign")) for line in PNL_LINES)
    return (
        with_adjacent_months.select(
            "entity", "business_unit", *PNL_LINES, F.inline(signed_entries)
        )
        .dropna(subset=["date", "previous_month"])
        .groupBy("entity", "date", "previous_month", "business_unit")
        .agg(
            revenue.alias("revenue_effect"),
            (-cogs).alias("cogs_effect"),
            (-opex).alias("opex_effect"),
            (revenue - cogs - opex).alias("ebitda_change"),
        )
    )
