"""Convert order lines to long-format facts, so the same engine can report on sales by supplier region."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.months import truncate_to_month
from ledgerkit.operators.pnl import sum_columns
from ledgerkit.schemas import TOTAL, UNIT_MONTH_KEYS

COST_SHARE_OF_PRICE = Decimal("0.6")
RESEARCH_COST_PER_ITEM = 10
_NUMBERS = ("l_extendedprice", "l_quantity", "l_discount", "l_tax")
_CENTS = "decimal(18,2)"


def build_sales_facts(
    lineitem: DataFrame, supplier: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Build monthly facts with the supplier's region as `entity` and its nation as `business_unit`.

    The discounted price maps to revenue, the discount to marketing expense and the tax to administrative expense.
    COGS is derived from price and R&D from quantity. Lines are dropped if they have no ship date, no matching
    supplier location, or a null or non-finite price, quantity, discount or tax.
    """
    supplier_locations = (
        supplier.join(nation, F.col("s_nationkey") == F.col("n_nationkey"))
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
        .selectExpr(
            "s_suppkey AS supplier", "r_name AS entity", "n_name AS business_unit"
        )
    )
    valid_lines = lineitem.where(F.col("l_shipdate").isNotNull())
    for name in _NUMBERS:
        valid_lines = valid_lines.where(F.abs(name) < float("inf"))

    price, quantity, discount, tax = (F.col(name).cast(_CENTS) for name in _NUMBERS)
    list_price = F.sum(price)
    discounts = F.sum(price * discount)
    accounts = {
        "Revenue": list_price - discounts,
        "COGS": list_price * F.lit(COST_SHARE_OF_PRICE),
        "Sales & Marketing": discounts,
        "G&A": F.sum(price * tax),
        "R&D": F.sum(quantity) * RESEARCH_COST_PER_ITEM,
    }
    # Aggregate before the join to avoid skew: each supplier contributes at most one row per month.
    return (
        valid_lines.groupBy(
            F.col("l_suppkey").alias("supplier"),
            truncate_to_month(F.to_date("l_shipdate")).alias("date"),
        )
        .agg(
            *[amount.cast(TOTAL).alias(account) for account, amount in accounts.items()]
        )
        .join(supplier_locations, "supplier")
        .groupBy(*UNIT_MONTH_KEYS)
        .agg(*sum_columns(list(accounts)))
        .unpivot(list(UNIT_MONTH_KEYS), list(accounts), "account", "value")
    )
