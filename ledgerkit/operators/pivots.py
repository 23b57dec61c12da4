"""Pivot facts to wide format for financial reporting.

The caller always specifies the pivot columns, so no extra scan is needed to discover them. Columns for
accounts or months with no data are still included and filled with 0.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import zero_if_null
from ledgerkit.functions.months import month_column_name, months_ending
from ledgerkit.operators.periods import filter_between_months
from ledgerkit.operators.pnl import conditional_totals
from ledgerkit.schemas import LINE_KEYS

# Output column name for each standard account.
ACCOUNT_COLUMNS = {
    "Revenue": "revenue",
    "COGS": "cogs",
    "Sales & Marketing": "sales_marketing",
    "G&A": "general_admin",
    "R&D": "research_dev",
}


def pivot_accounts(
    facts: DataFrame,
    group_by: Sequence[str],
    account_columns: Mapping[str, str] = ACCOUNT_COLUMNS,
) -> DataFrame:
    """Pivot group totals to one column per listed account, summing unlisted accounts into `other_accounts`."""
    account = F.col("account")
    conditions = {column: account == name for name, column in account_columns.items()}
    conditions["other_accounts"] = ~account.isin(*account_columns)
    return facts.groupBy(*group_by).agg(*conditional_totals(conditions))


def fill_missing_accounts(
    facts: DataFrame, group_by: Sequence[str], accounts: Sequence[str]
) -> DataFrame:
    """Return one total per group for each of `accounts`, filling missing combinations with 0."""
    account_columns = {
        account: f"account_{index}" for index, account in enumerate(accounts)
    }
    account_structs = [
        F.struct(F.lit(account).alias("account"), F.col(column).alias("value"))
        for account, column in account_columns.items()
    ]
    return pivot_accounts(facts, group_by, account_columns).select(
        *group_by, F.inline(F.array(*account_structs))
    )


def pivot_months(facts: DataFrame, end_month: dt.date, num_months: int) -> DataFrame:
    """Pivot `num_months` months through `end_month` into columns like `jan_24`, with one row per unit and account."""
    months = months_ending(end_month, num_months)
    pivoted = (
        filter_between_months(facts, months[0], end_month)
        .groupBy(*LINE_KEYS)
        .pivot("date", months)
        .sum("value")
    )
    return pivoted.select(
        *LINE_KEYS,
        *[
            zero_if_null(month.isoformat()).alias(month_column_name(month))
            for month in months
        ],
    )
