"""Compare two versions of the monthly P&L."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.schemas import COMPANY_MONTH_KEYS

_AMOUNT_COLUMNS = ("revenue", "cogs", "gross_profit", "opex", "ebitda")


def diff_statements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per company, month and `line` whose exact amount differs between two monthly statements.

    `change` is `revised` if the month is on both sides. Otherwise all five lines, including zeros, are `added` or
    `dropped`; their `old_amount` or `new_amount` is null and is treated as 0 in `difference`, so a line's
    differences sum to the change in its total. Each side has one row per join key, so the join cannot be skewed.
    """

    def pack_amounts(pnl: DataFrame, alias: str) -> DataFrame:
        return pnl.select(*COMPANY_MONTH_KEYS, F.struct(*_AMOUNT_COLUMNS).alias(alias))

    def build_line_struct(line: str) -> Column:
        amount_columns = (
            F.col(side)[line].alias(f"{side}_amount") for side in ("old", "new")
        )
        return F.struct(F.lit(line).alias("line"), *amount_columns)

    joined = pack_amounts(before, "old").join(
        pack_amounts(after, "new"), list(COMPANY_MONTH_KEYS), "full"
    )
    lines = joined.select(
        *COMPANY_MONTH_KEYS, F.inline(F.array(*map(build_line_struct, _AMOUNT_COLUMNS)))
    )
    old = F.col("old_amount")
    new = F.col("new_amount")
    difference = F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("revised")
    )
    return lines.where(~old.eqNullSafe(new)).withColumns(
        {"difference": difference, "change": change_type}
    )
