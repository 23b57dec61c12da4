"""Unpivot wide-format sheets with `entity`, `row_idx`, `business_unit`, `account` and one column per month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.months import parse_column_month
from ledgerkit.operators.ordering import fill_down
from ledgerkit.operators.sheets import (
    drop_spacer_rows,
    with_parsed_amounts,
    zeroed_amounts,
)
from ledgerkit.schemas import require_columns

LABEL_COLUMNS = ("entity", "row_idx", "business_unit", "account")


def forward_fill_units(wide_df: DataFrame) -> DataFrame:
    """Return the account rows with `business_unit` forward-filled and its source row recorded in `unit_row_idx`."""
    unit_struct = F.when(
        F.col("business_unit") != "", F.struct("business_unit", "row_idx")
    )
    filled = drop_spacer_rows(
        fill_down(wide_df.withColumn("_unit", unit_struct), "_unit", ["entity"])
    )
    unit_columns = {
        "business_unit": F.col("_unit.business_unit"),
        "unit_row_idx": F.col("_unit.row_idx"),
    }
    return filled.withColumns(unit_columns).drop("_unit")


def month_cells(wide_df: DataFrame) -> DataFrame:
    """Unpivot to one row per sheet row and month, with the raw amount in `typed`. Blank cells are kept.

    Every non-label column must name a distinct month; any other column, such as `total`, raises an error.
    """
    require_columns(wide_df, LABEL_COLUMNS, "the wide table")
    month_columns = [name for name in wide_df.columns if name not in LABEL_COLUMNS]
    columns_by_month = {parse_column_month(name): name for name in month_columns}
    if not columns_by_month or len(columns_by_month) < len(month_columns):
        raise ValueError(
            f"the month columns must be present and all different: {month_columns}"
        )
    cells = [
        F.struct(F.lit(month).alias("date"), F.col(name).cast("string").alias("typed"))
        for month, name in columns_by_month.items()
    ]
    return wide_df.select(*LABEL_COLUMNS, F.inline(F.array(*cells)))


def unpivot_months(wide_df: DataFrame) -> DataFrame:
    """Unpivot to long-format facts with their `row_idx`, coercing blank or unparseable amounts to 0."""
    facts = with_parsed_amounts(
        month_cells(forward_fill_units(wide_df).drop("unit_row_idx"))
    )
    return facts.select(
        "entity", "row_idx", "date", "business_unit", "account", "value"
    )


def find_coerced_amounts(wide_df: DataFrame) -> DataFrame:
    """Return the cells that `unpivot_months` coerces to 0, with the `reason`."""
    coerced = zeroed_amounts(month_cells(drop_spacer_rows(wide_df)))
    return coerced.select("entity", "row_idx", "date", "account", "typed", "reason")
