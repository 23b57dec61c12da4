"""Parse hand-formatted sheets into long-format facts and budget lines.

Inputs are sheet rows (a workbook `key`, `sheet`, `row_idx` and the row's `cells`) and the output of
`infer_workbook_layouts` for the workbooks to be read. Row width is bounded by the spreadsheet column limit; a sheet
may have any number of rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import coerce_amount, parse_amount
from ledgerkit.operators.headings import cell_content
from ledgerkit.operators.ordering import fill_down, row_block_id
from ledgerkit.operators.skew import join_lookup
from ledgerkit.settings import DEFAULT_TEMPLATE, SheetTemplate


def group_cells_into_rows(cells: DataFrame, key: str) -> DataFrame:
    """Group individual cells into one record per sheet row."""
    cell = F.struct("col_idx", "cell_type", "cell_text")
    return cells.groupBy(key, "sheet", "row_idx").agg(
        F.collect_list(cell).alias("cells")
    )


def _key_columns(key: str) -> list[str]:
    return ["entity"] if key == "entity" else [key, "entity"]


def _get_data_rows(
    rows: DataFrame, layouts: DataFrame, key: str, sheet: str, heading_row: int
) -> DataFrame:
    """Return the rows below a sheet's heading row, joined to their workbook's layout."""
    data_rows = rows.where((F.col("sheet") == sheet) & (F.col("row_idx") > heading_row))
    indexed_rows = data_rows.select(
        key, "row_idx", "cells", F.col("cells.col_idx").alias("filled_columns")
    )
    return join_lookup(indexed_rows, layouts, [key], spread_by=[row_block_id()])


def _content_at(col_idx: Column) -> Column:
    """Return the content of the cell at `col_idx` in a `_get_data_rows` row, or null if the cell is missing."""
    cell = F.get("cells", F.array_position("filled_columns", col_idx).cast("int") - 1)
    return cell_content(cell["cell_type"], cell["cell_text"])


def _fields(layout_column: str, *fields: str) -> list[Column]:
    return [_content_at(F.col(layout_column)[field]).alias(field) for field in fields]


def drop_spacer_rows(rows: DataFrame) -> DataFrame:
    """Drop rows without an account (blank rows, subtotals and unit headings), even if they contain amounts."""
    return rows.where(F.col("account") != "")


def typed_facts(
    rows: DataFrame,
    layouts: DataFrame,
    key: str,
    template: SheetTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Unpivot the P&L sheets to one record per account row and month, with its labels and the raw amount in `typed`.

    Unit names are forward-filled before rows without an account are dropped, so a name on its own row
    applies to the rows below it.
    """
    pnl_layouts = layouts.select(*_key_columns(key), "pnl_columns", "months")
    labels = _fields("pnl_columns", "business_unit", "account")
    labelled_rows = _get_data_rows(
        rows, pnl_layouts, key, template.pnl_sheet, template.pnl_heading_row
    ).select(
        *_key_columns(key), "row_idx", *labels, "months", "cells", "filled_columns"
    )
    account_rows = drop_spacer_rows(fill_down(labelled_rows, "business_unit", [key]))
    cells = account_rows.select("*", F.inline("months")).withColumn(
        "typed", _content_at(F.col("col_idx"))
    )
    return cells.select(
        *_key_columns(key), "row_idx", "date", "business_unit", "account", "typed"
    )


def with_parsed_amounts(raw_facts: DataFrame) -> DataFrame:
    """Replace the raw `typed` amount with a numeric `value`, coercing blank or unparseable amounts to 0."""
    return raw_facts.withColumn("value", coerce_amount(F.col("typed"))).drop("typed")


def zeroed_amounts(raw_facts: DataFrame) -> DataFrame:
    """Return the cells that `with_parsed_amounts` coerces to 0, with `blank` or `not_a_number` as the `reason`."""
    reason = F.when(F.trim("typed") != "", "not_a_number").otherwise("blank")
    return raw_facts.where(parse_amount(F.col("typed")).isNull()).withColumn(
        "reason", reason
    )


def budget_entries(
    rows: DataFrame,
    layouts: DataFrame,
    key: str,
    template: SheetTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Extract the three known budget sheet columns as raw text under their standard names, dropping blank rows."""
    fields = list(template.fields.values())
    budget_layouts = layouts.select(*_key_columns(key), "budget_columns")
    data_rows = _get_data_rows(
        rows, budget_layouts, key, template.budget_sheet, template.budget_heading_row
    )
    return data_rows.select(
        *_key_columns(key), "row_idx", *_fields("budget_columns", *fields)
    ).dropna("all", subset=fields)


def budget_lines(
    rows: DataFrame,
    layouts: DataFrame,
    key: str,
    template: SheetTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Return `budget_entries` with parsed amounts. Units are not forward-filled, and blanks stay null."""
    return budget_entries(rows, layouts, key, template).withColumn(
        "budget", parse_amount(F.col("budget"))
    )
