"""Render facts and budgets as workbook rows in the controllers' layout, reversing the conversion to tidy format."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import statement_order
from ledgerkit.functions.amounts import total
from ledgerkit.functions.markup import (
    escape_markup,
    render_template,
    escape_code_points,
)
from ledgerkit.functions.months import SHEET_HEADING
from ledgerkit.operators.ordering import fits_window, number_rows
from ledgerkit.operators.periods import calendars
from ledgerkit.operators.skew import (
    aggregate_partitioned,
    join_lookup,
    with_group_aggregates,
)
from ledgerkit.schemas import LINE_KEYS, UNIT_KEYS
from ledgerkit.scratch import materialize
from ledgerkit.settings import (
    DEFAULT_ROLES,
    DEFAULT_TEMPLATE,
    AccountRoles,
    SheetTemplate,
)

_INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"


def build_unit_blocks(
    lines: DataFrame, roles: AccountRoles = DEFAULT_ROLES
) -> DataFrame:
    """Arrange distinct lines with a non-null unit in blocks, one per unit, with accounts in statement order.

    Adds `position`, a 1-based row number per company that skips one row between blocks, and `unit_label`,
    which holds the unit name on the first row of each block and is null elsewhere.
    """
    with_sort_key = lines.withColumn(
        "_order", F.struct(statement_order(roles), "account")
    )
    with_first_key = with_group_aggregates(
        with_sort_key, UNIT_KEYS, ["account"], _first=F.min("_order")
    )
    is_block_start = F.col("_order") == F.col("_first")
    gap_flags = F.when(is_block_start, F.lit([True, False])).otherwise(F.lit([False]))
    with_gaps = with_first_key.withColumn("_is_gap", F.explode(gap_flags))
    numbered = number_rows(
        with_gaps, ["entity"], ["business_unit", "_order", F.desc("_is_gap")]
    )
    return numbered.where(~F.col("_is_gap")).select(
        *lines.columns,
        (F.col("position") - 1).alias("position"),
        F.when(is_block_start, F.col("business_unit")).alias("unit_label"),
    )


def _build_small_unit_blocks(lines: DataFrame, roles: AccountRoles) -> DataFrame:
    """Compute `build_unit_blocks` with a single sort, for companies that each fit in one window partition."""
    sheet_window = Window.partitionBy("entity").orderBy(
        "business_unit", "_order", "account"
    )
    unit = F.col("business_unit")
    running_window = sheet_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        lines.withColumn("_order", statement_order(roles))
        .withColumn(
            "unit_label", F.when(~unit.eqNullSafe(F.lag(unit).over(sheet_window)), unit)
        )
        .withColumn(
            "position",
            F.row_number().over(sheet_window)
            + F.count("unit_label").over(running_window)
            - 1,
        )
        .drop("_order")
    )


def _text_cell(text: Column | str) -> Column:
    """Render a string as a `<c>` element, blank if null. Invalid XML characters are escaped as `_xHHHH_`."""
    literal = F.regexp_replace(F.lit(text), "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    escaped = escape_markup(
        escape_code_points(literal, _INVALID_XML_CHAR_PATTERN, "_x%04X_")
    )
    cell = render_template(
        '<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>', text=escaped
    )
    return F.coalesce(cell, F.lit("<c/>"))


def _number_cell(amount: Column) -> Column:
    return F.coalesce(
        render_template("<c><v>{amount}</v></c>", amount=amount), F.lit("<c/>")
    )


def _month_cells(fill_value: Column) -> Column:
    """Render a `_sheet_lines` row as one `<c>` element for each of its company's `months`."""
    # `arrays_zip` pads `amounts` with a null for each month missing from the line.
    dates = F.concat("dates", F.array_except("months", "dates")).alias("dates")
    amounts = F.sort_array(F.arrays_zip(dates, "amounts"))["amounts"]
    return _number_cell(
        F.call_function(
            "array_join", amounts, F.lit("</v></c><c><v>"), fill_value.cast("string")
        )
    )


def _row(sheet: str, row_idx: Column | int, *cells: Column) -> Column:
    row_idx = F.lit(row_idx).cast("long")
    xml = render_template(
        '<row r="{row_idx}">{cells}</row>',
        row_idx=row_idx,
        cells=F.concat_ws("", *cells),
    )
    return F.struct(
        F.lit(sheet).alias("sheet"), row_idx.alias("row_idx"), xml.alias("xml")
    )


def _explode_rows(df: DataFrame, *rows: Column) -> DataFrame:
    return df.select("entity", F.inline(F.array(*rows)))


def _header_rows(company_months: DataFrame, template: SheetTemplate) -> DataFrame:
    """Build the title and header rows of the P&L and budget sheets."""
    labels = [_text_cell(template.unit_heading), _text_cell(template.account_heading)]
    month_labels = F.transform(
        "months", lambda month: _text_cell(F.date_format(month, SHEET_HEADING))
    )
    sheets = [
        (template.pnl_sheet, template.pnl_heading_row, "monthly P&L", month_labels),
        (
            template.budget_sheet,
            template.budget_heading_row,
            "budget",
            _text_cell(template.budget_heading),
        ),
    ]
    rows = []
    for sheet, heading_row, title, amount_headings in sheets:
        if heading_row > 1:
            rows.append(
                _row(
                    sheet,
                    1,
                    _text_cell(
                        render_template(
                            f"{{entity}}: {title} in thousands of US dollars"
                        )
                    ),
                )
            )
        rows.append(_row(sheet, heading_row, *labels, amount_headings))
    return _explode_rows(company_months, *rows)


def _sheet_lines(monthly_totals: DataFrame) -> DataFrame:
    """Materialize one row per ledger line, with parallel arrays of `dates` and string `amounts`."""
    text_amounts = monthly_totals.select(
        *LINE_KEYS, "date", F.col("value").cast("string").alias("text")
    )
    # The `collect_list` aggregation sorts by the grouping keys; a leading hash avoids most string comparisons.
    lines = text_amounts.groupBy(F.xxhash64(*LINE_KEYS), *LINE_KEYS).agg(
        F.collect_list(F.struct("date", "text")).alias("figures")
    )
    dates = F.col("figures.date").alias("dates")
    amounts = F.col("figures.text").alias("amounts")
    return materialize(lines.select(*LINE_KEYS, dates, amounts), "sheet-lines")


def build_workbook_rows(
    facts: DataFrame,
    budgets: DataFrame,
    template: SheetTemplate = DEFAULT_TEMPLATE,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Build the `xml` for every row of each company's workbook, keyed by `sheet` and `row_idx`.

    Facts with a null or empty unit or account are dropped, since the layout cannot distinguish them from blanks.
    """
    valid_facts = facts.where((F.col("business_unit") != "") & (F.col("account") != ""))
    monthly_totals = aggregate_partitioned(
        valid_facts, [*LINE_KEYS, "date"], LINE_KEYS, total("value").alias("value")
    )
    lines = _sheet_lines(monthly_totals)
    all_fit_window = fits_window(lines, ["entity"])
    if all_fit_window:
        lines = lines.repartition("entity")
    used_months = lines.select("entity", F.explode("dates").alias("date"))
    company_months = materialize(calendars(used_months), "calendars")
    position = F.col("position")
    unit = F.col("business_unit")
    account_cell = _text_cell(F.col("account"))

    if all_fit_window:
        blocks = _build_small_unit_blocks(lines, roles).join(company_months, "entity")
    else:
        blocks = join_lookup(
            build_unit_blocks(lines, roles),
            company_months,
            ["entity"],
            spread_by=LINE_KEYS,
        )
    unit_cell = _text_cell(F.col("unit_label"))
    # A separate projection lets the many month cells use codegen; combined with label escaping they are interpreted.
    blocks = blocks.withColumn(
        "cells", _month_cells(F.lit(0).cast(monthly_totals.schema["value"].dataType))
    )
    pnl_row = _row(
        template.pnl_sheet,
        template.pnl_heading_row + position,
        unit_cell,
        account_cell,
        F.col("cells"),
    )
    pnl_rows = _explode_rows(blocks, pnl_row)

    matched_budgets = join_lookup(
        budgets, company_months.select("entity"), ["entity"], LINE_KEYS, "left_semi"
    )
    numbered_budgets = number_rows(
        matched_budgets, ["entity"], ["business_unit", "account", "budget"]
    )
    budget_cells = (_text_cell(unit), account_cell, _number_cell(F.col("budget")))
    budget_rows = _explode_rows(
        numbered_budgets,
        _row(
            template.budget_sheet, template.budget_heading_row + position, *budget_cells
        ),
    )
    return _header_rows(company_months, template).union(pnl_rows).union(budget_rows)
