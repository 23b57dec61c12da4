"""Parse sheet headers and validate workbooks against the template.

Inputs have one row per cell: `sheet`, `row_idx`, `col_idx`, `cell_type` and `cell_text`, plus the
`keys` columns that identify the workbook.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import parse_amount
from ledgerkit.functions.months import heading_month
from ledgerkit.operators.ordering import row_block_id
from ledgerkit.operators.skew import join_lookup
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_TEMPLATE, SheetTemplate

OK = "ok"


def cell_content(cell_type: Column, text: Column) -> Column:
    """Return a cell's text, or null for blank, empty and error cells. `NA` is treated as ordinary text."""
    return F.when((cell_type != "error") & (text != ""), text)


def _header_row_index(template: SheetTemplate) -> Column:
    """Return the header row index for the cell's sheet, or null if the sheet is not in the template."""
    sheet = F.col("sheet")
    return F.when(sheet == template.pnl_sheet, template.pnl_heading_row).when(
        sheet == template.budget_sheet, template.budget_heading_row
    )


def _has_content() -> Column:
    return cell_content(F.col("cell_type"), F.col("cell_text")).isNotNull()


def standardize_heading(
    heading: Column, template: SheetTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Map the template's fixed headings to standard field names, leaving other headings unchanged."""
    return F.coalesce(
        *[F.when(heading == text, field) for text, field in template.fields.items()],
        heading,
    )


def promote_header(
    cells: DataFrame,
    keys: Sequence[str] = ("entity",),
    template: SheetTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Return the raw cells below the header row, each with its column's `heading` and `field` name."""
    non_empty_cells = cells.where(
        F.col("sheet").isin(*template.sheets) & _has_content()
    )
    column_keys = [*keys, "sheet", "col_idx"]
    headings = non_empty_cells.where(
        F.col("row_idx") == _header_row_index(template)
    ).select(*column_keys, F.col("cell_text").alias("heading"))
    data_cells = non_empty_cells.where(F.col("row_idx") > _header_row_index(template))
    field = standardize_heading(F.col("heading"), template).alias("field")
    return join_lookup(
        data_cells,
        materialize(headings, "headings"),
        column_keys,
        spread_by=[row_block_id()],
        how="left",
    ).select(*keys, "sheet", "row_idx", "col_idx", "heading", field, "cell_text")


def promote_header_of_rows(
    rows: DataFrame,
    keys: Sequence[str] = ("entity",),
    template: SheetTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Like `promote_header`, but for rows with a `cells` array. Headings are joined before it is exploded."""
    sheet_keys = [*keys, "sheet"]
    headings = (
        rows.where(F.col("row_idx") == _header_row_index(template))
        .repartition(*sheet_keys)
        .select(*sheet_keys, F.inline("cells"))
        .where(_has_content())
        .groupBy(*sheet_keys, "col_idx")
        .agg(F.collect_list("cell_text").alias("texts"))
        .groupBy(*sheet_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("col_idx", "texts"))).alias(
                "headings"
            )
        )
    )
    data_rows = rows.where(F.col("row_idx") > _header_row_index(template))
    return (
        join_lookup(
            data_rows,
            materialize(headings, "headings"),
            sheet_keys,
            spread_by=[row_block_id()],
            how="left",
        )
        .select(*sheet_keys, "row_idx", "headings", F.inline("cells"))
        .where(_has_content())
        .withColumn("heading", F.explode_outer(F.col("headings")[F.col("col_idx")]))
        .withColumn("field", standardize_heading(F.col("heading"), template))
        .select(*sheet_keys, "row_idx", "col_idx", "heading", "field", "cell_text")
    )


def parse_month_headings(
    cells: DataFrame,
    keys: Sequence[str] = ("entity",),
    template: SheetTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Parse each P&L heading expected to be a month into `date`, flagging duplicate months as `repeated`."""
    headings = cells.where(
        (F.col("sheet") == template.pnl_sheet)
        & (F.col("row_idx") == template.pnl_heading_row)
        & _has_content()
        & ~F.col("cell_text").isin(template.unit_heading, template.account_heading)
    )
    date = heading_month(F.col("cell_type"), F.col("cell_text")).alias("date")
    parsed = headings.select(
        *keys, "col_idx", F.col("cell_text").alias("heading"), date
    )
    return parsed.withColumn(
        "repeated", F.count("date").over(Window.partitionBy(*keys, "date")) > 1
    )


def _profile_columns(
    cells: DataFrame, keys: Sequence[str], template: SheetTemplate
) -> DataFrame:
    """Return one profile row per sheet column with content in or below the header row.

    All other cells are grouped under a null `col_idx`, which only records that their sheet exists.
    """
    text = F.col("cell_text")
    row_offset = F.col("depth")
    is_budget_entry = (row_offset > 0) & (F.col("sheet") == template.budget_sheet)
    cells_with_offset = cells.withColumn(
        "depth", F.when(_has_content(), F.col("row_idx") - _header_row_index(template))
    )
    return cells_with_offset.groupBy(
        *keys, "sheet", F.when(row_offset >= 0, F.col("col_idx")).alias("col_idx")
    ).agg(
        *[
            F.bool_or((row_offset == 0) & (text == heading)).alias(field)
            for heading, field in template.fields.items()
        ],
        F.max(F.when(row_offset == 0, heading_month(F.col("cell_type"), text))).alias(
            "date"
        ),
        F.bool_or(row_offset > 0).alias("has_entries"),
        F.bool_or(F.when(is_budget_entry, parse_amount(text).isNull())).alias(
            "has_words"
        ),
    )


def _validation_verdicts() -> list[Column]:
    """Build the `verdict` and `pnl_verdict` columns from the aggregates in `infer_workbook_layouts`."""

    def has_null_field(struct_name: str, *fields: str) -> Column:
        return F.exists(
            F.array(*[F.col(struct_name)[field] for field in fields]), F.isnull
        )

    missing_pnl_heading = has_null_field("pnl_columns", "business_unit", "account")
    missing_budget_heading = has_null_field(
        "budget_columns", "business_unit", "account", "budget"
    )
    # Every column other than the two label columns must have a distinct, valid month.
    has_bad_month = F.size(F.array_distinct("months.date")) < F.col("pnl_width") - 2
    workbook_error = (
        F.when(~F.col("has_pnl") | ~F.col("has_budget"), "missing_sheet")
        .when(missing_pnl_heading | missing_budget_heading, "missing_heading")
        .when(has_bad_month, "bad_month")
        .when(F.col("has_bad_budget"), "bad_budget")
    )
    pnl_error = (
        F.when(~F.col("has_pnl"), "missing_sheet")
        .when(missing_pnl_heading, "missing_heading")
        .when(has_bad_month, "bad_month")
    )
    return [
        workbook_error.otherwise(OK).alias("verdict"),
        pnl_error.otherwise(OK).alias("pnl_verdict"),
    ]


def infer_workbook_layouts(
    cells: DataFrame,
    keys: Sequence[str] = ("entity",),
    template: SheetTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Return one row per workbook with its column positions and validation results.

    `pnl_columns` and `budget_columns` locate the fixed headings (the leftmost, if duplicated) and
    `months` locates the month columns. `verdict` is the first match among `missing_sheet`, `missing_heading`,
    `bad_month`, `bad_budget` and `ok`; `pnl_verdict` is the result for the P&L sheet only.
    """
    is_pnl_sheet, is_budget_sheet = (F.col("sheet") == name for name in template.sheets)

    def get_column_index(sheet_filter: Column, field: str) -> Column:
        return F.when(sheet_filter & F.col(field), F.col("col_idx"))

    def get_leftmost_indexes(sheet_filter: Column, *fields: str) -> Column:
        return F.struct(
            *[
                F.min(get_column_index(sheet_filter, field)).alias(field)
                for field in fields
            ]
        )

    month = F.when(
        is_pnl_sheet & F.col("date").isNotNull(), F.struct("col_idx", "date")
    )
    workbook_profiles = (
        _profile_columns(cells, keys, template)
        .groupBy(*keys)
        .agg(
            (F.count_if(is_pnl_sheet) > 0).alias("has_pnl"),
            (F.count_if(is_budget_sheet) > 0).alias("has_budget"),
            get_leftmost_indexes(is_pnl_sheet, "business_unit", "account").alias(
                "pnl_columns"
            ),
            get_leftmost_indexes(
                is_budget_sheet, "business_unit", "account", "budget"
            ).alias("budget_columns"),
            F.count(F.when(is_pnl_sheet, F.col("col_idx"))).alias("pnl_width"),
            F.sort_array(F.collect_list(month)).alias("months"),
            F.min_by("has_entries", get_column_index(is_pnl_sheet, "account")).alias(
                "has_accounts"
            ),
            F.min_by("has_words", get_column_index(is_budget_sheet, "budget")).alias(
                "has_bad_budget"
            ),
        )
    )
    return workbook_profiles.select(
        *keys,
        *_validation_verdicts(),
        "pnl_columns",
        "budget_columns",
        "months",
        F.col("has_accounts").eqNullSafe(True).alias("has_accounts"),
    )
