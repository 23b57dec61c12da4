"""Export the ledger as workbooks in the layout that controllers use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.formats.xlsx_writer import pack_workbook
from ledgerkit.functions.file_names import file_name
from ledgerkit.operators.ledger import postings
from ledgerkit.rendering.spreadsheet import build_workbook_rows
from ledgerkit.schemas import BUDGETS, require_columns
from ledgerkit.settings import (
    DEFAULT_ROLES,
    DEFAULT_TEMPLATE,
    AccountRoles,
    SheetTemplate,
)
from ledgerkit.sinks.files import files_folder, require_file_access, write_files
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.workbooks import decode, read_written_workbooks


def export_ledger(
    ledger: DataFrame,
    budgets: DataFrame,
    out: Output,
    template: SheetTemplate = DEFAULT_TEMPLATE,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write `workbooks/files/<entity>.xlsx` for every company, and return the file manifest.

    Each file contains all rows for its company. Files that exceed spreadsheet application limits get a `warning`.
    """
    require_columns(budgets, BUDGETS.names, "budgets")
    require_file_access(out)
    workbook_rows = build_workbook_rows(
        postings(ledger), budgets, template, roles
    ).select("*", file_name("xlsx"))
    order_by = [F.col("sheet") == template.budget_sheet, "row_idx"]
    return write_files(
        out,
        "workbooks",
        workbook_rows,
        order_by,
        ["sheet", "row_idx", "xml"],
        pack_workbook,
    )


def read_exported_cells(
    out: Output, template: SheetTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Read the cells of the exported P&L sheets, starting at the header row.

    Text values are returned in `label` and numeric values in `amount`. A corrupt file raises an error.
    """
    rows = decode(
        read_written_workbooks(out.spark, files_folder(out, "workbooks")),
        [template.pnl_sheet],
    )
    is_readable = F.assert_true(
        F.col("damage").isNull(), F.concat_ws(": ", "file_path", "damage")
    ).isNull()
    is_text = F.col("cell_type") == "text"
    text = F.col("cell_text")
    return (
        rows.where(F.when(is_readable, F.col("row_idx")) >= template.pnl_heading_row)
        .select("entity", "row_idx", F.inline("cells"))
        .withColumns(
            {
                "label": F.when(is_text, text),
                "amount": F.when(~is_text, text.cast("double")),
            }
        )
        .drop("cell_type", "cell_text")
    )
