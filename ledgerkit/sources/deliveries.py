"""Load incoming spreadsheets from workbook files or cell exports and validate them against the template."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.headings import (
    OK,
    promote_header_of_rows,
    infer_workbook_layouts,
)
from ledgerkit.operators.ordering import row_block_id
from ledgerkit.operators.sheets import (
    budget_lines,
    group_cells_into_rows,
    typed_facts,
    with_parsed_amounts,
)
from ledgerkit.operators.skew import join_lookup
from ledgerkit.operators.versions import get_latest_files
from ledgerkit.schemas import SHEET_CELLS, conform_to_schema
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_TEMPLATE, SheetTemplate
from ledgerkit.sources.workbooks import decode, get_file_statuses

_LAYOUT_DETAILS = (
    "pnl_verdict",
    "pnl_columns",
    "budget_columns",
    "months",
    "has_accounts",
)


@dataclass(frozen=True)
class Delivery:
    """A batch of spreadsheets, each identified by the `key` column.

    `rows` holds the sheet rows of all spreadsheets, `accepted` holds the layouts of those to be read, and
    `rejected` lists the invalid ones with their validation status in `verdict`.
    """

    rows: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    key: str
    template: SheetTemplate

    def only(self, layouts: DataFrame) -> "Delivery":
        """Return a copy restricted to `layouts`, a subset of `accepted`."""
        return replace(self, accepted=materialize(layouts, "chosen-workbooks"))

    def where(self, condition: Column) -> "Delivery":
        """Return a copy filtered by `condition` on each file's company, path or save timestamp."""
        rows, accepted, rejected = (
            df.where(condition) for df in (self.rows, self.accepted, self.rejected)
        )
        return replace(self, rows=rows, accepted=accepted, rejected=rejected)

    def current(self) -> "Delivery":
        """Return a copy restricted to the latest valid file for each company."""
        return self.only(get_latest_files(self.accepted))

    def verdicts(self) -> DataFrame:
        """Return all accepted and rejected spreadsheets with their validation status in `verdict`."""
        return self.accepted.drop(*_LAYOUT_DETAILS).unionByName(self.rejected)

    def typed_facts(self) -> DataFrame:
        """Return facts from the accepted P&L sheets, with the raw, unparsed amounts in `typed`."""
        return typed_facts(self.rows, self.accepted, self.key, self.template)

    def facts(self) -> DataFrame:
        """Return long-format facts from the accepted P&L sheets, with parsed amounts."""
        return with_parsed_amounts(self.typed_facts())

    def budget(self) -> DataFrame:
        """Return the line items from the accepted budget sheets."""
        return budget_lines(self.rows, self.accepted, self.key, self.template)

    def preview(self) -> DataFrame:
        """Return the raw cells of the accepted P&L sheets with their column headers."""
        keys = sorted({self.key, "entity"})
        pnl_rows = self.rows.where(F.col("sheet") == self.template.pnl_sheet)
        accepted_rows = join_lookup(
            pnl_rows,
            self.accepted.select(self.key),
            [self.key],
            [row_block_id()],
            "left_semi",
        )
        return promote_header_of_rows(accepted_rows, keys, self.template)


def _split_by_validity(
    rows: DataFrame, layouts: DataFrame, key: str, template: SheetTemplate
) -> Delivery:
    layouts = materialize(layouts, "layouts")
    is_valid = F.col("verdict") == OK
    return Delivery(
        rows,
        layouts.where(is_valid),
        layouts.where(~is_valid).drop(*_LAYOUT_DETAILS),
        key,
        template,
    )


def all_versions(
    workbooks: DataFrame, template: SheetTemplate = DEFAULT_TEMPLATE
) -> Delivery:
    """Load every valid file in `workbooks`. Corrupt files are rejected as `unreadable`.

    Each file is decoded only once, regardless of how often the delivery is read.
    """
    rows = materialize(decode(workbooks, template.sheets), "sheet-rows")
    cells = rows.select("workbook_id", "sheet", "row_idx", F.inline_outer("cells"))
    validation_status = F.when(F.col("damage").isNull(), F.col("verdict")).otherwise(
        "unreadable"
    )
    layouts = get_file_statuses(rows).join(
        infer_workbook_layouts(cells, ["workbook_id"], template), "workbook_id"
    )
    return _split_by_validity(
        rows, layouts.withColumn("verdict", validation_status), "workbook_id", template
    )


def get_latest_valid_workbooks(
    workbooks: DataFrame, template: SheetTemplate = DEFAULT_TEMPLATE
) -> Delivery:
    """Load the latest valid workbook for each company."""
    return all_versions(workbooks, template).current()


def load_cell_exports(
    cells: DataFrame, template: SheetTemplate = DEFAULT_TEMPLATE, pnl_only: bool = False
) -> Delivery:
    """Load one spreadsheet per company from a table of cells. If `pnl_only` is set, validate only the P&L sheet."""
    cells = conform_to_schema(cells, SHEET_CELLS, "sheet_cells")
    layouts = infer_workbook_layouts(cells, ["entity"], template)
    if pnl_only:
        layouts = layouts.withColumn("verdict", F.col("pnl_verdict"))
    return _split_by_validity(
        group_cells_into_rows(cells, "entity"), layouts, "entity", template
    )
