"""Tests for the raw sheet preview, using a synthetic workbook."""

import pytest

from ledgerkit.sources.deliveries import get_latest_valid_workbooks
from tests.support.comparing import assert_same_rows
from tests.support.tables import workbook_row, table
from tests.support.xlsx import ERROR, template_sheets, xlsx


@pytest.mark.usefixtures("as_on_a_cluster")
def test_preview_joins_headers_before_exploding_rows_into_cells(spark, capsys):
    sheets = template_sheets(
        ["Jan/24", "Feb/24"], [["Retail", "Revenue", ERROR, 2], [None, "COGS", "n/a"]]
    )
    preview = get_latest_valid_workbooks(
        table(spark, "workbooks", [workbook_row(1, xlsx(sheets))])
    ).preview()
    preview.explain()
    assert "Generate" not in capsys.readouterr().out.partition("Exchange")[2]
    expected_cells = [
        (5, 1, "Business Unit", "business_unit", "Retail"),
        (5, 2, "Account", "account", "Revenue"),
        (5, 4, "Feb/24", "Feb/24", "2"),
        (6, 2, "Account", "account", "COGS"),
        (6, 3, "Jan/24", "Jan/24", "n/a"),
    ]
    assert_same_rows(preview, [("acme", 1, "P&L", *cell) for cell in expected_cells])
