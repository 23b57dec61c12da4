"""Test that empty tables produce empty results and that a directory with no workbook source raises an error."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerkit.plans.catalog import named_queries
from ledgerkit.plans.workbooks import report_bundle


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.mark.parametrize("name", named_queries())
def test_empty_input_returns_empty_result_with_documented_schema(
    spark, empty_dir, name
):
    result_df = named_queries()[name](spark, empty_dir)
    docs = (Path(__file__).parents[1] / "docs" / "columns.md").read_text()
    assert (
        f"| `{name}` | {', '.join(f'{column} {dtype}' for column, dtype in result_df.dtypes)} |"
        in docs.splitlines()
    )
    assert result_df.collect() == []


def test_inbox_without_workbooks_raises_instead_of_publishing_empty_report(
    spark, tmp_path
):
    with pytest.raises(
        FileNotFoundError, match="neither a workbooks table nor XLSX files"
    ):
        report_bundle(spark, str(tmp_path))
