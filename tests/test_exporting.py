"""Test that exported workbooks pass template validation and round-trip to their source facts."""

import io
import zipfile
from pathlib import Path

import pytest

from ledgerkit.formats.tasks import FILE_NAME_TOO_LONG_WARNING
from ledgerkit.formats.xlsx_reader import Workbook
from ledgerkit.formats.xlsx_writer import MAX_SHEET_ROWS, pack_workbook
from ledgerkit.jobs.exporting import export_ledger, read_exported_cells
from ledgerkit.operators import ordering, skew
from ledgerkit.plans.workbooks import report_bundle
from ledgerkit.rendering.spreadsheet import build_workbook_rows
from ledgerkit.sinks.files import files_folder
from ledgerkit.sources.deliveries import all_versions
from ledgerkit.sources.workbooks import read_workbook_folder
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import day, fact, line, money, table

UNITS = [
    " padded ",
    "<b>&amp;",
    "a\r\nb",
    "bell\x07",
    "_x0041_",
    "_x0041\x01",
    "🌱",
    "0420",
]


def load_exported_workbooks(out):
    delivery = all_versions(
        read_workbook_folder(out.spark, files_folder(out, "workbooks"))
    )
    assert delivery.rejected.isEmpty()
    return delivery


def test_round_trip_preserves_names_amounts_and_budgets(spark, out):
    amount = "9007199254740993.0001"
    budgets = [
        ("acme", None, "Revenue", money("0.0001")),
        *[("acme", "A & B", None, None)] * 2,
    ]
    ledger = table(
        spark, "ledger", [line("1999-12-31", amount, unit=unit) for unit in UNITS]
    )
    export_ledger(
        ledger,
        table(spark, "budgets", [*budgets, ("unposted", "A", "Revenue", money(1))]),
        out,
    )

    delivery = load_exported_workbooks(out)
    expected = [
        ("acme", day("1999-12"), unit, "Revenue", money(amount)) for unit in UNITS
    ]
    assert_same_rows(delivery.facts().drop("workbook_id", "row_idx"), expected)
    assert_same_rows(delivery.budget().drop("workbook_id", "row_idx"), budgets)


@pytest.mark.parametrize(
    ("last", "warning"),
    [
        (MAX_SHEET_ROWS, None),
        (MAX_SHEET_ROWS + 1, "longer than spreadsheet programs open: P&L"),
    ],
)
def test_large_sheet_is_written_to_one_file_and_warns_above_row_limit(last, warning):
    row_numbers = range(last - 60_000, last + 1)
    stream = io.BytesIO()
    assert (
        pack_workbook(
            (("P&L", n, f'<row r="{n}"><c><v>1</v></c></row>') for n in row_numbers),
            stream,
        )
        == warning
    )
    assert [row_idx for row_idx, _ in Workbook(stream.getvalue()).rows("P&L")] == list(
        row_numbers
    )


def test_report_on_export_matches_source_companies_and_revenue(spark, out):
    revenue = {"Müller AG": 10, "acme": 20, "acme+1": 30, "100%20": 40, "a.b*": 50}
    ledger = table(
        spark,
        "ledger",
        [line("2024-01-01", amount, entity=code) for code, amount in revenue.items()],
    )
    export_ledger(ledger, table(spark, "budgets", []), out)
    assert_same_rows(
        report_bundle(spark, files_folder(out, "workbooks")).select(
            "entity", "revenue"
        ),
        revenue.items(),
    )


@pytest.mark.parametrize(
    ("rows", "letters", "is_zip64"), [(60_000, 1, False), (3, 12 * 2**20, True)]
)
def test_zip64_depends_on_sheet_byte_size_not_row_count(rows, letters, is_zip64):
    stream = io.BytesIO()
    xml = f"<row><c><v>{'1' * letters}</v></c></row>"
    pack_workbook((("P&L", row_idx, xml) for row_idx in range(1, rows + 1)), stream)
    version_needed = stream.getvalue()[4]
    assert (version_needed == zipfile.ZIP64_VERSION) == is_zip64
    assert sum(1 for _ in Workbook(stream.getvalue()).rows("P&L")) == rows


def test_overlong_file_names_are_skipped_with_warning(spark, out):
    ledger = table(
        spark,
        "ledger",
        [line("2024-01-01", 1, entity=code) for code in ("x" * 300, "y" * 300, "acme")],
    )
    files = export_ledger(ledger, table(spark, "budgets", []), out).select(
        "entity", "file_name", "warning"
    )
    skipped = [(letter * 300, None, FILE_NAME_TOO_LONG_WARNING) for letter in "xy"]
    assert_same_rows(files, [("acme", "acme.xlsx", None), *skipped])


def test_rerun_overwrites_export_and_prevents_path_traversal(spark, out):
    budgets, codes = table(spark, "budgets", []), [
        "../up",
        "a/b",
        "a b",
        "_hidden",
        "",
        "東部",
        "x" * 250,
    ]
    codes += [
        "東" * 80,
        "a:b\\c\n\x00",
        "50%+\N{REPLACEMENT CHARACTER}",
        "🌱?",
        "e\u0301",
        "[a]{b}#c=d",
    ]
    export_ledger(
        table(spark, "ledger", [line("2024-01-01", 1, entity="gone")]), budgets, out
    )
    files = export_ledger(
        table(spark, "ledger", [line("2024-01-01", 1, entity=code) for code in codes]),
        budgets,
        out,
    )

    export_dir = Path(files_folder(out, "workbooks"))
    assert set(Path(out.folder).parent.rglob("*.xlsx")) == {
        export_dir / row.file_name for row in files.collect()
    }
    assert_same_rows(
        read_exported_cells(out).select("entity").distinct(),
        [(code,) for code in codes],
    )


def test_reading_corrupt_export_raises(spark, out):
    export_ledger(
        table(spark, "ledger", [line("2024-01-01", 1)]),
        table(spark, "budgets", []),
        out,
    )
    Path(files_folder(out, "workbooks"), "acme.xlsx").write_text(
        "made up for the test: not a workbook"
    )
    with pytest.raises(Exception, match="acme.xlsx: BadZipFile"):
        read_exported_cells(out).collect()


def test_layout_is_identical_with_and_without_skew_handling(spark, monkeypatch):
    facts = [
        fact("2024-03", 1),
        fact("2024-03", 2),
        fact("2023-12", None, "Other"),
        fact("2024-01", -4, "COGS"),
    ]
    facts += [fact("2024-01", 5, unit="Web"), fact("2024-02", 6, entity="beta")]
    inputs = table(spark, "facts", facts), table(spark, "budgets", [])
    baseline_rows = collect_rows(build_workbook_rows(*inputs))
    (revenue_xml,) = [
        xml for *row_key, xml in baseline_rows if row_key == ["acme", "P&L", 5]
    ]
    assert revenue_xml.endswith(
        "</is></c><c><v>0.0000</v></c><c><v>0.0000</v></c><c><v>3.0000</v></c></row>"
    )
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 0)
    monkeypatch.setattr(skew, "HEAVY_ROWS", 0)
    assert_same_rows(build_workbook_rows(*inputs), baseline_rows)
