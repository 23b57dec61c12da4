"""Tests for parsing the various XLSX cell encodings. The corrupt files are synthetic."""

import random

import pyarrow as pa
import pytest

from ledgerkit.formats import tasks
from ledgerkit.formats.xlsx_reader import Workbook
from ledgerkit.jobs.loading import scan_files
from ledgerkit.plans.workbooks import validate_workbooks
from tests.support.comparing import assert_same_rows
from tests.support.tables import workbook_row, table
from tests.support.xlsx import ERROR, MAIN_NAMESPACE, RawCell, revenue_workbook, xlsx


def read_cell(value, **options):
    rows = list(Workbook(xlsx({"Sheet": [[value]]}, **options)).rows("Sheet"))
    return rows[0][1][0][1:] if rows else None


def decode(content):
    batch = pa.record_batch({"workbook_id": [1], "content": [content]})
    return pa.Table.from_batches(tasks.decode_workbooks([batch], None)).to_pylist()


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (" padded ", ("text", " padded ")),
        (RawCell("", "<v>1.10E+3</v>"), ("number", "1.10E+3")),
        (RawCell("", "<f>1+1</f><v>2</v>"), ("number", "2")),
        (RawCell('t="str"', "<f>A2</f><v>a &amp; b</v>"), ("text", "a & b")),
        (RawCell('t="d"', "<v>2024-01-31T00:00:00</v>"), ("date", "2024-01-31")),
        (True, ("bool", "TRUE")),
        (False, ("bool", "FALSE")),
        (ERROR, ("error", "#DIV/0!")),
        ("a_x000D_b_x005F_x0041_", ("text", "a\rb_x0041_")),
        ("_xD83C__xDF31_ _xD83C_", ("text", "🌱 \ufffd")),
        ("", None),
        (RawCell('s="1"', ""), None),
        (RawCell("", "<f>1+1</f>"), None),
    ],
)
def test_parses_cell_types(value, expected):
    assert read_cell(value) == expected


def test_strips_formatting_and_phonetic_hints_from_shared_strings():
    shared = [
        "<t/>",
        '<r><rPr><b/></rPr><t>東</t></r><r><t>部</t></r><rPh sb="0" eb="2"><t>トウブ</t></rPh>',
    ]
    assert read_cell(RawCell('t="s"', "<v>1</v>"), shared=shared) == ("text", "東部")
    assert read_cell(RawCell('t="s"', "<v>0</v>"), shared=shared) is None


@pytest.mark.parametrize(
    ("code", "is_date"),
    [
        (r"mmm\/yy", True),
        ("[$-409]MMMM;@", True),
        ("yyyy-mm-dd hh:mm", True),
        (r'#,##0" tsd";[Red]\-#,##0', False),
        (r"0.0\m", False),
        ("h:mm", False),
        ("[m]", False),
        ("General", False),
    ],
)
def test_detects_custom_date_formats(code, is_date):
    expected = ("date", "2024-01-31") if is_date else ("number", "45322.75")
    assert read_cell(RawCell('s="2"', "<v>45322.75</v>"), formats=[code]) == expected


@pytest.mark.parametrize(
    ("serial", "from_1904", "expected"),
    [
        ("1", False, ("date", "1900-01-01")),
        ("61", False, ("date", "1900-03-01")),
        ("0", True, ("date", "1904-01-01")),
        ("43860", True, ("date", "2024-01-31")),
        ("1E+30", False, ("number", "1E+30")),
        ("-1", False, ("number", "-1")),
    ],
)
def test_supports_1900_and_1904_date_systems(serial, from_1904, expected):
    assert (
        read_cell(RawCell('s="1"', f"<v>{serial}</v>"), from_1904=from_1904) == expected
    )


def test_infers_missing_cell_references():
    rows_xml = (
        "<x:row><x:c/><x:c><x:v>1</x:v></x:c></x:row>"
        '<x:row><x:c r="AA7"><x:v>2</x:v></x:c><x:c><x:v>3</x:v></x:c></x:row>'
    )
    sheet_xml = f'<x:worksheet xmlns:x="{MAIN_NAMESPACE}"><x:sheetData>{rows_xml}</x:sheetData></x:worksheet>'
    expected = [
        (1, [(2, "number", "1")]),
        (7, [(27, "number", "2"), (28, "number", "3")]),
    ]
    assert list(Workbook(xlsx({"Sheet": sheet_xml})).rows("Sheet")) == expected


def test_reads_all_cells_from_large_file_with_cdata_and_tag_whitespace(spark, out):
    rng = random.Random(0)
    texts = [f"{rng.randbytes(100).hex()}</row>" for _ in range(12_000)]
    rows_xml = "".join(
        f'<row r="{row_idx}"><c t="inlineStr"><is><t><![CDATA[{text}]]></t></is></c></row{" " * (row_idx % 2)}>'
        for row_idx, text in enumerate(texts, 1)
    )
    content = xlsx(
        {
            "Long": f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        }
    )
    assert len(content) > 2**20
    cells_df = scan_files(table(spark, "workbooks", [workbook_row(1, content)]), out)
    assert_same_rows(cells_df.select("row_idx", "cell_text"), enumerate(texts, 1))


def test_validates_every_workbook_in_directory(spark, tmp_path):
    valid = revenue_workbook({"Jan/24": 1})
    for name, content in {
        "empty.xlsx": b"",
        "_acme.xlsx": valid,
        ".old/a+b 100%.XLSX": valid,
        "a.txt": b"",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    validation_df = validate_workbooks(spark, str(tmp_path)).select("entity", "verdict")
    assert_same_rows(
        validation_df, [("empty", "unreadable"), ("_acme", "ok"), ("a+b 100%", "ok")]
    )


def test_large_files_are_never_partially_loaded(spark, out):
    rows = [[number] for number in range(1, 9001)]
    workbook_rows = [
        workbook_row(1, xlsx({"Long": rows})),
        workbook_row(2, xlsx({"Long": rows, "Cut off": "<worksheet>"})),
        workbook_row(3, xlsx({"Long": [*rows, [RawCell('t="s"', "<v>7</v>")], *rows]})),
    ]
    cells_df = scan_files(table(spark, "workbooks", workbook_rows), out).select(
        "workbook_id", "row_idx", "cell_text"
    )
    assert_same_rows(cells_df, [(1, number, str(number)) for (number,) in rows])
    assert_same_rows(
        spark.read.parquet(out.path("unreadable")).select("workbook_id"), [(2,), (3,)]
    )


def test_random_corruption_does_not_raise():
    rng = random.Random(11)
    valid_content = xlsx({"Sheet": [["a", 1, True], [2.5, ERROR]]})
    for _ in range(2000):
        content = bytearray(valid_content)
        for _ in range(rng.randint(1, 3)):
            content[rng.randrange(len(content))] = rng.randrange(256)
        records = decode(bytes(content))
        assert records == decode(valid_content) or records[-1]["damage"]


def test_scan_detects_corruption_in_unselected_sheets(spark, out):
    sheets = {"Wanted": [[1]], "Other": [[2]]}
    workbook_rows = [
        workbook_row(1, xlsx(sheets)),
        workbook_row(2, xlsx(sheets | {"Other": "<worksheet"})),
        workbook_row(3, None),
    ]
    cells_df = scan_files(table(spark, "workbooks", workbook_rows), out, ["Wanted"])
    assert_same_rows(cells_df, [(1, "acme", "Wanted", 1, 1, "number", "1")])
    assert_same_rows(
        spark.read.parquet(out.path("unreadable")).select("workbook_id"), [(2,), (3,)]
    )


@pytest.mark.parametrize(
    "ending", ["", "<c><is><t><![CDATA[<c><v>8</v></c><c><v>9</v></c>]]></t></is></c>"]
)
def test_infers_columns_for_consecutive_numeric_cells_without_attributes(ending):
    row_xml = '<c t="s"><v>0</v></c><c><v>1</v></c><c><v>-2.5</v></c><c><v></v></c><c><v>3</v></c>'
    row_xml += f'<c r="H1"><v>4</v></c><c><v>5</v></c><c><v>6</v></c>{ending}'
    sheet_xml = f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData><row r="1">{row_xml}</row></sheetData></worksheet>'
    numbers_by_column = {2: "1", 3: "-2.5", 5: "3", 8: "4", 9: "5", 10: "6"}
    expected = [
        (1, "text", "Retail"),
        *((column, "number", text) for column, text in numbers_by_column.items()),
    ]
    expected += [(11, "text", "<c><v>8</v></c><c><v>9</v></c>")] if ending else []
    assert list(
        Workbook(xlsx({"Sheet": sheet_xml}, shared=["<t>Retail</t>"])).rows("Sheet")
    ) == [(1, expected)]
