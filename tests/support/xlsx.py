"""Builds XLSX files for tests, without using the library's own writer."""

import datetime as dt
import io
import zipfile
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
BUDGET_HEADINGS = ("Business Unit", "Account", "Full-Year Budget")


class RawCell(NamedTuple):
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


ERROR = RawCell('t="e"', "<f>1/0</f><v>#DIV/0!</v>")


def _cell(address: str, value: object) -> str:
    if isinstance(value, str):
        value = RawCell(
            't="inlineStr"', f'<is><t xml:space="preserve">{escape(value)}</t></is>'
        )
    elif isinstance(value, bool):
        value = RawCell('t="b"', f"<v>{value:d}</v>")
    elif isinstance(value, dt.date):
        value = RawCell('s="1"', f"<v>{(value - dt.date(1899, 12, 30)).days}</v>")
    elif not isinstance(value, RawCell):
        value = RawCell("", f"<v>{value}</v>")
    return f'<c r="{address}" {value.attributes}>{value.content}</c>'


def _sheet(grid: Sequence[Sequence[object]] | str) -> str:
    if isinstance(grid, str):
        return grid
    rows = []
    for row_idx, row in enumerate(grid, 1):
        cells = [
            _cell(f"{chr(65 + index)}{row_idx}", value)
            for index, value in enumerate(row)
            if value is not None
        ]
        rows.append(f'<row r="{row_idx}">{"".join(cells)}</row>')
    return f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{"".join(rows)}</sheetData></worksheet>'


def _relationships(targets: Mapping[str, str]) -> str:
    elements = [
        f'<Relationship Id="{path}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{path}"/>'
        for path, rel_type in targets.items()
    ]
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'


def xlsx(
    sheets: Mapping[str, Sequence[Sequence[object]] | str],
    shared: Sequence[str] = (),
    formats: Sequence[str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX file from value grids or raw sheet XML. Style 1 is a date; styles 2 and up use `formats`."""
    paths = {name: f"worksheets/tab{index}.xml" for index, name in enumerate(sheets)}
    sheet_tags = "".join(
        f'<sheet name={quoteattr(name)} sheetId="1" r:id="{path}"/>'
        for name, path in paths.items()
    )
    codes = dict(enumerate(formats, 164))
    num_fmts = "".join(
        f'<numFmt numFmtId="{fmt_id}" formatCode={quoteattr(code)}/>'
        for fmt_id, code in codes.items()
    )
    styles = "".join(f'<xf numFmtId="{fmt_id}"/>' for fmt_id in (0, 14, *codes))
    parts = {
        "_rels/.rels": _relationships({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _relationships(
            dict.fromkeys(paths.values(), "worksheet")
            | {"/xl/styles.xml": "styles", "sharedStrings.xml": "sharedStrings"}
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">'
            f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheet_tags}</sheets></workbook>'
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{MAIN_NAMESPACE}"><numFmts>{num_fmts}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NAMESPACE}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
        **{f"xl/{paths[name]}": _sheet(grid) for name, grid in sheets.items()},
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def template_sheets(
    months: Sequence[object],
    rows: Sequence[Sequence[object]],
    budget: Sequence[Sequence[object]] = (),
    labels: Sequence[object] = ("Business Unit", "Account"),
    budget_headings: Sequence[object] = BUDGET_HEADINGS,
) -> dict[str, list]:
    """Build the P&L and budget sheets of the controllers' template, including the title rows."""
    return {
        "P&L": [
            ["A MADE-UP COMPANY"],
            ["Monthly results"],
            [],
            [*labels, *months],
            *rows,
        ],
        "Budget FY": [["Budget"], [], budget_headings, *budget],
    }


def revenue_workbook(revenue: Mapping[str, int], unit: str = "Retail") -> bytes:
    """Build a valid workbook with a single revenue row from amounts keyed by month label."""
    return xlsx(template_sheets(list(revenue), [[unit, "Revenue", *revenue.values()]]))
