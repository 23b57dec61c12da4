"""Write serialized `<row>` elements to an XLSX file (ECMA-376). The row XML is built in Spark."""

import io
import itertools
import zipfile
from collections.abc import Iterable
from typing import BinaryIO
from xml.sax.saxutils import quoteattr

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Maximum number of rows that spreadsheet applications can display.
MAX_SHEET_ROWS = 1_048_576
# Parts are buffered up to this size. Larger parts are streamed as ZIP64, since they may exceed the ZIP size limit.
_MAX_BUFFER_BYTES = 32 * 2**20


def pack_workbook(rows: Iterable[tuple[str, int, str]], stream: BinaryIO) -> str | None:
    """Write a workbook from `(sheet name, row number, row XML)` tuples, already grouped by sheet and in row order."""
    last_row_by_sheet: dict[str, int] = {}

    def iter_worksheet_xml(sheet_rows: Iterable[tuple[str, int, str]]) -> Iterable[str]:
        yield f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'
        for name, row_idx, xml in sheet_rows:
            last_row_by_sheet[name] = row_idx
            yield xml
        yield "</sheetData></worksheet>"

    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
        for number, (_, sheet_rows) in enumerate(
            itertools.groupby(rows, key=lambda row: row[0]), 1
        ):
            _write_part(
                archive,
                f"xl/worksheets/sheet{number}.xml",
                iter_worksheet_xml(sheet_rows),
            )
        for part, xml in _build_metadata_parts(list(last_row_by_sheet)).items():
            _write_part(archive, part, [xml])
    oversized_sheets = [
        name
        for name, last_row in last_row_by_sheet.items()
        if last_row > MAX_SHEET_ROWS
    ]
    return (
        f"longer than spreadsheet programs open: {', '.join(oversized_sheets)}"
        if oversized_sheets
        else None
    )


def _write_part(archive: zipfile.ZipFile, part: str, chunks: Iterable[str]) -> None:
    encoded_chunks = map(str.encode, chunks)
    buffer = bytearray(_XML_DECLARATION.encode())
    for chunk in encoded_chunks:
        buffer += chunk
        if len(buffer) > _MAX_BUFFER_BYTES:
            break
    with io.BufferedWriter(
        archive.open(part, "w", force_zip64=len(buffer) > _MAX_BUFFER_BYTES)
    ) as stream:
        stream.writelines(itertools.chain([buffer], encoded_chunks))


def _build_relationships_xml(relationship_type: str, targets: list[str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{relationship_type}" Target="{target}"/>'
        for number, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _build_metadata_parts(sheet_names: list[str]) -> dict[str, str]:
    """Build the content type, relationship and workbook parts used to locate the sheets."""
    targets = [
        f"worksheets/sheet{number}.xml" for number in range(1, len(sheet_names) + 1)
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, name in enumerate(sheet_names, 1)
    )
    content_type_overrides = "".join(
        f'<Override PartName="/xl/{target}" ContentType="{_MEDIA_TYPE}.worksheet+xml"/>'
        for target in targets
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
            f"{content_type_overrides}</Types>"
        ),
        "_rels/.rels": _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml("worksheet", targets),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
    }
