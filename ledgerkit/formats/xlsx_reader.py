"""Read raw cells from an XLSX file (ECMA-376). The values are interpreted in Spark."""

import datetime as dt
import functools
import io
import itertools
import math
import posixpath
import re
import secrets
import string
import struct
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

Cell = tuple[int, str, str]

# Errors raised by the ZIP, compression and XML layers, or by invalid references and numbers in a sheet.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    OverflowError,
    ValueError,
)

# Ids of the built-in date number formats.
_BUILT_IN_DATE_FORMATS = {
    14,
    15,
    16,
    17,
    22,
    *range(27, 32),
    *range(34, 37),
    *range(50, 59),
}
# Matches quoted text, escaped or padding characters, and bracketed colours, conditions and locales.
_FORMAT_DECORATION = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 2**17
# Matches consecutive numeric cells with no address, type, style or formula.
_NUMERIC_CELL_RUN = re.compile(rb"<c><v>[-0-9.]++(?:</v></c><c><v>[-0-9.]++)+</v></c>")
_RUN_DELIMITER = f"|{secrets.token_hex(6)}"


class Workbook:
    """An open XLSX workbook. Any method may raise one of `CORRUPT_FILE_ERRORS`."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        if {part.compress_type for part in self._archive.infolist()} - {
            zipfile.ZIP_STORED,
            zipfile.ZIP_DEFLATED,
        }:
            raise ValueError(
                "a part is compressed in a way that the format does not allow"
            )
        self._column_number = functools.cache(_column_number)
        workbook_path = dict(self._related("").values())["officeDocument"]
        relationships = self._related(workbook_path)
        parts = dict(relationships.values())
        root = self._parse(workbook_path)
        if not root.tag.endswith("workbook"):
            raise ValueError("the document is not a workbook")
        self.sheets = {
            sheet.attrib["name"]: relationships[_local_attributes(sheet)["id"]][1]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        }
        self._from_1904 = any(
            node.get("date1904") in ("1", "true")
            for node in root.iterfind("{*}workbookPr")
        )
        shared_strings = (
            self._parse(parts["sharedStrings"]).iterfind("{*}si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [_parse_string_item(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else set()
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, list[Cell]]]:
        """Yield the row number and `(col_idx, cell_type, cell_text)` cells of each non-empty row."""
        row_idx = 0
        column_number = self._column_number
        date_styles = self._date_styles
        for row in self._row_elements(self.sheets[sheet]):
            namespace = row.tag.removesuffix("row")
            cells = []
            col_idx = 0
            row_number = row.get("r")
            value_tag = namespace + "v"
            for cell in row.findall(namespace + "c"):
                # Addresses are optional; a row or cell without one takes the next index.
                col_idx += 1
                if address := cell.get("r"):
                    letters = address.rstrip(string.digits)
                    col_idx = column_number(letters) if letters else col_idx
                    row_number = row_number or address.removeprefix(letters)
                type_code = cell.get("t", "n")
                raw_value = cell.findtext(value_tag)
                if raw_value and _RUN_DELIMITER in raw_value:
                    cells += zip(
                        itertools.count(col_idx),
                        itertools.repeat("number"),
                        raw_value.split(_RUN_DELIMITER),
                    )
                    col_idx = cells[-1][0]
                elif (
                    raw_value
                    and type_code == "n"
                    and not (date_styles and cell.get("s", "0") in date_styles)
                ):
                    cells.append((col_idx, "number", raw_value))
                else:
                    cell_type, text = self._value(cell, type_code, raw_value, namespace)
                    if text:
                        cells.append((col_idx, cell_type, text))
            row_idx = _parse_index(row_number or row_idx + 1)
            if cells:
                yield row_idx, cells

    def _row_elements(self, part: str) -> Iterator[ElementTree.Element]:
        """Parse a sheet incrementally, freeing completed rows after yielding them."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as stream:
            chunks = iter(functools.partial(stream.read, _CHUNK_BYTES), b"")
            for chunk in (
                chunks if "0" in self._date_styles else _merge_numeric_runs(chunks)
            ):
                parser.feed(chunk)
                for rows in document.findall("*/{*}sheetData"):
                    yield from rows[:-1]
                    del rows[:-1]
        parser.close()
        yield from document.findall("*/{*}sheetData/*")

    def _value(
        self,
        cell: ElementTree.Element,
        type_code: str,
        raw_value: str | None,
        namespace: str,
    ) -> tuple[str, str]:
        """Return the type and text of a cell that is not a plain number."""
        if not raw_value:
            return "text", "".join(
                map(_parse_string_item, cell.findall(namespace + "is"))
            )
        if type_code == "n":
            iso_date = self._day(raw_value)
            return ("date", iso_date) if iso_date else ("number", raw_value)
        if type_code == "s":
            return "text", self._strings[_parse_index(raw_value)]
        if type_code == "b":
            return "bool", "TRUE" if raw_value in ("1", "true") else "FALSE"
        if type_code == "d":
            return "date", raw_value.partition("T")[0]
        return ("error" if type_code == "e" else "text"), _unescape(raw_value)

    def _day(self, serial: str) -> str | None:
        """Convert an Excel serial date to ISO format, or return None if it is invalid or out of range."""
        try:
            days = math.floor(float(serial))
            # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
            epoch = (
                dt.date(1904, 1, 1)
                if self._from_1904
                else dt.date(1899, 12, 31 if days < 60 else 30)
            )
            return (epoch + dt.timedelta(days)).isoformat() if days >= 0 else None
        except (OverflowError, ValueError):
            return None

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship id of `part` to its type and target path in the archive."""
        directory, name = posixpath.split(part)
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in self._parse(
                posixpath.join(directory, "_rels", f"{name}.rels")
            )
        }


def _merge_numeric_runs(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Merge each `_NUMERIC_CELL_RUN` into one cell of `_RUN_DELIMITER`-separated values to speed up XML parsing.

    Merging stops at the first comment, CDATA section or DTD, since later matches could be text rather than cells.
    """
    delimiter = _RUN_DELIMITER.encode()
    last_byte = b""
    for chunk in chunks:
        if b"<!" in last_byte + chunk:
            yield from itertools.chain([chunk], chunks)
            return
        last_byte = chunk[-1:]
        yield _NUMERIC_CELL_RUN.sub(
            lambda match: match[0].replace(b"</v></c><c><v>", delimiter), chunk
        )


def _local_attributes(node: ElementTree.Element) -> dict[str, str]:
    return {name.rpartition("}")[2]: value for name, value in node.attrib.items()}


def _parse_index(value: str | int) -> int:
    index = int(value)
    if not 0 <= index < 2**31:
        raise ValueError(f"index {value} is out of range")
    return index


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return _parse_index(number)


def _parse_string_item(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return _unescape("".join(run.findtext(namespace + "t", "") for run in runs))


def _unescape(text: str) -> str:
    """Decode `_xHHHH_` escapes, which XLSX uses for UTF-16 code units that are invalid in XML."""
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of cell styles that use a date format."""
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_chars = set(
            _FORMAT_DECORATION.sub("", custom_format.attrib["formatCode"].lower())
        )
        # `m` means minutes when used with hours or seconds, or in brackets.
        has_month = "m" in format_chars and format_chars.isdisjoint("hs[")
        is_date[int(custom_format.attrib["numFmtId"])] = (
            has_month or not format_chars.isdisjoint("dy")
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }
