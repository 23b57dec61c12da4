"""Render positioned boxes, lines and labels to an A4 PDF (ISO 32000). The layout is computed in Spark.

No fonts are embedded. Text uses Helvetica, which every viewer provides, and must only contain `SUPPORTED_CHARACTERS`.
"""

import functools
import itertools
import zlib
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

PAGE_WIDTH, PAGE_HEIGHT = 595, 842
_ENCODING = "cp1252"
SUPPORTED_CHARACTERS = "".join(
    filter(str.isprintable, bytes(range(256)).decode(_ENCODING, "ignore"))
)
# Unsupported characters are escaped as code points.
ESCAPE_FORMAT = "<U+%04X>"

# Helvetica glyph widths (1/1000 em) for characters in formatted numbers that differ from the digit width.
_WIDTHS = {
    " ": 278,
    ",": 278,
    ".": 278,
    "/": 278,
    "-": 333,
    "k": 500,
    "+": 584,
    "%": 889,
}
_DIGIT_WIDTH = 556
_ANCHOR_SHIFT = {"start": 0, "middle": 0.5, "end": 1}
_FONTS = (
    "<< /Plain << /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
    " /Bold << /Type /Font /Subtype /Type1 /BaseFont /Helvetica-Bold /Encoding /WinAnsiEncoding >> >>"
)


class PageElement(NamedTuple):
    """A `box`, `line` or `label`, with coordinates in points from the top-left corner of the page."""

    page: int
    kind: str
    x: float
    y: float
    x2: float
    y2: float
    colour: str
    size: float
    text: str
    anchor: str
    bold: bool


def pack_document(marks: Iterable[tuple], stream: BinaryIO) -> str | None:
    """Write a PDF page by page from tuples of `PageElement` fields, which must be in drawing order."""
    offsets: dict[int, int] = {}

    def write_object(object_id: int, body: bytes) -> None:
        offsets[object_id] = stream.tell()
        stream.write(b"%d 0 obj\n%b\nendobj\n" % (object_id, body))

    stream.write(b"%PDF-1.5\n%\xe2\xe3\xcf\xd3\n")
    write_object(1, b"<< /Type /Catalog /Pages 2 0 R >>")
    page_refs, has_escapes = [], False
    for _, page_group in itertools.groupby(
        map(PageElement._make, marks), key=lambda element: element.page
    ):
        elements, object_id = list(page_group), 3 + 2 * len(page_refs)
        has_escapes = has_escapes or any(
            ESCAPE_FORMAT.partition("%")[0] in element.text for element in elements
        )
        content = zlib.compress("\n".join(map(_render_operators, elements)).encode())
        write_object(
            object_id,
            b"<< /Length %d /Filter /FlateDecode >>\nstream\n%b\nendstream"
            % (len(content), content),
        )
        write_object(
            object_id + 1,
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % object_id,
        )
        page_refs.append(f"{object_id + 1} 0 R")
    inherited_attrs = (
        f"/MediaBox [0 0 {PAGE_WIDTH} {PAGE_HEIGHT}] /Resources << /Font {_FONTS} >>"
    )
    write_object(
        2,
        f"<< /Type /Pages /Kids [{' '.join(page_refs)}] /Count {len(page_refs)} {inherited_attrs} >>".encode(),
    )

    xref_size = len(offsets) + 1
    xref_offset = stream.tell()
    stream.write(b"xref\n0 %d\n0000000000 65535 f \n" % xref_size)
    stream.write(
        b"".join(
            b"%010d 00000 n \n" % offsets[object_id]
            for object_id in range(1, xref_size)
        )
    )
    stream.write(
        b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
        % (xref_size, xref_offset)
    )
    return (
        "some characters are shown as code points; the HTML page shows them as they are"
        if has_escapes
        else None
    )


@functools.lru_cache
def _format_rgb(colour: str) -> str:
    return " ".join(f"{channel / 255:.3f}" for channel in bytes.fromhex(colour[1:]))


# Cached because titles, grid lines and axis labels repeat across documents.
@functools.lru_cache(maxsize=2**13)
def _render_operators(mark: PageElement) -> str:
    colour = _format_rgb(mark.colour)
    y = PAGE_HEIGHT - mark.y
    y2 = PAGE_HEIGHT - mark.y2
    if mark.kind == "box":
        return f"{colour} rg {mark.x:.1f} {y2:.1f} {mark.x2 - mark.x:.1f} {y - y2:.1f} re f"
    if mark.kind == "line":
        return f"{colour} RG {mark.size:.1f} w 1 J {mark.x:.1f} {y:.1f} m {mark.x2:.1f} {y2:.1f} l S"
    width = (
        sum(_WIDTHS.get(character, _DIGIT_WIDTH) for character in mark.text)
        * mark.size
        / 1000
    )
    start_x = mark.x - width * _ANCHOR_SHIFT[mark.anchor]
    font = "Bold" if mark.bold else "Plain"
    hex_text = mark.text.encode(_ENCODING).hex()
    return f"BT {colour} rg {start_x:.1f} {y:.1f} Td /{font} {mark.size:.1f} Tf <{hex_text}> Tj ET"
