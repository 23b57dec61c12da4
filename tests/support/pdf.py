"""Extract text from PDF files."""

import re
import zlib


def parse_pdf_pages(content):
    """Return each page's text as `(x, y, text)` tuples, locating objects through the cross-reference (xref) table."""
    xref_offset = int(
        re.fullmatch(rb"%PDF-.*startxref\n(\d+)\n%%EOF\n", content, re.S)[1]
    )
    offsets = [
        int(offset)
        for offset in re.findall(rb"(\d{10}) 00000 n \n", content[xref_offset:])
    ]
    objects = {
        object_id: content[offset:].removeprefix(b"%d 0 obj\n" % object_id)
        for object_id, offset in enumerate(offsets, 1)
    }
    assert content[xref_offset:].startswith(b"xref") and all(
        body.startswith(b"<<") for body in objects.values()
    )
    pages = []
    for page_ref in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", objects[2])[1]
    ):
        stream = objects[int(re.search(rb"/Contents (\d+)", objects[int(page_ref)])[1])]
        length = int(re.search(rb"/Length (\d+)", stream)[1])
        page_content = zlib.decompress(
            stream.partition(b"stream\n")[2][:length]
        ).decode()
        text_matches = re.findall(r"(\S+) (\S+) Td /\w+ \S+ Tf <(\w*)>", page_content)
        pages.append(
            [
                (float(x), float(y), bytes.fromhex(hex_text).decode("cp1252"))
                for x, y, hex_text in text_matches
            ]
        )
    return pages
