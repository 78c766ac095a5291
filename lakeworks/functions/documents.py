"""Attachment text extractors that need only the standard library.

Each takes the attachment's bytes and returns text, or raises when the bytes
are not a readable document of that type. PDF files need a PDF library and images
an OCR engine, which the caller supplies; without them there is no text.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"

DOCX = "application/vnd.openxmlformats-officedocument.wordprocessingml.document"
XLSX = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
XLS = "application/vnd.ms-excel"


def docx_text(data: bytes) -> str:
    """One line per paragraph of a DOCX document."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        root = ElementTree.fromstring(zf.read("word/document.xml"))
    lines = []
    for para in root.iter(f"{WORD_NS}p"):
        lines.append("".join(t.text or "" for t in para.iter(f"{WORD_NS}t")))
    return "".join(line + "\n" for line in lines)


def xlsx_text(data: bytes) -> str:
    """Cell values of every sheet, a space after each cell and a newline after each row."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ElementTree.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{SHEET_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{SHEET_NS}t")))
        sheets = sorted(n for n in zf.namelist() if re.match(r"xl/worksheets/sheet\d+\.xml$", n))
        out = []
        for name in sheets:
            for row in ElementTree.fromstring(zf.read(name)).iter(f"{SHEET_NS}row"):
                cells = []
                for c in row.iter(f"{SHEET_NS}c"):
                    v = c.find(f"{SHEET_NS}v")
                    value = v.text if v is not None else None
                    if c.get("t") == "inlineStr":
                        value = "".join(t.text or "" for t in c.iter(f"{SHEET_NS}t"))
                    if value is not None and c.get("t") == "s":
                        value = shared[int(value)]
                    cells.append(f"{value or ''} ")
                out.append("".join(cells) + "\n")
    return "".join(out)


def no_ocr(data: bytes) -> str:
    raise RuntimeError("no OCR engine configured for images")


# Default extractors by MIME type; 'image/' covers every image type.
DEFAULT_EXTRACTORS = {DOCX: docx_text, XLSX: xlsx_text, XLS: xlsx_text, "image/": no_ocr}
