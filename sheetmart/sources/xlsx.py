"""Decode ``.xlsx`` files into stored cells, one Arrow batch per file, on executors.

A workbook is a zip of XML parts.  This module reads, for every sheet, each
stored cell as ``(sheet, position, kind, text, number format, formula)``: shared,
inline and rich-text strings are resolved, cached formula results are kept as
the cell text, and the number format comes from the cell's style.  Nothing is
interpreted here; :mod:`sheetmart.sources.workbook` turns these cells into
values with Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_TAG, C_TAG, V_TAG, F_TAG = f"{NS}row", f"{NS}c", f"{NS}v", f"{NS}f"

# Built-in number formats that the file format numbers instead of spelling out
# (ECMA-376 part 1, 18.8.30); the date and time ones matter for decoding.
BUILTIN_FORMATS = {
    0: "General",
    1: "0",
    2: "0.00",
    3: "#,##0",
    4: "#,##0.00",
    9: "0%",
    10: "0.00%",
    11: "0.00E+00",
    12: "# ?/?",
    13: "# ??/??",
    14: "mm-dd-yy",
    15: "d-mmm-yy",
    16: "d-mmm",
    17: "mmm-yy",
    18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM",
    20: "h:mm",
    21: "h:mm:ss",
    22: "m/d/yy h:mm",
    37: "#,##0 ;(#,##0)",
    38: "#,##0 ;[Red](#,##0)",
    39: "#,##0.00;(#,##0.00)",
    40: "#,##0.00;[Red](#,##0.00)",
    45: "mm:ss",
    46: "[h]:mm:ss",
    47: "mmss.0",
    48: "##0.0E+0",
    49: "@",
}

CELL_FIELDS = [
    ("path", pa.string()),
    ("uses_1904_dates", pa.bool_()),
    ("sheet_name", pa.string()),
    ("sheet_index", pa.int32()),
    ("row_index", pa.int32()),
    ("column_index", pa.int32()),
    ("cell_kind", pa.string()),
    ("cell_text", pa.string()),
    ("number_format", pa.string()),
    ("formula", pa.string()),
]
CELL_ARROW_SCHEMA = pa.schema([*CELL_FIELDS, ("workbook_id", pa.int64())])
CELL_DDL = (
    "path string, uses_1904_dates boolean, sheet_name string, sheet_index int, row_index int, "
    "column_index int, cell_kind string, cell_text string, number_format string, formula string, workbook_id long"
)

DIGITS = "0123456789"
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def column_number(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(el) -> str:
    """Text of a string item: its ``<t>``, or its rich-text runs joined; phonetic runs are skipped.

    Characters that XML can't hold are stored as ``_x000D_`` and the like.
    """
    plain = [t.text or "" for t in el.findall(f"{NS}t")]
    runs = [t.text or "" for r in el.findall(f"{NS}r") for t in r.findall(f"{NS}t")]
    return _ESCAPED.sub(lambda found: chr(int(found[1], 16)), "".join(plain + runs))


def _shared_strings(z: zipfile.ZipFile, name: str | None) -> list[str]:
    if not name or name not in z.namelist():
        return []
    out = []
    with z.open(name) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == f"{NS}si":
                out.append(_text_of(el))
                el.clear()
    return out


def _styles(z: zipfile.ZipFile, name: str | None) -> list[str | None]:
    """Number format code of each cell style (``cellXfs`` entry)."""
    if not name or name not in z.namelist():
        return []
    root = ET.fromstring(z.read(name))
    custom = {}
    fmts = root.find(f"{NS}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{NS}numFmt"):
            custom[int(f.get("numFmtId"))] = f.get("formatCode")
    out: list[str | None] = []
    xfs = root.find(f"{NS}cellXfs")
    if xfs is not None:
        for xf in xfs.findall(f"{NS}xf"):
            fid = int(xf.get("numFmtId", "0"))
            code = custom.get(fid, BUILTIN_FORMATS.get(fid))
            out.append(None if code in (None, "General") else code)
    return out


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(posixpath.dirname(base), target))


def decode_workbook(path: str, content: bytes) -> dict[str, list]:
    """All stored cells of one workbook as columns (see ``CELL_FIELDS``)."""
    cells: list[tuple] = []
    numbers: dict[str, int] = {}
    add = cells.append
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb_name = "xl/workbook.xml"
        wb = ET.fromstring(z.read(wb_name))
        pr = wb.find(f"{NS}workbookPr")
        date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        rels_name = "xl/_rels/workbook.xml.rels"
        rels = {}
        if rels_name in z.namelist():
            for r in ET.fromstring(z.read(rels_name)).findall(f"{PKG_REL_NS}Relationship"):
                rels[r.get("Id")] = (r.get("Type", ""), _resolve(wb_name, r.get("Target")))
        shared = next((t for kind, t in rels.values() if kind.endswith("/sharedStrings")), None)
        styles = next((t for kind, t in rels.values() if kind.endswith("/styles")), None)
        strings = _shared_strings(z, shared or "xl/sharedStrings.xml")
        formats = _styles(z, styles or "xl/styles.xml")
        sheets = wb.find(f"{NS}sheets")
        for index, sh in enumerate(sheets.findall(f"{NS}sheet") if sheets is not None else []):
            target = rels.get(sh.get(f"{REL_NS}id"), ("", None))[1]
            if target is None or target not in z.namelist():
                continue
            sheet_name = sh.get("name")
            with z.open(target) as fh:
                row_no = 0
                for _, el in ET.iterparse(fh):
                    if el.tag == ROW_TAG:
                        row_no = int(el.get("r", row_no + 1))
                        col_no = 0
                        for c in el.iterfind(C_TAG):
                            get = c.get
                            ref = get("r")
                            if ref:
                                letters = ref.rstrip(DIGITS)
                                col_no = numbers.get(letters) or numbers.setdefault(letters, column_number(letters))
                                row_here = int(ref[len(letters):])
                            else:
                                col_no += 1
                                row_here = row_no
                            kind = get("t", "n")
                            text = formula = None
                            for part in c:
                                if part.tag == V_TAG:
                                    text = part.text
                                elif part.tag == F_TAG:
                                    formula = part.text or ""
                            if kind == "s":
                                if text is not None:
                                    text = strings[int(text)]
                            elif kind == "inlineStr":
                                is_ = c.find(f"{NS}is")
                                text = _text_of(is_) if is_ is not None else None
                            elif kind == "d":
                                kind = "str"
                            fmt = None
                            if kind == "n":
                                style = int(get("s", "0"))
                                fmt = formats[style] if style < len(formats) else None
                            add((path, date1904, sheet_name, index, row_here, col_no, kind, text, fmt, formula))
                        el.clear()
    columns = zip(*cells) if cells else ((),) * len(CELL_FIELDS)
    return {name: list(column) for (name, _), column in zip(CELL_FIELDS, columns)}


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: ``(path, workbook_id, content)`` rows of a ``binaryFile`` scan -> cells with their workbook's id."""
    for batch in batches:
        for path, book, content in zip(*(batch.column(name) for name in ("path", "workbook_id", "content"))):
            cols = decode_workbook(path.as_py(), content.as_py())
            cols["workbook_id"] = [book.as_py()] * len(cols["path"])
            yield pa.RecordBatch.from_pydict(cols, schema=CELL_ARROW_SCHEMA)
