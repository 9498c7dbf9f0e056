"""Write ``.xlsx`` files from executors, one task per workbook.

Text is stored in its cell, so rows are written one after another and only one
workbook's rows and its compressed file are held at a time.
"""

from __future__ import annotations

import io
import re
import sys
import uuid
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

MAX_SHEET_ROWS = 1_048_576

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'

# Characters that XML can't hold or changes, and text that reads like their escape.
_ESCAPED = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _text_cell(text: str) -> str:
    safe = _ESCAPED.sub(lambda found: f"_x{ord(found[0]):04X}_", text)
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(safe)}</t></is></c>'


def _row(values: Sequence[str | None], numbers: Sequence[bool]) -> str:
    cells = ["<c/>" if v is None else f"<c><v>{v}</v></c>" if n else _text_cell(v) for v, n in zip(values, numbers, strict=True)]
    return f"<row>{''.join(cells)}</row>"


def workbook_file(sheets: Sequence[tuple[str, Sequence[str], Sequence[bool]]], rows: Mapping[int, Sequence]) -> bytes:
    """One workbook: ``(name, headers, which columns hold numbers)`` of each sheet, and its rows by sheet position."""
    out = io.BytesIO()
    at = range(1, len(sheets) + 1)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        parts = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{SHEET_TYPE}.worksheet+xml"/>' for i in at)
        book.writestr(
            "[Content_Types].xml",
            f'{XML}<Types xmlns="{PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{SHEET_TYPE}.sheet.main+xml"/>{parts}</Types>',
        )
        link = lambda i, kind, target: f'<Relationship Id="rId{i}" Type="{REL}/{kind}" Target="{target}"/>'
        links = lambda found: f'{XML}<Relationships xmlns="{PACKAGE}/relationships">{found}</Relationships>'
        book.writestr("_rels/.rels", links(link(1, "officeDocument", "xl/workbook.xml")))
        book.writestr("xl/_rels/workbook.xml.rels", links("".join(link(i, "worksheet", f"worksheets/sheet{i}.xml") for i in at)))
        names = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, (name, _, _) in enumerate(sheets, 1))
        book.writestr("xl/workbook.xml", f'{XML}<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        for i, (_, headers, numbers) in enumerate(sheets):
            with book.open(f"xl/worksheets/sheet{i + 1}.xml", "w") as sheet:
                sheet.write(f'{XML}<worksheet xmlns="{MAIN}"><sheetData>{_row(headers, [False] * len(headers))}'.encode())
                for values in rows.get(i, ()):
                    sheet.write(_row(values, numbers).encode())
                sheet.write(b"</sheetData></worksheet>")
    return out.getvalue()


def write_workbooks(rows: DataFrame, sheets: Sequence[tuple[str, Sequence[str], Sequence[bool]]], folder: str) -> None:
    """Write one file per ``file_name`` of ``rows`` (``file_name, sheet, row, values``) into ``folder``.

    ``sheet`` is the position in ``sheets``, ``row`` orders a sheet's rows, and ``values`` holds one
    text or null per header.  Every workbook has all sheets, also empty ones.  ``folder`` is a path
    or URI that PyArrow can open on every executor.  A file appears under its name only when it is
    complete, so a task that runs again replaces it with the same one.
    """

    def write(found: pd.DataFrame) -> pd.DataFrame:
        ordered = found.sort_values(["sheet", "row"])
        content = workbook_file(sheets, {int(i): part["values"] for i, part in ordered.groupby("sheet")})
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = found["file_name"].iloc[0]
        part = f"{path}/{name}.{uuid.uuid4().hex[:12]}.part"
        with files.open_output_stream(part) as out:
            out.write(content)
        files.move(part, f"{path}/{name}")
        return pd.DataFrame({"file_name": [name]})

    # Ship the writer to Python workers by value, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows.groupBy("file_name").applyInPandas(write, "file_name string").write.format("noop").mode("overwrite").save()
