"""Spreadsheet workbooks landed as files: cell values extracted on executors, shaped in Spark.

A folder may hold many workbooks (for example one monthly market export per
month). Spark lists and reads them as binary files, spread over tasks; each
task unpacks its workbooks with the standard library (a workbook is a zip of
XML parts) and emits one row per non-empty cell. Everything after that (header
lookup, typing, melting) is ordinary DataFrame work, so no single process ever
holds more than one workbook.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS_SCHEMA = "path string, sheet string, row int, col int, value string"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(content: bytes, sheets: Sequence[str] | None = None) -> Iterator[tuple[str, int, int, str]]:
    """(sheet, row, column, value) for every non-empty cell of the named sheets (all if none).

    Rows and columns are 1-based. Shared strings and inline strings are
    resolved; numbers stay as their stored text, so typing is left to Spark.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        for sheet in book.findall("m:sheets/m:sheet", _NS):
            title = sheet.get("name")
            if sheets is not None and title not in sheets:
                continue
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            data = ElementTree.fromstring(zf.read(part))
            for cell in data.iter(f"{{{_NS['m']}}}c"):
                m = _REF.match(cell.get("r", ""))
                if not m:
                    continue
                kind = cell.get("t")
                v = cell.find("m:v", _NS)
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    is_node = cell.find("m:is", _NS)
                    value = _text(is_node) if is_node is not None else None
                else:
                    value = v.text if v is not None else None
                if value is not None and value != "":
                    yield title, int(m.group(2)), _column_number(m.group(1)), value


def scan_workbook_cells(spark: SparkSession, path: str, sheets: Sequence[str] | None = None) -> DataFrame:
    """One row per non-empty cell of every workbook under ``path``: (path, sheet, row, col, value)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    wanted = list(sheets) if sheets is not None else None
    out_schema = pa.schema(
        [("path", pa.string()), ("sheet", pa.string()), ("row", pa.int32()), ("col", pa.int32()), ("value", pa.string())]
    )

    def extract(batches):
        for batch in batches:
            cols = {n: [] for n in out_schema.names}
            for p, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                for sheet, r, c, v in workbook_cells(content, wanted):
                    cols["path"].append(p)
                    cols["sheet"].append(sheet)
                    cols["row"].append(r)
                    cols["col"].append(c)
                    cols["value"].append(v)
            yield pa.RecordBatch.from_pydict(cols, schema=out_schema)

    return files.mapInArrow(extract, CELLS_SCHEMA)


def sheet_table(cells: DataFrame, header_row: int = 1) -> DataFrame:
    """Long (path, sheet, row, column_name, value) rows: each data cell named by its sheet's header cell.

    The header cells (one row per sheet) are joined on (path, sheet, col);
    cells of columns without a header are dropped.
    """
    headers = cells.where(F.col("row") == header_row).select(
        "path", "sheet", "col", F.trim(F.col("value")).alias("column_name")
    )
    body = cells.where(F.col("row") > header_row)
    return body.join(headers, ["path", "sheet", "col"]).select("path", "sheet", "row", "column_name", "value")
