"""Spreadsheet workbook (.xlsx) ingest.

Workbooks are read with the ``binaryFile`` source, one row per file, and
decoded on the executors by ``mapInPandas``: each task unzips its files and
walks the first sheet's XML, resolving shared strings, inline strings,
booleans and date-formatted numbers. Decoding is per file, so many workbooks
decode in parallel and no file passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kirana.session import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
# Serial day 0 of the 1900 date system, as spreadsheet programs count it.
_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in st.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = any(ch in code for ch in "dmyhs")
    out = set()
    for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def read_first_sheet(content: bytes) -> list[list]:
    """Rows of the first sheet as lists of Python values (str, float, bool,
    datetime or None), the header row included."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    dates = _date_styles(z)
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        values: dict[int, object] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            idx = _column_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                values[idx] = _text(is_node) if is_node is not None else None
            elif v is None or v.text is None:
                values[idx] = None
            elif kind == "s":
                values[idx] = shared[int(v.text)]
            elif kind in ("str", "e"):
                values[idx] = v.text
            elif kind == "b":
                values[idx] = v.text == "1"
            elif kind == "d":
                values[idx] = dt.datetime.fromisoformat(v.text)
            else:
                num = float(v.text)
                if int(c.get("s", "0")) in dates:
                    values[idx] = (_EPOCH + dt.timedelta(seconds=round(num * 86400)))
                else:
                    values[idx] = num
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _typed_frame(records: list[list], header: list[str], schema: T.StructType) -> pd.DataFrame:
    by_name = {h: i for i, h in enumerate(header) if h is not None}
    data = {}
    for f in schema.fields:
        i = by_name.get(f.name)
        col = [(r[i] if i is not None and i < len(r) else None) for r in records]
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            data[f.name] = pd.to_datetime(pd.Series(col, dtype="object"))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            data[f.name] = pd.array([None if v is None else int(v) for v in col], dtype="Int64")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            data[f.name] = pd.array([None if v is None else float(v) for v in col], dtype="Float64")
        elif isinstance(f.dataType, T.BooleanType):
            data[f.name] = pd.array(col, dtype="boolean")
        else:
            data[f.name] = pd.Series([None if v is None else
                                      (v if isinstance(v, str) else _as_text(v)) for v in col],
                                     dtype="object")
    return pd.DataFrame(data)


def _as_text(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def scan_workbooks(spark: SparkSession, path: str, schema: T.StructType,
                   glob: str = "*.xlsx") -> DataFrame:
    """One typed row per data row of the first sheet of every workbook under
    ``path``; the first row is the header and columns are matched by name.
    Empty cells are null; date cells become timestamps at whole seconds."""
    import kirana
    ship_package(spark, kirana)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path).select("content"))

    def decode(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = read_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [None if h is None else str(h) for h in rows[0]]
                yield _typed_frame(rows[1:], header, schema)

    return files.mapInPandas(decode, schema)
