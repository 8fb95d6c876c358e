"""Read agent roster workbooks (.xlsx) from a folder.

Spark has no spreadsheet source, so workbooks are read as binary files and
decoded on executors by ``mapInPandas``: an .xlsx file is a zip archive of
XML parts, and the first sheet's cells, shared strings, inline strings,
booleans and serial dates are decoded with the standard library.  Work is
parallel across workbooks; the decoder is a small per-file helper.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
EXCEL_EPOCH = dt.date(1899, 12, 30)

# Ship this decoder to executors by value, so they need not have the package
# installed to run it.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    sheet = workbook.find(f"{{{MAIN_NS}}}sheets/{{{MAIN_NS}}}sheet")
    rel_id = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def read_first_sheet(content: bytes) -> list[list[object]]:
    """Rows of the first sheet as lists of cell values (text, number, bool
    or None); skipped cells are None."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in archive.namelist():
        root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
        for si in root.findall(f"{{{MAIN_NS}}}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{MAIN_NS}}}t")))
    sheet = ET.fromstring(archive.read(_first_sheet_path(archive)))
    rows: list[list[object]] = []
    for row in sheet.iter(f"{{{MAIN_NS}}}row"):
        values: list[object] = []
        for cell in row.findall(f"{{{MAIN_NS}}}c"):
            col = _column_index(cell.get("r")) if cell.get("r") else len(values)
            values.extend([None] * (col - len(values)))
            kind = cell.get("t", "n")
            v = cell.find(f"{{{MAIN_NS}}}v")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in cell.iter(f"{{{MAIN_NS}}}t"))
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = v.text == "1"
            elif kind in ("str", "e"):
                value = v.text
            else:
                value = float(v.text)
            values.append(value)
        rows.append(values)
    return rows


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return str(v)


def _as_bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return bool(v)
    if isinstance(v, str) and v.strip().lower() in ("true", "false", "1", "0"):
        return v.strip().lower() in ("true", "1")
    return None


def _as_date(v):
    if isinstance(v, float) and not isinstance(v, bool):
        return EXCEL_EPOCH + dt.timedelta(days=int(v))
    if isinstance(v, str):
        try:
            return dt.date.fromisoformat(v.strip()[:10])
        except ValueError:
            return None
    return None


def decode_workbooks(schema: T.StructType):
    """A ``mapInPandas`` function turning (path, content) rows into typed
    rows of ``schema`` plus ``source_file`` and ``row_seq`` (the data row's
    position in the sheet, from 1).  Columns are matched by header name."""
    def convert(field: T.StructField, v):
        if isinstance(field.dataType, T.BooleanType):
            return _as_bool(v)
        if isinstance(field.dataType, T.DateType):
            return _as_date(v)
        if isinstance(field.dataType, T.IntegerType):
            return int(v) if isinstance(v, float) else None
        return _as_text(v)

    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = read_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [str(h).strip() if h is not None else "" for h in rows[0]]
                position = {h: i for i, h in enumerate(header)}
                file_name = path.rsplit("/", 1)[-1]
                for seq, row in enumerate(rows[1:], start=1):
                    if all(v is None for v in row):
                        continue
                    record = {}
                    for field in schema.fields:
                        i = position.get(field.name)
                        record[field.name] = convert(field, row[i] if i is not None and i < len(row) else None)
                    record["source_file"] = file_name
                    record["row_seq"] = seq
                    out.append(record)
            yield pd.DataFrame(out, columns=[*names, "source_file", "row_seq"])

    return run


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Typed rows of the first sheet of every ``*.xlsx`` workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    out_schema = T.StructType([*schema.fields, T.StructField("source_file", T.StringType()),
                               T.StructField("row_seq", T.LongType())])
    return files.mapInPandas(decode_workbooks(schema), out_schema)
