"""Bulk ingest of spreadsheet workbooks (.xlsx) from a folder.

Each workbook is one task: Spark lists and reads the files as binary
content, and a per-file parser (standard-library zip and XML) emits one
long row per non-empty cell.  Headers become unique snake_case names and the
cells are pivoted to one wide text table with source file and row number.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import batched
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.names import clean_names

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
CELLS_AT_ONCE = 50_000
LONG_SCHEMA = "source_file string, sheet string, row_number long, column_index int, value string"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _rows(xml: IO[bytes]) -> Iterator[ET.Element]:
    """The row elements of a sheet, each dropped once the next is asked for: a sheet's tree takes many times its size."""
    table = None
    for event, el in ET.iterparse(xml, ("start", "end")):
        if event == "start" and el.tag == f"{{{NS['m']}}}sheetData":
            table = el
        elif event == "end" and el.tag == f"{{{NS['m']}}}row":
            yield el
            (el if table is None else table).clear()


def parse_workbook(content: bytes, sheet: str | None) -> Iterator[tuple[str, int, int, str]]:
    """Yield (sheet, row number, column index, text) of one sheet's non-empty cells."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
    sheets = wb.findall("m:sheets/m:sheet", NS)
    chosen = next((s for s in sheets if sheet is None or s.get("name") == sheet), None)
    if chosen is None:
        return
    target = targets[chosen.get(f"{{{NS['r']}}}id")]
    path = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    date_styles: set[int] = set()
    if "xl/styles.xml" in zf.namelist():
        st = ET.fromstring(zf.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in st.findall("m:numFmts/m:numFmt", NS)}
        xfs = st.findall("m:cellXfs/m:xf", NS)
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            code = custom.get(fid, "")
            if fid in DATE_FORMAT_IDS or (code and re.search(r"[dy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", code))):
                date_styles.add(i)
    name = chosen.get("name")
    for row in _rows(zf.open(path)):
        rnum = int(row.get("r"))
        for j, c in enumerate(row.findall("m:c", NS)):
            ref = c.get("r")
            col = _col_index(ref) if ref else j
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "s" and v is not None:
                val = shared[int(v.text)]
            elif kind == "inlineStr":
                is_el = c.find("m:is", NS)
                val = _text(is_el) if is_el is not None else ""
            elif v is None:
                continue
            elif kind == "b":
                val = "TRUE" if v.text == "1" else "FALSE"
            elif kind == "n" and int(c.get("s", "0")) in date_styles:
                when = EXCEL_EPOCH + dt.timedelta(days=float(v.text))
                val = when.date().isoformat() if when.time() == dt.time(0) else when.isoformat(sep=" ")
            else:
                val = v.text or ""
                if kind == "n" and re.fullmatch(r"-?\d+\.0", val):
                    val = val[:-2]
            if val != "":
                yield name, rnum, col, val


def workbook_cells(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """Long (source_file, sheet, row_number, column_index, value) rows of every workbook."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                for cells in batched(parse_workbook(content, sheet), CELLS_AT_ONCE):
                    yield pd.DataFrame([(path, *cell) for cell in cells], columns=["source_file", "sheet", "row_number", "column_index", "value"])

    return files.select("path", "content").mapInPandas(run, LONG_SCHEMA)


def ingest_workbooks(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """One wide text table from a folder of workbooks, headers as unique snake_case.

    The first row of each sheet is its header; a file's columns are matched
    to others by normalised name.  A column without a header is called
    ``column_`` and its number.  Rows keep their source file and sheet row
    number.
    """
    cells = workbook_cells(spark, folder, sheet)
    first = cells.groupBy("source_file").agg(F.min("row_number").alias("__header_row"))
    cells = cells.join(first, "source_file")
    header = F.max(F.when(F.col("row_number") == F.col("__header_row"), F.col("value")))
    headers = cells.groupBy("source_file", "column_index").agg(
        F.coalesce(header, F.concat(F.lit("column_"), F.col("column_index") + 1)).alias("header")
    )
    per_file = headers.groupBy("source_file").agg(
        F.sort_array(F.collect_list(F.struct("column_index", "header"))).alias("hs")
    ).collect()  # one small row per file: its header names
    mapping = []
    for r in per_file:
        names = clean_names([h["header"] for h in r["hs"]])
        mapping += [(r["source_file"], h["column_index"], n) for h, n in zip(r["hs"], names)]
    all_names = list(dict.fromkeys(n for _, _, n in mapping))
    names_df = spark.createDataFrame(mapping, "source_file string, column_index int, name string")
    body = cells.where(F.col("row_number") > F.col("__header_row")).join(
        F.broadcast(names_df), ["source_file", "column_index"]
    )
    wide = body.groupBy("source_file", "sheet", "row_number").pivot("name", all_names).agg(F.first("value"))
    return wide.select("source_file", "sheet", "row_number", *all_names)
