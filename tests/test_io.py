"""Parsing rules, file ingest, exports, snapshots and the incremental refresh."""

from __future__ import annotations

import datetime as dt
import io
import os
import tracemalloc
import zipfile

import pytest

from cohortlens.functions import parse as P
from cohortlens.functions import recode as R
from cohortlens.functions.names import clean_names
from cohortlens.streaming import specimen_stream
from cohortlens.sources.workbook import parse_workbook


def test_clean_names():
    assert clean_names(["Study ID", "GrimAgeAccel", "study.id"]) == ["study_id", "grim_age_accel", "study_id_2"]


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [("2019-1-2", "NA", " -14 ", 12345678.0, "2B", "ANUS NOS"),
         ("2019/01/02 00:00:00", "abc", "pending", 1.0, "3C1", "ANAL CANAL"),
         ("2019-02-30", None, "7.5", None, "99 UNK", "SKIN OF BREAST"),
         ("21/03/1935", "2019", None, None, "0", "PROSTATE")],
        "d string, d2 string, lag string, mrn double, stage string, site string",
    )
    out = df.select(
        P.parse_date_text("d").alias("d"), P.is_bad_date_text("d2").alias("bad2"),
        P.parse_number_text("lag").alias("lag"), P.whole_number_text("mrn").alias("mrn"),
        R.classify_substring("stage", R.TNM_ROMAN_RULES, null_values=[R.STAGE_UNKNOWN]).alias("roman"),
        R.classify_substring("site", R.SITE_RULES, passthrough=True).alias("label"),
    ).collect()
    assert [r["d"] for r in out] == [dt.date(2019, 1, 2), dt.date(2019, 1, 2), None, None]
    assert [r["bad2"] for r in out] == [False, True, False, True]
    assert [r["lag"] for r in out] == [-14.0, None, 7.5, None]
    assert out[0]["mrn"] == "12345678"
    assert [r["roman"] for r in out] == ["II", "I", None, None]
    assert [r["label"] for r in out] == ["Colorectal", "Anal", "Skin", "PROSTATE"]


def test_age_and_months(spark):
    df = spark.createDataFrame([(None, dt.date(1960, 1, 1), dt.date(2019, 9, 1), dt.date(2019, 1, 1), dt.date(2020, 1, 1))],
                               "age double, dob date, at date, a date, b date")
    r = df.select(P.filled_age("age", "dob", "at").alias("age"), P.months_between_days("a", "b").alias("m")).first()
    assert r["age"] == 60 and r["m"] == pytest.approx(11.991786, abs=1e-6)


def test_collapse_and_levels(spark):
    df = spark.createDataFrame([("Surgery",), ("CHEM/Surgery",), ("CHEM",), (None,)], "tx string")
    got = [r[0] for r in df.select(R.collapse("tx", R.TX_COLLAPSE)).collect()]
    assert got == ["None", "CHEM", "CHEM", None]
    sx = spark.createDataFrame([("MALE",), ("Male",)], "s string")
    assert [r[0] for r in sx.select(R.declare_levels("s", R.LEVELS["sex"])).collect()] == ["MALE", None]


def _tiny_xlsx() -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Study ID</t></si><si><t>Sample Date</t></si><si><t>HC1</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="1"><v>43466</v></c></row>'
                   '<row r="3"><c r="B3" t="inlineStr"><is><t>NA</t></is></c></row>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_parser():
    cells = list(parse_workbook(_tiny_xlsx(), "Data"))
    assert ("Data", 2, 1, "2019-01-01") in cells and ("Data", 2, 0, "HC1") in cells
    assert ("Data", 3, 1, "NA") in cells  # the text NA stays text


def _close(a, b):
    ra = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in a.collect())
    rb = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in b.collect())
    return ra == rb


def test_date_followed_by_a_line_break_is_no_date(spark):
    row = spark.createDataFrame([("2019-01-02\n", "2019/01/02")], "a string, b string")
    got = row.select(P.parse_date_text("a").alias("a"), P.parse_date_text("b").alias("b")).first()
    assert got.a is None and got.b == dt.date(2019, 1, 2)


def _sheet_of(n: int) -> bytes:
    """A workbook with one sheet of ``n`` rows, made up for the test."""
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    rows = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="B{r}" t="inlineStr"><is><t>before</t></is></c></row>' for r in range(1, n + 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_memory_does_not_grow_with_a_sheet():
    peaks = []
    for n in (1_000, 20_000):
        content = _sheet_of(n)
        tracemalloc.start()
        assert sum(1 for _ in parse_workbook(content, "Data")) == 2 * n
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]


def test_specimen_batches_take_in_many_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/specimens.parquet").repartition(5).write.parquet(f"{tmp_path}/incoming")
    specimen_stream.run_specimen_stream(spark, f"{tmp_path}/incoming", f"{tmp_path}/table", f"{tmp_path}/state")
    assert [f.name for f in (tmp_path / "state" / "commits").iterdir() if not f.name.startswith(".")] == ["0"]
