"""Gene spectrum, merged tables, date conflicts and the traceable export against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob

import duckdb
import numpy as np
import pytest
from cohortlens.plans import gene_spectrum, report
from cohortlens.sources.tables import StudyTables


def test_gene_spectrum(spark):
    rows = [("negative", "TET2", 0.1), ("negative", "TET2", 0.3), ("positive", "TET2", float("nan")), ("positive", None, 0.2),
            ("positive", None, 0.4), ("positive", None, 0.9), ("Negative ", "TET2", 0.5), (None, "ASXL1", 0.5)]
    got = {(r["gene"], r["grp"]): r for r in gene_spectrum.gene_spectrum(spark.createDataFrame(rows, "hiv_status string, top_gene string, max_vaf double")).collect()}
    assert {k: (r["n"], r["pct"], r["median_vaf"]) for k, r in got.items()} == {
        ("TET2", "negative"): (2, 100.0, pytest.approx(0.2)), ("TET2", "positive"): (1, 25.0, None), ("TET2", "overall"): (3, 50.0, pytest.approx(0.2)),
        (None, "negative"): (0, 0.0, None), (None, "positive"): (3, 75.0, 0.4), (None, "overall"): (3, 50.0, 0.4)}
    # both negative patients carry TET2, which is as unlikely as neither: (3 + 3) of 15 ways
    assert {(r["test"], round(r["p_value"], 9)) for r in got.values()} == {("fisher", 0.4)}


def test_one_gene_has_no_test(spark):
    rows = spark.createDataFrame([("negative", "TET2", 0.1), ("positive", "TET2", 0.1)], "hiv_status string, top_gene string, max_vaf double")
    assert {(r["test"], r["p_value"]) for r in gene_spectrum.gene_spectrum(rows).collect()} == {(None, None)}
    assert gene_spectrum.gene_spectrum(rows.limit(0)).count() == 0


def test_adjusted_beside_univariable(spark):
    rows = spark.createDataFrame(
        [("hiv", "univariable", "age", None, 9, 4, 1.5), ("hiv", "adjusted", "age", None, None, None, 1.4), ("hiv", "adjusted", "sex", "MALE", None, None, 0.8)],
        "report_table string, model string, variable string, level string, n long, n_event long, hazard_ratio double",
    ).selectExpr("*", "hazard_ratio - 1 AS conf_low", "hazard_ratio + 1 AS conf_high", "0.5D AS p_value")
    got = {(r["variable"], r["level"]): (r["n"], r["n_event"], r["uni_hazard_ratio"], r["adj_hazard_ratio"]) for r in report.beside_adjusted(rows).collect()}
    assert got == {("age", None): (9, 4, 1.5, 1.4), ("sex", "MALE"): (None, None, None, 0.8)}


def test_strata_side_by_side(spark, tmp_path):
    rows = spark.createDataFrame([("CH", "Lung", "negative", 3, 60.0), ("CH", "Lung", "Negative", 2, 40.0), ("No CH", "Skin", "negative", 1, 100.0)],
                                 "stratum string, level string, grp string, n long, pct double").selectExpr("*", "'fisher' AS test", "0.5D AS p_value")
    report.strata_side_by_side(rows, "stratum").write.parquet(str(tmp_path / "out"))
    got = {r["level"]: r for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert {g: v["n"] for g, v in got["Lung"]["CH__groups"].items()} == {"negative": 3, "Negative": 2}
    assert got["Lung"]["No CH__groups"] is None and got["Skin"]["No CH__p_value"] == 0.5
