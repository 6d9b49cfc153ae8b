"""Group comparison tests and summaries against hand-checked values."""

from __future__ import annotations

import itertools
import math
import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators import describe as D


def _table_rows(table, group="g", var="v"):
    rows = []
    for i, row in enumerate(table):
        for j, n in enumerate(row):
            rows += [(f"r{i}", f"c{j}")] * n
    return rows


def _fisher_brute(table):
    # every table with the same margins, listed cell by cell
    t = np.asarray(table)
    rows, cols = t.sum(axis=1), t.sum(axis=0)
    lf = [math.lgamma(k + 1) for k in range(t.sum() + 1)]
    const = sum(lf[r] for r in rows) + sum(lf[c] for c in cols) - lf[t.sum()]
    cutoff = const - sum(lf[x] for x in t.ravel()) + math.log1p(1e-7)
    r, c = t.shape
    total = 0.0
    ranges = [range(min(rows[i], cols[j]) + 1) for i in range(r - 1) for j in range(c - 1)]
    for cells in itertools.product(*ranges):
        inner = np.array(cells).reshape(r - 1, c - 1)
        top = np.hstack([inner, (rows[:-1] - inner.sum(axis=1))[:, None]])
        full = np.vstack([top, cols - top.sum(axis=0)])
        if (full < 0).any():
            continue
        lp = const - sum(lf[x] for x in full.ravel())
        if lp <= cutoff:
            total += math.exp(lp)
    return min(1.0, total)


def _groups(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, x double")


def test_quartiles_and_partitioning(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    q = D.quantiles(D.long_values(df, [], ["x"], as_text=False), ["variable"]).first()
    assert (q["q1"], q["median"], q["q3"]) == (1.75, 2.5, 3.25)


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(size=3000), 2)  # many ties, many buckets
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(5)
    q = D.quantiles(D.long_values(df, [], ["x"], as_text=False), ["variable"]).first()
    want = np.quantile(vals, [0.25, 0.5, 0.75])
    assert [q["q1"], q["median"], q["q3"]] == pytest.approx(list(want), abs=1e-12)


def test_variable_kinds(spark):
    df = spark.createDataFrame(
        [(1, 0, "a", float(i), None) for i in range(12)] + [(2, 1, "b", 0.5, None)],
        "code int, flag int, txt string, x double, empty double",
    )
    kinds = D.kinds_map(df, df.columns)
    assert kinds == {"code": "categorical", "flag": "dichotomous", "txt": "categorical",
                     "x": "continuous", "empty": "categorical"}


def test_level_counts_declared_levels(spark):
    df = spark.createDataFrame([("MALE",), ("MALE",), ("Male",), (None,)], "sex string")
    df = df.withColumn("sex", F.when(F.col("sex").isin("MALE", "FEMALE"), F.col("sex")))
    got = {r["level"]: (r["n"], r["pct"]) for r in D.level_counts(df, [], ["sex"], {"sex": ["MALE", "FEMALE"]}).collect()}
    assert got == {"MALE": (2, 100.0), "FEMALE": (0, 0.0)}


def test_merge_side_by_side(spark):
    uni = spark.createDataFrame([("age", None, 1.5), ("sex", "FEMALE", 0.8)], "variable string, level string, hr double")
    adj = spark.createDataFrame([("age", None, 1.4)], "variable string, level string, hr double")
    out = D.merge_side_by_side({"univariable": uni, "adjusted": adj}, ["variable", "level"], ["hr"])
    got = {r["variable"]: (r["univariable__hr"], r["adjusted__hr"]) for r in out.collect()}
    assert got == {"age": (1.5, 1.4), "sex": (0.8, None)}
