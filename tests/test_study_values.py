"""Values of the study's tables and models on a made-up cohort, against plain numpy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.functions.distributions import chi2_upper
from cohortlens.functions.recode import LEVELS, SITE_GROUPS
from cohortlens.plans import describe_study, models
from cohortlens.plans.cohort import use_saved_cohort

SCHEMA = (
    "specimen_id long, mrn string, ch_status string, hiv_status string, sex string, new_race string, new_ethnicity string, smoking string, "
    "age_at_diagnosis_corrected double, age_at_specimen double, grim_age_accel double, horvath13 double, horvath13_acce double, dunedin_pace double, "
    "new_tnm_stage string, tnm_roman string, clinical_stage string, vital_status int, tx_summary string, new_tx_summary string, treatment_status string, "
    "treatment_date date, specimen_to_surgery_lag double, specimen_to_treatment_lag double, specimen_tx_lag double, new_primary_site string, site string, "
    "month_at_os double, os_event int")
AGE = "age_at_diagnosis_corrected"


@pytest.fixture(scope="module")
def cohort(spark, tmp_path_factory):
    """(name to call the jobs with, the same rows in pandas); every column has gaps."""
    draw = np.random.default_rng(2)
    n = 420
    pick = lambda *values: draw.choice(np.array([*values, None], object), n, p=[*[0.94 / len(values)] * len(values), 0.06])
    gaps = lambda values: np.where(draw.random(n) < 0.05, None, values.astype(object))
    data = {name: np.full(n, None, object) for name in (c.split()[0] for c in SCHEMA.split(", "))}
    data |= {c: pick(*LEVELS[c]) for c in ("ch_status", "hiv_status", "sex", "new_race", "new_ethnicity", "smoking", "treatment_status", "clinical_stage")}
    data |= {c: gaps(np.round(draw.normal(10, 3, n), 1)) for c in ("grim_age_accel", "horvath13", "horvath13_acce", "dunedin_pace", "specimen_tx_lag", "age_at_specimen")}
    data |= {
        "specimen_id": np.arange(n), "mrn": np.arange(n).astype(str), AGE: gaps(draw.integers(40, 80, n).astype(float)),
        "new_primary_site": pick(*SITE_GROUPS[:4], "Elsewhere"), "site": pick("a", "b"), "vital_status": pick(1, 2, 9), "tx_summary": pick("Surgery", "NONE")}
    hazard = np.exp(0.6 * (data["ch_status"] == "CH") + 0.3 * (data["hiv_status"] == "positive"))
    data |= {"month_at_os": gaps(np.round(draw.exponential(50 / hazard)).astype(float)), "os_event": gaps(draw.integers(0, 2, n))}
    frame = pd.DataFrame(data)
    rows = [tuple(None if v is None else v.item() if hasattr(v, "item") else v for v in r) for r in frame.itertuples(index=False)]
    path = str(tmp_path_factory.mktemp("cohort") / "saved")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    use_saved_cohort(spark, path, path)
    return path, frame


def groups_of(frame, column):
    known = frame[frame[column].notna()]
    return {"overall": known, **dict(iter(known.groupby(column)))}


def check_levels(rows, group, column, levels):
    values = group[column].dropna()
    assert {r.level: r.n for r in rows} == {v: int((values == v).sum()) for v in levels}
    assert all(r.pct == pytest.approx(100 * r.n / len(values)) for r in rows)


@pytest.mark.parametrize("job, group", [("table1_by_ch", "ch_status"), ("table3_by_hiv", "hiv_status")])
def test_descriptive_tables(spark, cohort, job, group):
    name, frame = cohort
    table = getattr(describe_study, job)(spark, name).collect()
    groups = groups_of(frame, group)
    assert {r.grp for r in table} == set(groups)
    for key, rows in groups.items():
        mine = lambda variable: [r for r in table if r.grp == key and r.variable == variable and r.level != "(missing)"]
        for variable in ("sex", "smoking", "new_race"):
            check_levels(mine(variable), rows, variable, LEVELS[variable])
        check_levels(mine("clinical_stage"), rows, "clinical_stage", set(frame["clinical_stage"].dropna()))
        for variable in (AGE, "horvath13"):
            (r,), values = mine(variable), rows[variable].dropna().astype(float)
            assert (r.n, r.q1, r.median, r.q3) == (len(values), *map(pytest.approx, np.percentile(values, [25, 50, 75])))
        missing = {r.variable: r.n for r in table if r.grp == key and r.level == "(missing)"}
        for variable in ("sex", AGE, "horvath13"):
            assert missing[variable] == rows[variable].isna().sum()
    counts = pd.crosstab(frame[group], frame["sex"]).to_numpy()
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    ((test, p_value),) = {(r.test, r.p_value) for r in table if r.variable == "sex"}
    assert (test, p_value) == ("chisq", pytest.approx(chi2_upper(float(((counts - expected) ** 2 / expected).sum()), 1)))


def test_site_tables(spark, cohort):
    name, frame = cohort
    within = describe_study.site_by_hiv_within_ch(spark, name).collect()
    for stratum, ch in (("CH", "CH"), ("No CH", "NO")):
        for key, rows in groups_of(frame[frame["ch_status"] == ch], "hiv_status").items():
            check_levels([r for r in within if (r.stratum, r.grp) == (stratum, key)], rows, "new_primary_site", set(frame["new_primary_site"].dropna()))
    by_site = describe_study.site_stratified_tables(spark, name).collect()
    assert {r.site for r in by_site} == set(SITE_GROUPS[:4])
    for site in SITE_GROUPS[:4]:
        for key, rows in groups_of(frame[frame["new_primary_site"] == site], "hiv_status").items():
            check_levels([r for r in by_site if (r.site, r.grp) == (site, key)], rows, "ch_status", LEVELS["ch_status"])


def test_missing_and_box_plots(spark, cohort):
    name, frame = cohort
    missing = {r.variable: r.n_missing for r in describe_study.missing_summary(spark, name).collect()}
    assert all(missing.get(c, 0) == frame[c].isna().sum() for c in frame.columns if c not in ("specimen_id", "new_tx_summary"))
    for r in describe_study.clock_boxplot_stats(spark, name).collect():
        if r.measure == "grim_age_accel":
            values = frame.loc[frame[r.grouping] == r.grp, r.measure].dropna().astype(float)
            q1, median, q3 = np.percentile(values, [25, 50, 75])
            inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
            want = (len(values), q1, median, q3, inside.min(), inside.max(), len(values) - len(inside))
            assert (r.n, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_outliers) == tuple(map(pytest.approx, want))


def design(frame, variables):
    """(complete rows, named 0/1 and numeric columns) of a model of these variables."""
    rows = frame.dropna(subset=["month_at_os", "os_event", *variables])
    columns = {}
    for v in variables:
        columns |= {f"{v}:{level}": (rows[v] == level).astype(float) for level in LEVELS[v][1:]} if v in LEVELS else {v: rows[v].astype(float)}
    return rows, pd.DataFrame(columns, index=rows.index)


def score_and_information(rows, x, beta):
    """(time, deaths, Efron score, information) of each event time."""
    t, e, x = rows["month_at_os"].to_numpy(float), rows["os_event"].to_numpy(int), x.to_numpy(float)
    parts = []
    for time in np.unique(t[e == 1]):
        risk, dead = np.exp(x @ beta) * (t >= time), (t == time) & (e == 1)
        score, info = x[dead].sum(axis=0), np.zeros((x.shape[1],) * 2)
        for k in range(dead.sum()):
            w = np.where(dead, risk * (1 - k / dead.sum()), risk) / np.where(dead, risk * (1 - k / dead.sum()), risk).sum()
            mean = w @ x
            score, info = score - mean, info + (x.T * w) @ x - np.outer(mean, mean)
        parts.append((time, int(dead.sum()), score, info))
    return parts


def check_cox(table, frame, variables):
    """The table's ratios solve the score equations, and its limits and counts fit."""
    rows, x = design(frame, variables)
    found = {f"{r.variable}:{r.level}" if r.level else r.variable: r for r in table}
    beta = np.array([math.log(found[c].hazard_ratio) for c in x.columns])
    parts = score_and_information(rows, x, beta)
    assert np.abs(sum(p[2] for p in parts)).max() < 1e-4 * max(1, x.to_numpy().max())
    errors = np.sqrt(np.diag(np.linalg.inv(sum(p[3] for p in parts))))
    assert np.allclose([math.log(found[c].conf_high) for c in x.columns], beta + 1.959964 * errors, atol=1e-5)
    for r in table:
        if r.n is not None:
            own = rows if r.level is None else rows[rows[r.variable] == r.level]
            assert (r.n, r.n_event) == (len(own), own["os_event"].sum())
        assert r.level is None or (r.hazard_ratio is None) == (r.level == LEVELS[r.variable][0])


def test_cox_tables(spark, cohort):
    name, frame = cohort
    for job, key, sets in (
        (models.univariable_cox, "covariate_set", {k: (frame, v) for k, v in models.COX_SETS.items()}),
        (models.subgroup_cox, "hiv_status", {h: (frame[frame["hiv_status"] == h], models.SUBGROUP_VARIABLES) for h in LEVELS["hiv_status"]}),
    ):
        table = job(spark, name).collect()
        for group, (rows, variables) in sets.items():
            mine = [r for r in table if r[key] == group]
            check_cox([r for r in mine if r.model == "adjusted"], rows, variables)
            for v in variables:
                check_cox([r for r in mine if r.model == "univariable" and r.variable == v], rows, [v])


def test_proportional_hazards(spark, cohort):
    name, frame = cohort
    variables = models.COX_SETS["hiv"]
    rows, x = design(frame, variables)
    fit = {r.term: r.coef for r in models.cox_regression(spark, name).collect()}
    parts = score_and_information(rows, x, np.array([fit[c] for c in x.columns]))
    t, e = rows["month_at_os"].to_numpy(float), rows["os_event"].to_numpy(int)
    before, alive = [], 1.0
    for time, died, _, _ in parts:
        before.append(1 - alive)
        alive *= 1 - died / (t >= time).sum()
    g = np.array(before) - np.average(before, weights=[p[1] for p in parts])
    u, info = sum(k * p[2] for k, p in zip(g, parts)), lambda power: sum(k**power * p[3] for k, p in zip(g, parts))
    v = info(2) - info(1) @ np.linalg.inv(info(0)) @ info(1)
    found = {r.term: r for r in models.ph_assumption_test(spark, name).collect()}
    for k, variable in enumerate(variables):
        assert found[variable].statistic == pytest.approx(u[k] ** 2 / v[k, k], rel=1e-5)
    assert found["GLOBAL"].statistic == pytest.approx(u @ np.linalg.inv(v) @ u, rel=1e-5) and found["GLOBAL"].df == 3


def test_design_matrix(spark, cohort):
    name, frame = cohort
    found = models.model_design_matrix(spark, name).toPandas()
    rows, x = design(frame, ["ch_status", "hiv_status"])
    x["ch_status:CH×hiv_status:positive"] = x["ch_status:CH"] * x["hiv_status:positive"]
    got = found[found["formula"] == "ch_status*hiv_status"].pivot(index="specimen_id", columns="design_column", values="value")
    assert got.index.tolist() == rows["specimen_id"].tolist() and np.array_equal(got[x.columns].to_numpy(), x.to_numpy()) and len(got.columns) == 3
