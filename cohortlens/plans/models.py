"""The study's logistic and Cox models over the baseline cohort.

Models of one job are fitted as one batch (see ``operators.logistic`` and
``operators.cox``); result tables are small DataFrames built from the
per-model coefficient vectors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.distributions import Z95, chi2_upper
from cohortlens.functions.recode import LEVELS
from cohortlens.operators import cox as COX
from cohortlens.operators import logistic as LOGIT
from cohortlens.operators.batched import counted_patterns, pair_index, unpack_symmetric
from cohortlens.operators.counted import carried, number
from cohortlens.operators.design import Formula, Term, build_formula, complete_rows, design_long, stacked_design
from cohortlens.operators.survival import km_curve
from cohortlens.plans.cohort import counted_cohort, scored_cohort

AGE = "age_at_diagnosis_corrected"

BASE = ["hiv_status", "new_race", "sex", "smoking"]
TIME, EVENT = "month_at_os", "os_event"

COX_SETS = {
    "hiv": ["ch_status", AGE, "hiv_status"],
    "base": ["ch_status", AGE, "hiv_status", "new_race", "sex", "smoking"],
}
INTERACTION_FORMULAS: dict[str, list[Term]] = {
    "ch_hiv_adjusted": ["ch_status", AGE, "new_race", "sex", "smoking", ("ch_status", "hiv_status")],
    "ch_hiv": [("ch_status", "hiv_status")],
    "ch_smoking_adjusted": ["ch_status", AGE, "new_race", "sex", ("ch_status", "smoking")],
}
SUBGROUP_VARIABLES = ["ch_status", AGE, "new_race", "sex", "smoking"]
STAGE_VARIABLES = ["ch_status", AGE, "new_race", "new_ethnicity", "sex", "hiv_status", "clinical_stage"]
# Population name -> (defining column, its value); the defining column is left out of the model.
STAGE_POPULATIONS: dict[str, tuple[str | None, str | None]] = {
    "overall": (None, None),
    "hiv_positive": ("hiv_status", "positive"),
    "hiv_negative": ("hiv_status", "negative"),
    "ch_no": ("ch_status", "NO"),
    "ch_yes": ("ch_status", "CH"),
}


def _ratio(x: float | None) -> float | None:
    """exp(x) for an odds or hazard ratio; a diverged coefficient gives infinity, not an error."""
    if x is None or math.isnan(x):
        return None if x is None else math.nan
    return math.inf if x > 709.0 else math.exp(x)


def logistic_grid_terms() -> list[list[str]]:
    """The study's nineteen logistic models of CH status, in report order."""
    models: list[list[str]] = []
    for c in ["grim_age_accel", "z_grim_age_accel", "dunedin_pace", "z_dunedin_pace"]:
        models.append(["hiv_status", AGE, c])
    for c in ["horvath13", "z_horvath13", "z_horvath13_accel"]:
        models.append(["hiv_status", c])
    models.append(list(BASE))
    models.append([*BASE, AGE])
    for c in ["horvath13", "z_horvath13", "z_horvath13_accel"]:
        models.append([*BASE, c])
    models.append([*BASE, "z_horvath13_accel", AGE])
    for g in ["grim_age_accel", "dunedin_pace"]:
        models += [[*BASE, g], [*BASE, f"z_{g}"], [*BASE, f"z_{g}", AGE]]
    return models


def formula_name(terms: Sequence[Term]) -> str:
    return " + ".join(t if isinstance(t, str) else f"{t[0]}*{t[1]}" for t in terms)


# ------------------------------------------------------------------ logistic
@dataclass
class LogisticSpec:
    name: str
    terms: list[Term]
    where: Column | None = None


def _fit_logistic_specs(df: DataFrame, specs: Sequence[LogisticSpec], profile: bool = True):
    df = df.where(F.col("ch_status").isin(LEVELS["ch_status"]))
    formulas = [build_formula(df, s.name, s.terms, LEVELS) for s in specs]
    filters = {s.name: s.where for s in specs if s.where is not None}
    stacked, width = stacked_design(
        df, formulas, [("y", F.when(F.col("ch_status") == "CH", 1.0).otherwise(0.0))],
        required=["ch_status"], extra_filter=filters,
    )
    return formulas, LOGIT.fit_logistic(stacked, formulas, width, profile=profile)


def _odds_rows(f: Formula, fit: LOGIT.LogisticFit) -> list[dict]:
    coefs = {r["term"]: r for r in LOGIT.coefficient_rows(fit)}

    def row(variable, level, term):
        c = coefs.get(term) if term else None
        est = c["estimate"] if c else None
        lo, hi = (c["conf_low_beta"], c["conf_high_beta"]) if c else (None, None)
        p = c["p_value"] if c else None
        return {
            "variable": variable, "level": level, "n": fit.n,
            "odds_ratio": _ratio(est),
            "conf_low": _ratio(lo),
            "conf_high": _ratio(hi),
            "p_value": p, "significant": (p < 0.05) if p is not None else None,
        }

    rows = [row("(Intercept)", None, "(Intercept)")]
    for v in f.variables:
        if v in f.levels:
            rows.append(row(v, f.levels[v][0], None))
            rows += [row(v, lv, f"{v}:{lv}") for lv in f.levels[v][1:]]
        else:
            rows.append(row(v, None, v))
    return rows


ODDS_SCHEMA = (
    "variable string, level string, n long, odds_ratio double, conf_low double, conf_high double, "
    "p_value double, significant boolean"
)


def _odds_frame(spark, formulas, fits, key: str | None = None) -> DataFrame:
    rows = []
    for f in formulas:
        for r in _odds_rows(f, fits[f.name]):
            rows.append({**({key: f.name} if key else {}), **r})
    schema = (f"{key} string, " if key else "") + ODDS_SCHEMA
    return spark.createDataFrame(rows, schema)


MCFADDEN_TERMS = list(BASE)


def logistic_regression(spark: SparkSession, data_dir: str, terms: Sequence[Term] = MCFADDEN_TERMS) -> DataFrame:
    """Logistic regression of CH status on a covariate set: coefficients and Wald tests."""
    name = formula_name(terms)
    formulas, fits = _fit_logistic_specs(counted_cohort(spark, data_dir), [LogisticSpec(name, list(terms))], False)
    fit = fits[name]
    rows = [
        {"formula": name, **{k: r[k] for k in ("term", "estimate", "std_error", "z", "p_value")},
         "n": fit.n, "deviance": fit.deviance, "null_deviance": fit.null_deviance, "converged": fit.converged}
        for r in LOGIT.coefficient_rows(fit)
    ]
    schema = ("formula string, term string, estimate double, std_error double, z double, p_value double, "
              "n long, deviance double, null_deviance double, converged boolean")
    return spark.createDataFrame(rows, schema)


def odds_ratio_table(spark: SparkSession, data_dir: str, terms: Sequence[Term] = MCFADDEN_TERMS) -> DataFrame:
    """Odds ratios with intercept and baseline rows, profile-likelihood limits and Wald p-values."""
    name = formula_name(terms)
    formulas, fits = _fit_logistic_specs(counted_cohort(spark, data_dir), [LogisticSpec(name, list(terms))])
    return _odds_frame(spark, formulas, fits, "formula").drop("n")


def mcfadden_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """McFadden's pseudo R-squared of CH status on HIV status, race, sex and smoking."""
    name = formula_name(MCFADDEN_TERMS)
    _, fits = _fit_logistic_specs(counted_cohort(spark, data_dir), [LogisticSpec(name, MCFADDEN_TERMS)], False)
    fit = fits[name]
    r2 = 1.0 - fit.deviance / fit.null_deviance if fit.null_deviance else None
    return spark.createDataFrame(
        [(fit.n, fit.deviance, fit.null_deviance, r2)], "n long, deviance double, null_deviance double, r2 double"
    )


def logistic_model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's nineteen logistic models, fitted together, as odds ratio tables."""
    specs = [LogisticSpec(formula_name(t), t) for t in logistic_grid_terms()]
    formulas, fits = _fit_logistic_specs(counted_cohort(spark, data_dir), specs)
    return _odds_frame(spark, formulas, fits, "model_id").drop("significant")


def lung_smoking_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """CH status on HIV status and smoking among lung cancer patients."""
    spec = LogisticSpec("lung", ["hiv_status", "smoking"], F.col("new_primary_site") == "Lung")
    formulas, fits = _fit_logistic_specs(counted_cohort(spark, data_dir), [spec])
    return _odds_frame(spark, formulas, fits).drop("significant")


def treatment_timing_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """CH status on HIV status, age, race, sex and whether drawn before treatment."""
    spec = LogisticSpec("timing", ["hiv_status", AGE, "new_race", "sex", "treatment_status"])
    formulas, fits = _fit_logistic_specs(counted_cohort(spark, data_dir), [spec])
    return _odds_frame(spark, formulas, fits).drop("significant")


# ------------------------------------------------------------------ design
def model_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case design rows of the study's main Cox and logistic formulas."""
    df = scored_cohort(spark, data_dir)
    cox_specs = {"ch_status + age + hiv_status": COX_SETS["hiv"],
                 "ch_status*hiv_status": INTERACTION_FORMULAS["ch_hiv"]}
    cox_f = [build_formula(df, n, t, LEVELS) for n, t in cox_specs.items()]
    cox_rows, _ = stacked_design(df, cox_f, [("time", F.col(TIME)), ("event", F.col(EVENT))],
                                 carry=["specimen_id"], required=[TIME, EVENT])
    lg = df.where(F.col("ch_status").isin(LEVELS["ch_status"]))
    log_f = [build_formula(lg, "ch_status ~ " + formula_name(BASE), BASE, LEVELS)]
    log_rows, _ = stacked_design(lg, log_f, [("y", F.col("ch_status"))], carry=["specimen_id"],
                                 required=["ch_status"])
    return design_long(cox_rows, cox_f, "specimen_id").unionByName(design_long(log_rows, log_f, "specimen_id"))


# ------------------------------------------------------------------ cox
@dataclass
class CoxSpec:
    name: str
    terms: list[Term]
    where: Column | None = None


def _fit_cox_specs(df: DataFrame, specs: Sequence[CoxSpec]):
    formulas = [build_formula(df, s.name, s.terms, LEVELS) for s in specs]
    filters = {s.name: s.where for s in specs if s.where is not None}
    stacked, width = stacked_design(
        df, formulas, [("time", F.col(TIME)), ("event", F.col(EVENT))], required=[TIME, EVENT],
        extra_filter=filters,
    )
    return formulas, COX.fit_cox(stacked, formulas, width)


def _hazard_rows(f: Formula, fit: COX.CoxFit, z: float = Z95) -> list[dict]:
    coefs = {r["term"]: r for r in COX.coefficient_rows(fit)}

    def row(variable, level, term):
        c = coefs.get(term) if term else None
        est, se = (c["coef"], c["std_error"]) if c else (None, None)
        p = c["p_value"] if c else None
        ok = est is not None and se is not None
        return {
            "variable": variable, "level": level,
            "hazard_ratio": _ratio(est),
            "conf_low": _ratio(est - z * se) if ok else None,
            "conf_high": _ratio(est + z * se) if ok else None,
            "p_value": p, "significant": (p < 0.05) if p is not None else None,
        }

    rows = []
    for v in f.variables:
        if v in f.levels:
            rows.append(row(v, f.levels[v][0], None))
            rows += [row(v, lv, f"{v}:{lv}") for lv in f.levels[v][1:]]
        else:
            rows.append(row(v, None, v))
    for c in f.columns:
        if c.variable not in f.variables:
            rows.append(row(c.variable, c.level, c.name))
    return rows


def level_count_frame(df: DataFrame, formulas: Sequence[Formula], filters: Mapping[str, Column]) -> DataFrame:
    """Rows and events per (formula, variable, level) among each formula's complete rows.

    Declared levels with no row appear with zero counts; numeric variables
    count every used row under a NULL level.
    """
    spark = df.sparkSession
    parts, grid = [], []
    for f in formulas:
        rows = complete_rows(df, f, [TIME, EVENT])
        if f.name in filters:
            rows = rows.where(filters[f.name])
        items = [
            F.struct(F.lit(v).alias("variable"),
                     (F.col(v).cast("string") if v in f.levels else F.lit(None).cast("string")).alias("level"))
            for v in f.variables
        ]
        parts.append(rows.select(F.lit(f.name).alias("formula"), EVENT, *carried(df), F.explode(F.array(*items)).alias("vl")))
        for v in f.variables:
            grid += [(f.name, v, lv) for lv in f.levels.get(v, [None])]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    counts = long.groupBy("formula", "vl.variable", "vl.level").agg(
        number(long).alias("n"), number(long, F.col(EVENT) == 1).alias("n_event")
    )
    g = spark.createDataFrame(grid, "formula string, variable string, level string")
    out = g.join(counts, [g["formula"].eqNullSafe(counts["formula"]), g["variable"] == counts["variable"],
                          g["level"].eqNullSafe(counts["level"])], "left")
    return out.select(g["formula"], g["variable"], g["level"],
                      F.coalesce(counts["n"], F.lit(0)).cast("long").alias("n"),
                      F.coalesce(counts["n_event"], F.lit(0)).cast("long").alias("n_event"))


HR_SCHEMA = ("variable string, level string, hazard_ratio double, conf_low double, conf_high double, "
             "p_value double, significant boolean")


def _hazard_frame(spark, formulas, fits) -> DataFrame:
    rows = [{"formula": f.name, **r} for f in formulas for r in _hazard_rows(f, fits[f.name])]
    return spark.createDataFrame(rows, "formula string, " + HR_SCHEMA)


def _cox_family(df: DataFrame, specs: Sequence[CoxSpec]) -> DataFrame:
    """Hazard ratio rows of every spec with level counts attached."""
    spark = df.sparkSession
    formulas, fits = _fit_cox_specs(df, specs)
    hr = _hazard_frame(spark, formulas, fits)
    filters = {s.name: s.where for s in specs if s.where is not None}
    counts = level_count_frame(df, formulas, filters)
    return hr.join(
        counts.withColumnsRenamed({"formula": "f2", "variable": "v2", "level": "l2"}),
        (hr["formula"] == F.col("f2")) & (hr["variable"] == F.col("v2")) & hr["level"].eqNullSafe(F.col("l2")),
        "left",
    ).drop("f2", "v2", "l2")


DEFAULT_COX = COX_SETS["hiv"]


def cox_regression(spark: SparkSession, data_dir: str, terms: Sequence[Term] = DEFAULT_COX) -> DataFrame:
    """Efron proportional-hazards fit of overall survival on a covariate set."""
    name = formula_name(terms)
    formulas, fits = _fit_cox_specs(counted_cohort(spark, data_dir), [CoxSpec(name, list(terms))])
    fit = fits[name]
    rows = [{"formula": name, **r, "n": fit.n, "n_event": fit.n_event, "loglik": fit.loglik}
            for r in COX.coefficient_rows(fit)]
    return spark.createDataFrame(rows, "formula string, term string, coef double, std_error double, z double, "
                                       "p_value double, n long, n_event long, loglik double")


def hazard_ratio_table(spark: SparkSession, data_dir: str, terms: Sequence[Term] = DEFAULT_COX) -> DataFrame:
    """Hazard ratios with Wald limits, baseline rows and a significance flag."""
    name = formula_name(terms)
    formulas, fits = _fit_cox_specs(counted_cohort(spark, data_dir), [CoxSpec(name, list(terms))])
    return _hazard_frame(spark, formulas, fits)


def level_counts(spark: SparkSession, data_dir: str, terms: Sequence[Term] = COX_SETS["base"]) -> DataFrame:
    """Subjects and events per covariate level among a Cox model's complete rows."""
    df = counted_cohort(spark, data_dir)
    f = build_formula(df, formula_name(terms), terms, LEVELS)
    return level_count_frame(df, [f], {})


def _uni_and_adjusted(
    df: DataFrame, groups: Mapping[str, tuple[Column | None, list[str]]], counts_on_adjusted: bool = False
) -> DataFrame:
    """Univariable fits per variable and one adjusted fit, for each named group."""
    specs, meta = [], {}
    for g, (where, variables) in groups.items():
        for v in variables:
            nm = f"{g}|univariable|{v}"
            specs.append(CoxSpec(nm, [v], where))
            meta[nm] = (g, "univariable")
        nm = f"{g}|adjusted"
        specs.append(CoxSpec(nm, list(variables), where))
        meta[nm] = (g, "adjusted")
    fam = _cox_family(df, specs)
    spark = df.sparkSession
    m = spark.createDataFrame([(k, g, mdl) for k, (g, mdl) in meta.items()], "formula string, grp string, model string")
    out = fam.join(F.broadcast(m), "formula")
    uni = (F.col("model") == "univariable") | F.lit(counts_on_adjusted)
    return out.select("grp", "model", "variable", "level",
                      F.when(uni, F.col("n")).alias("n"), F.when(uni, F.col("n_event")).alias("n_event"),
                      "hazard_ratio", "conf_low", "conf_high", "p_value")


def univariable_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariable Cox models per covariate beside the adjusted model, for two covariate sets."""
    df = counted_cohort(spark, data_dir)
    out = _uni_and_adjusted(df, {k: (None, v) for k, v in COX_SETS.items()})
    return out.withColumnRenamed("grp", "covariate_set")


def subgroup_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariable and adjusted Cox models fitted separately within each HIV group."""
    df = counted_cohort(spark, data_dir)
    groups = {h: (F.col("hiv_status") == h, SUBGROUP_VARIABLES) for h in LEVELS["hiv_status"]}
    return _uni_and_adjusted(df, groups).withColumnRenamed("grp", "hiv_status")


def stage_adjusted_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox models with clinical stage, overall and in four HIV or CH subgroups."""
    df = counted_cohort(spark, data_dir)
    groups = {
        pop: (F.col(col) == val if col else None, [v for v in STAGE_VARIABLES if v != col])
        for pop, (col, val) in STAGE_POPULATIONS.items()
    }
    return _uni_and_adjusted(df, groups).withColumnRenamed("grp", "population")


def ch_hiv_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariable and mutually adjusted Cox models of survival on CH and HIV status."""
    df = counted_cohort(spark, data_dir)
    out = _uni_and_adjusted(df, {"ch_hiv": (None, ["ch_status", "hiv_status"])}, counts_on_adjusted=True)
    return out.select(
        "model", "variable", "level",
        F.col("n"), F.col("n_event"), "hazard_ratio", "conf_low", "conf_high", "p_value",
    )


def cox_interaction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox models with CH-by-HIV and CH-by-smoking interaction terms."""
    df = counted_cohort(spark, data_dir)
    fam = _cox_family(df, [CoxSpec(n, t) for n, t in INTERACTION_FORMULAS.items()])
    return fam.select("formula", "variable", "level", "n", "n_event", "hazard_ratio", "conf_low", "conf_high",
                      "p_value")


def ph_assumption_test(spark: SparkSession, data_dir: str, terms: Sequence[Term] = DEFAULT_COX) -> DataFrame:
    """Score test of proportional hazards per term and overall on Kaplan-Meier-scaled time."""
    df = counted_cohort(spark, data_dir)
    name = formula_name(terms)
    f = build_formula(df, name, terms, LEVELS)
    stacked, width = stacked_design(df, [f], [("time", F.col(TIME)), ("event", F.col(EVENT))],
                                    required=[TIME, EVENT])
    fit = COX.fit_cox(stacked, [f], width)[name]
    beta = np.nan_to_num(fit.beta.copy())
    if len(beta) < width:
        beta = np.concatenate([beta, np.zeros(width - len(beta))])
    terms_t = COX.per_time_terms(counted_patterns(stacked), width, {name: (name, beta)})
    curve = km_curve(stacked, ["model"], "time", "event")
    from pyspark.sql import Window

    prev = Window.partitionBy("model").orderBy("time")
    g_tab = curve.select(
        F.col("model").alias("unit"), "time",
        (F.lit(1.0) - F.coalesce(F.lag("surv").over(prev), F.lit(1.0))).alias("g"),
    )
    joined = terms_t.join(g_tab, ["unit", "time"])
    gbar = joined.agg((F.sum(F.col("g") * F.col("d")) / F.sum("d")).alias("gbar"))
    joined = joined.crossJoin(F.broadcast(gbar)).withColumn("gc", F.col("g") - F.col("gbar"))
    k = width
    pairs = pair_index(k)
    aggs = [F.sum(F.col("gc") * F.col(f"u_{i}")).alias(f"U{i}") for i in range(k)]
    aggs += [F.sum(F.col("gc") ** 2 * F.col(f"i_{i}_{j}")).alias(f"A{i}_{j}") for i, j in pairs]
    aggs += [F.sum(F.col("gc") * F.col(f"i_{i}_{j}")).alias(f"B{i}_{j}") for i, j in pairs]
    aggs += [F.sum(F.col(f"i_{i}_{j}")).alias(f"C{i}_{j}") for i, j in pairs]
    r = joined.agg(*aggs).first()
    free = [i for i in range(len(f.names)) if i not in fit.aliased]
    u = np.array([r[f"U{i}"] for i in range(k)])
    a = unpack_symmetric([r[f"A{i}_{j}"] for i, j in pairs], k)
    b = unpack_symmetric([r[f"B{i}_{j}"] for i, j in pairs], k)
    c = unpack_symmetric([r[f"C{i}_{j}"] for i, j in pairs], k)
    sub = np.ix_(free, free)
    v = np.full((k, k), np.nan)
    v[sub] = a[sub] - b[sub] @ np.linalg.pinv(c[sub]) @ b[sub]
    rows = []

    def test(label, idx):
        idx = [i for i in idx if i in free]
        if not idx:
            rows.append((label, None, 0, None))
            return
        uu = u[idx]
        stat = float(uu @ np.linalg.pinv(v[np.ix_(idx, idx)]) @ uu)
        rows.append((label, stat, len(idx), chi2_upper(stat, len(idx))))

    for var in f.variables:
        test(var, [i for i, col in enumerate(f.columns) if col.variable == var])
    test("GLOBAL", list(range(len(f.names))))
    return spark.createDataFrame(rows, "term string, statistic double, df int, p_value double")
