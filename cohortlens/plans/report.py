"""Whole-report jobs: every result table of the study written from the saved cohort."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.recode import LEVELS
from cohortlens.operators.describe import merge_side_by_side
from cohortlens.plans import cleaning, describe_study, models, survival_study
from cohortlens.plans.cohort import cohort_from_analysis, hiv_ch_crosstab, use_saved_cohort
from cohortlens.session import fresh_path
from cohortlens.sources.files import write_snapshot

JOBS_AT_ONCE = 8

SURVIVAL_TABLES = {
    "kaplan_meier_curves": survival_study.kaplan_meier_curves,
    "survival_at_horizons": survival_study.survival_at_horizons,
    "median_survival": survival_study.median_survival,
    "logrank_test": survival_study.logrank_test,
    "risk_table": survival_study.risk_table,
    "pretreatment_survival": survival_study.pretreatment_survival,
    "five_year_subgroup_survival": survival_study.five_year_subgroup_survival,
}

DESCRIPTIVE_TABLES = {
    "continuous_summary": describe_study.continuous_summary,
    "categorical_summary": describe_study.categorical_summary,
    "missing_summary": describe_study.missing_summary,
    "table1_by_ch": describe_study.table1_by_ch,
    "table3_by_hiv": describe_study.table3_by_hiv,
    "site_by_hiv_within_ch": describe_study.site_by_hiv_within_ch,
    "ch_by_primary_site": describe_study.ch_by_primary_site,
    "site_stratified_tables": describe_study.site_stratified_tables,
    "hiv_ch_crosstab": hiv_ch_crosstab,
    "clock_boxplot_stats": describe_study.clock_boxplot_stats,
    "clock_rank_tests": describe_study.clock_rank_tests,
}

MODEL_TABLES = {
    "logistic_model_grid": models.logistic_model_grid,
    "mcfadden_r2": models.mcfadden_r2,
    "lung_smoking_logistic": models.lung_smoking_logistic,
    "treatment_timing_logistic": models.treatment_timing_logistic,
    "univariable_cox": models.univariable_cox,
    "subgroup_cox": models.subgroup_cox,
    "cox_interaction_models": models.cox_interaction_models,
    "stage_adjusted_cox": models.stage_adjusted_cox,
    "ch_hiv_cox": models.ch_hiv_cox,
    "ph_assumption_test": models.ph_assumption_test,
}


def save_cohort(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build the analysis table and its baseline cohort, and save the cohort snapshot."""
    analysis = cleaning.analysis_rows(cleaning.StudyTables(spark, data_dir))
    cohort = cohort_from_analysis(analysis)
    write_snapshot(cohort, path, {c: LEVELS[c] for c in cohort.columns if c in LEVELS})
    return use_saved_cohort(spark, data_dir, path)


def at_once(spark: SparkSession, jobs: dict[str, Callable[[], None]]) -> None:
    """Run independent jobs side by side: each alone is a chain of small stages that leaves most of a cluster idle."""
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs.values()]
        for one in started:
            one.result()


def write_results(spark: SparkSession, data_dir: str, jobs: dict, out_dir: str) -> DataFrame:
    """Run each job over the registered cohort, write it as a table, and index the outputs."""
    describe_study.cohort_kinds(spark, data_dir)  # read by most jobs, so computed before they start
    paths = {name: os.path.join(out_dir, name) for name in jobs}
    at_once(spark, {name: lambda name=name, job=job: job(spark, data_dir).write.parquet(paths[name]) for name, job in jobs.items()})
    counts = [spark.read.parquet(path).agg(F.lit(name).alias("result"), F.lit(path).alias("path"), F.count("*").alias("n_rows")) for name, path in paths.items()]
    return reduce(DataFrame.union, counts)


def survival_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every curve, horizon, median, test and risk table, written from the saved cohort."""
    out_dir = out_dir or fresh_path(spark, "survival_report")
    save_cohort(spark, data_dir, os.path.join(out_dir, "cohort_snapshot"))
    return write_results(spark, data_dir, SURVIVAL_TABLES, out_dir)


def beside_adjusted(rows: DataFrame) -> DataFrame:
    """Univariable and adjusted hazard ratios side by side, per report table, variable and level.

    A side without a row gives NULLs; ``n`` and ``n_event`` are the univariable model's.
    """
    def of(model: str, column: str):
        return F.max(F.when(F.col("model") == model, F.col(column)))

    ratios = ("hazard_ratio", "conf_low", "conf_high", "p_value")
    return rows.groupBy("report_table", "variable", "level").agg(
        *[of("univariable", c).alias(c) for c in ("n", "n_event")],
        *[of(model, c).alias(f"{short}_{c}") for short, model in (("uni", "univariable"), ("adj", "adjusted")) for c in ratios],
    )


def strata_side_by_side(table: DataFrame, stratum: str) -> DataFrame:
    """One row per level; each stratum has a map from group to its count and percent, and its test."""
    groups = F.map_from_entries(F.collect_list(F.struct("grp", F.struct("n", "pct")))).alias("groups")
    cells = table.groupBy(stratum, "level", "test", "p_value").agg(groups)
    names = sorted(r[0] for r in table.select(stratum).distinct().collect())  # a few declared strata
    return merge_side_by_side({s: cells.where(F.col(stratum) == s) for s in names}, ["level"], ["groups", "test", "p_value"])


def merged_report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The study's merged tables: writes hazard ratios and tumour-site tables, and returns the hazard ratios."""
    out_dir = out_dir or fresh_path(spark, "merged_report_tables")
    whole = models.univariable_cox(spark, data_dir).withColumnRenamed("covariate_set", "report_table")
    by_hiv = models.subgroup_cox(spark, data_dir).withColumn("report_table", F.concat(F.lit("hiv_"), "hiv_status")).drop("hiv_status")
    merged = beside_adjusted(whole.unionByName(by_hiv))

    def site_table(name: str, job: Callable[[SparkSession, str], DataFrame], stratum: str) -> None:
        rows = os.path.join(out_dir, name, "rows")
        job(spark, data_dir).write.parquet(rows)
        strata_side_by_side(spark.read.parquet(rows), stratum).write.parquet(os.path.join(out_dir, name, "side_by_side"))

    at_once(spark, {
        "hazard_ratios": lambda: merged.write.partitionBy("report_table").parquet(os.path.join(out_dir, "hazard_ratios")),
        "site_by_hiv": lambda: site_table("site_by_hiv_within_ch", describe_study.site_by_hiv_within_ch, "stratum"),
        "ch_by_hiv": lambda: site_table("ch_by_hiv_within_site", describe_study.site_stratified_tables, "site"),
    })
    return spark.read.parquet(os.path.join(out_dir, "hazard_ratios")).select(merged.columns)


def study_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole report: cohort, descriptive tables, curves, tests and models, as tables."""
    out_dir = out_dir or fresh_path(spark, "study_results")
    save_cohort(spark, data_dir, os.path.join(out_dir, "cohort_snapshot"))
    jobs = {**DESCRIPTIVE_TABLES, **SURVIVAL_TABLES, **MODEL_TABLES}
    return write_results(spark, data_dir, jobs, out_dir)
