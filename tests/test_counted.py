"""Counted tables: the same results as from the rows they stand for, without forming these."""

import pytest
from pyspark.sql import functions as F
from tests.helpers import canon

from cohortlens.operators import describe, link
from cohortlens.operators.cohort import zscores
from cohortlens.operators.counted import COPIES
from cohortlens.plans import cohort, describe_study, gene_spectrum, models

ROUTE = {"B": [("batch", "call_batch"), ("study_id", "call_study_id")]}


def test_counted_link_stands_for_the_linked_rows(spark):
    left = spark.createDataFrame(
        [(i, "B", None if i < 40 else f"s{i % 5}", "x" if i % 2 else None) for i in range(50)] + [(50, "B", "alone", "x"), (51, "D", None, "x")],
        "id int, batch string, study_id string, sex string")
    right = spark.createDataFrame(
        [("B", None if i < 30 else f"s{i % 4}", "CH" if i % 3 else "NO") for i in range(40)], "call_batch string, call_study_id string, ch string")
    counted = link.counted_link(left, right, "batch", ROUTE, ["sex"], ["ch"])
    assert counted.count() <= 40  # 40 x 30 pairs lack a study id
    got = counted.groupBy("sex", "ch").agg(F.sum(COPIES).alias("n")).collect()
    want = link.routed_link(left, right, "batch", ROUTE, ["ch"]).groupBy("sex", "ch").agg(F.count("*").alias("n")).collect()
    assert canon(got, ["sex", "ch", "n"]) == canon(want, ["sex", "ch", "n"])


@pytest.fixture(scope="module")
def both(spark):
    """A counted table and the rows it stands for."""
    rows = [(g, float(t), t % 2, v, n) for t, (g, v, n) in enumerate([
        ("a", 1.5, 3), ("a", None, 2), ("b", 2.0, 4), ("b", 2.5, 1), (None, 9.0, 2), ("a", 2.0, 5), ("b", None, 1), ("a", 7.0, 1)])]
    counted = spark.createDataFrame(rows, f"grp string, time double, event int, value double, {COPIES} long")
    return counted, counted.select("*", F.explode(F.sequence(F.lit(1), COPIES)).alias("i")).drop("i", COPIES)


@pytest.mark.parametrize("summary", [
    lambda df: describe.quantiles(describe.long_values(df, ["grp"], ["value"], False).where("grp is not null"), ["grp"]),
    lambda df: describe.boxplot_stats(describe.long_values(df, [], ["value"], False), ["variable"]),
    lambda df: describe.level_counts(df, [], ["grp", "event"], {"grp": ["a", "b", "c"]}),
    lambda df: describe.missing_counts(df, [], ["grp", "value"]),
    lambda df: zscores(df, {"value": "z", "time": "zt"}).select("grp", "value", "z", "zt").distinct(),
    lambda df: gene_spectrum.gene_spectrum(df.select(
        F.when(F.col("event") == 1, "positive").otherwise("negative").alias("hiv_status"), F.col("grp").alias("top_gene"),
        F.col("value").alias("max_vaf"), *[c for c in df.columns if c == COPIES])),
])
def test_counted_rows_are_summarised_like_all_rows(both, summary):
    counted, rows = (summary(df) for df in both)
    assert canon(counted.collect(), counted.columns) == canon(rows.collect(), rows.columns)


def test_equal_values_have_no_zscore(spark):
    counted = spark.createDataFrame([(0.1, 3), (0.1, 4), (None, 2)], f"value double, {COPIES} long")
    assert {r["z"] for r in zscores(counted, {"value": "z"}).collect()} == {None}


@pytest.mark.parametrize("job", [
    describe_study.chi_square_test,
    describe_study.categorical_summary,
    describe_study.site_by_hiv_within_ch,
    describe_study.ch_by_primary_site,
    models.level_counts,
    models.cox_regression,
    models.hazard_ratio_table,
    models.ph_assumption_test,
    models.mcfadden_r2,
    models.lung_smoking_logistic,
    models.odds_ratio_table,
    gene_spectrum.ch_gene_spectrum,
])
def test_sums_over_patients_do_not_list_the_cohort(spark, sf0001, monkeypatch, job):
    stored = cohort.persisted

    def watched(spark, data_dir, kind, build):
        assert kind not in ("called_cohort", "scored")
        return stored(spark, data_dir, kind, build)

    monkeypatch.setattr(cohort, "persisted", watched)
    monkeypatch.setattr(cohort, "_PERSISTED", {k: v for k, v in cohort._PERSISTED.items() if k[2] != "cohort"})
    assert job(spark, sf0001).columns
