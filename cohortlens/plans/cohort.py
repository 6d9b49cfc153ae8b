"""The baseline cohort and what is derived from it directly.

The cohort is the table every later analysis reads, so it is persisted once
per session and data folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.cohort import baseline_rows, zscores
from cohortlens.operators.counted import COPIES, number
from cohortlens.plans.cleaning import ANALYSIS_COLUMNS, CLOCK_COLUMNS, GROUP_SIZE, HAS_MRN, analysis_rows, counted_analysis_rows, with_tx_group
from cohortlens.session import fresh_path
from cohortlens.sources.tables import StudyTables

# Output names of the clock z-scores (the input spelling horvath13_acce is kept
# in the raw column; its z-score is spelled out in full).
ZSCORE_NAMES = {
    "grim_age_accel": "z_grim_age_accel",
    "horvath13": "z_horvath13",
    "horvath13_acce": "z_horvath13_accel",
    "dunedin_pace": "z_dunedin_pace",
}
ZSCORE_COLUMNS = list(ZSCORE_NAMES.values())
CALLED_COLUMNS = ["top_gene", "max_vaf"]

_PERSISTED: dict[tuple[str, str, str], DataFrame] = {}


def cohort_from_analysis(analysis: DataFrame) -> DataFrame:
    """Baseline rule on an analysis table: flag 1, or flag 2 and the patient's only row."""
    return baseline_rows(analysis, "mrn", "baseline_sample", GROUP_SIZE).select(*ANALYSIS_COLUMNS)


def persisted(spark: SparkSession, data_dir: str, kind: str, build) -> DataFrame:
    """Materialise a table once per session and data folder.

    The table is written under the shared work folder and read back, which
    cuts its lineage (later plans stay small, and a lost executor re-reads
    the files instead of recomputing the whole cleaning chain).  Later jobs
    read only the columns that they need; a cache would first build all of them.
    """
    key = (spark.sparkContext.applicationId, data_dir, kind)
    if key not in _PERSISTED:
        path = fresh_path(spark, kind)
        build().write.mode("overwrite").parquet(path)
        _PERSISTED[key] = spark.read.parquet(path)
    return _PERSISTED[key]


def use_saved_cohort(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Make a saved cohort snapshot the cohort that every analysis of ``data_dir`` reads."""
    saved = spark.read.parquet(path)
    app = spark.sparkContext.applicationId
    _PERSISTED[(app, data_dir, "cohort")] = saved
    for derived in ("scored", "counted", "counted_scored", "kinds"):
        _PERSISTED.pop((app, data_dir, derived), None)
    return saved


def called_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline cohort of one data folder with each call's gene and clone size, written once and read back."""
    def build() -> DataFrame:
        analysis = analysis_rows(StudyTables(spark, data_dir), more=CALLED_COLUMNS)
        return baseline_rows(analysis, "mrn", "baseline_sample", GROUP_SIZE).select(*ANALYSIS_COLUMNS, *CALLED_COLUMNS)

    return persisted(spark, data_dir, "called_cohort", build)


def cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted baseline cohort of one data folder, or the saved one that was put in its place."""
    saved = _PERSISTED.get((spark.sparkContext.applicationId, data_dir, "cohort"))
    return saved if saved is not None else called_cohort(spark, data_dir).select(*ANALYSIS_COLUMNS)


def is_stored(spark: SparkSession, data_dir: str) -> bool:
    return any((spark.sparkContext.applicationId, data_dir, kind) in _PERSISTED for kind in ("cohort", "called_cohort"))


def cohort_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort for a job that reads it once: as stored if it is, or else linked while it is read.

    To write such a large table first would take longer than the job.
    """
    if is_stored(spark, data_dir):
        return cohort_rows(spark, data_dir)
    return cohort_from_analysis(analysis_rows(StudyTables(spark, data_dir)))


def with_zscores(cohort: DataFrame, over: DataFrame | None = None) -> DataFrame:
    return zscores(cohort, ZSCORE_NAMES, over)


def scored_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cohort_once`` with z-scores, whose means and deviations come from counted rows."""
    if is_stored(spark, data_dir):
        return with_zscores(cohort_rows(spark, data_dir))
    clocks = persisted(spark, data_dir, "counted_clocks", lambda: counted_baseline(StudyTables(spark, data_dir), CLOCK_COLUMNS))
    return with_zscores(cohort_once(spark, data_dir), clocks)


def scored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted cohort with z-scores and the collapsed treatment summary."""
    return persisted(
        spark, data_dir, "scored", lambda: with_tx_group(with_zscores(cohort_rows(spark, data_dir)))
    )


def counted_baseline(t: StudyTables, columns: Sequence[str]) -> DataFrame:
    """The baseline cohort cut down to ``columns``, equal rows counted."""
    return baseline_rows(counted_analysis_rows(t, columns), "mrn", "baseline_sample", GROUP_SIZE).select(*columns, COPIES)


def counted_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored cohort without ids and with equal rows counted, for everything that sums over patients.

    Where many specimens and calls lack a study id, it is far smaller than the cohort itself.
    """
    columns = [*(c for c in ANALYSIS_COLUMNS if c not in ("specimen_id", "mrn")), HAS_MRN]

    def build() -> DataFrame:
        saved = _PERSISTED.get((spark.sparkContext.applicationId, data_dir, "cohort"))
        if saved is None:
            return counted_baseline(StudyTables(spark, data_dir), columns)
        return saved.withColumn(HAS_MRN, F.col("mrn").isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))

    counted = persisted(spark, data_dir, "counted", build)
    return persisted(spark, data_dir, "counted_scored", lambda: with_tx_group(with_zscores(counted)))


def baseline_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's baseline specimen with every analysis variable."""
    return cohort_rows(spark, data_dir)


def cohort_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock measures standardised over the whole baseline cohort."""
    return scored_once(spark, data_dir).select("specimen_id", *ZSCORE_COLUMNS)


def clock_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cohort row and clock measure (NULL values kept)."""
    cohort = cohort_rows(spark, data_dir)
    return cohort.unpivot(
        ["specimen_id", "ch_status", "hiv_status"], CLOCK_COLUMNS, "measure", "value"
    )


def hiv_ch_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of HIV status by CH status, every combination (zeros included)."""
    cohort = counted_cohort(spark, data_dir).where(
        F.col("hiv_status").isNotNull() & F.col("ch_status").isNotNull()
    )
    counts = cohort.groupBy("hiv_status", "ch_status").agg(number(cohort).alias("count"))
    spark_ = cohort.sparkSession
    ch_levels = spark_.createDataFrame([(v,) for v in ["NO", "CH"]], "ch_status string")
    grid = cohort.select("hiv_status").distinct().crossJoin(F.broadcast(ch_levels))
    out = grid.join(counts, ["hiv_status", "ch_status"], "left")
    return out.select("hiv_status", "ch_status", F.coalesce("count", F.lit(0)).cast("long").alias("n"))
