"""From raw study tables to one linked, recoded, typed analysis table.

Each step is a lazy DataFrame transformation; Catalyst fuses the projections
and pushes the filters into the parquet scans.  The public functions taking
``(spark, data_dir)`` are the individual jobs; the ``*_rows`` helpers taking a
``StudyTables`` carry every specimen column through, so that later steps
never re-join the specimen table by an id that may repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import parse as P
from cohortlens.functions import recode as R
from cohortlens.operators import link
from cohortlens.operators.counted import COPIES
from cohortlens.session import fresh_path
from cohortlens.sources.tables import StudyTables

DATE_COLUMNS = ["dob", "specimen_date", "vital_status_date", "treatment_date"]
LAG_COLUMNS = ["specimen_to_surgery_lag", "specimen_to_treatment_lag"]
CLOCK_COLUMNS = ["grim_age_accel", "horvath13", "horvath13_acce", "dunedin_pace"]

CALL_DETAILS = ["n_variants", "max_vaf", "top_gene", "called_at"]

EXCLUDE_LIST = "exclude_from_analysis"
STATUS_BEFORE_LIST = "treatment_status_before"
STATUS_AFTER_LIST = "treatment_status_after_start"
DATE_FIX_LIST = "treatment_date_fix"
# The treatment date given to every specimen on the date-fix list.
TREATMENT_DATE_FIX = "2019-05-21"

# Batch-specific link keys: (specimen column, identified-call column).
_A_KEYS = [
    ("chip_barcode", "call_chip_barcode"),
    ("batch", "call_batch"),
    ("sample_id_from_ab", "sample_id_from_anders"),
    ("sample_id_for_chip", "sample_id_fo_chip_from_du"),
]
LINK_ROUTES = {
    "A": _A_KEYS,
    "B": [("batch", "call_batch"), ("study_id", "study_id_correct")],
    "C": _A_KEYS + [("study_id", "study_id_correct")],
}


# ---------------------------------------------------------------- specimens
def typed_specimen_columns(df: DataFrame) -> DataFrame:
    """Parse dates, lags, status and clocks of specimen rows; count bad dates."""
    bad = sum((P.is_bad_date_text(c).cast("int") for c in DATE_COLUMNS), F.lit(0))
    out = df.withColumn("bad_dates", bad.cast("int"))
    out = out.withColumns({c: P.parse_date_text(c) for c in DATE_COLUMNS})
    out = out.withColumns({c: P.parse_number_text(c) for c in LAG_COLUMNS})
    out = out.withColumns({c: P.nan_to_null(c) for c in CLOCK_COLUMNS})
    return out.withColumn("os_event", P.status_to_event("vital_status"))


SPECIMEN_INGEST_COLUMNS = [
    "specimen_id", "study_id", "batch", "chip_barcode", *DATE_COLUMNS, *LAG_COLUMNS,
    "os_event", *CLOCK_COLUMNS, "bad_dates",
]


def specimen_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read raw specimens with their declared schema and write them typed.

    Returns the typed table as read back from where it was written.
    """
    t = StudyTables(spark, data_dir)
    typed = typed_specimen_columns(t.specimens).select(*SPECIMEN_INGEST_COLUMNS)
    path = out_path or fresh_path(spark, "specimens_typed")
    typed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- exclusion
def excluded_rows(t: StudyTables) -> DataFrame:
    ids = t.id_lists.where(F.col("list_name") == F.lit(EXCLUDE_LIST))
    return link.exclude_ids(t.specimens, "study_id", ids, "id_value")


def exclude_listed_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens whose study id is not on the exclusion list (no id is kept)."""
    return excluded_rows(StudyTables(spark, data_dir)).select(
        "specimen_id", "study_id", "batch", "chip_barcode", "sample_id_from_ab",
        "sample_id_for_chip", "baseline_sample",
    )


# ---------------------------------------------------------------- calls
def identified_call_rows(t: StudyTables) -> DataFrame:
    calls = t.ch_calls
    xw = t.id_crosswalk.where(F.col("newmrn").isNotNull())
    joined = calls.join(
        xw, (calls["mrn"] == xw["newmrn"]) & (calls["patient_id"] == xw["pipeline_file_name"]), "inner"
    )
    return joined.select(
        P.whole_number_text(calls["mrn"]).alias("mrn"),
        calls["patient_id"],
        xw["batch"],
        xw["chip_barcode"],
        xw["sample_id_from_anders"],
        xw["sample_id_fo_chip_from_du"],
        xw["study_id_correct"],
        R.declare_levels(calls["ch"], R.LEVELS["ch_status"]).alias("ch_status"),
        *[calls[c] for c in CALL_DETAILS],
    )


def calls_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """CH calls joined to the crosswalk by record number and result file name."""
    return identified_call_rows(StudyTables(spark, data_dir)).drop(*CALL_DETAILS)


# ---------------------------------------------------------------- link
def link_calls(specimens: DataFrame, calls: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Specimen rows with mrn, patient_id, ch_status and details of their calls, and ``more`` columns of these."""
    return link.routed_link(
        specimens, linkable(calls), "batch", LINK_ROUTES, ["mrn", "patient_id", "ch_status", *CALL_DETAILS, *more],
        spread_by="specimen_id",
    )


def linkable(calls: DataFrame) -> DataFrame:
    return calls.withColumnsRenamed({"batch": "call_batch", "chip_barcode": "call_chip_barcode"})


def linked_rows(t: StudyTables) -> DataFrame:
    """Every kept specimen column plus mrn, patient_id, ch_status and details of its call(s)."""
    return link_calls(excluded_rows(t), identified_call_rows(t))


def specimen_ch_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept specimens linked to CH calls by batch-specific keys, three batches stacked."""
    return linked_rows(StudyTables(spark, data_dir)).select(
        "specimen_id", "study_id", "batch", "chip_barcode", "mrn", "patient_id", "ch_status"
    )


def specimens_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows and distinct specimens per record number (NULL is one group)."""
    rows = linked_rows(StudyTables(spark, data_dir))
    return rows.groupBy("mrn").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("specimen_id").alias("n_specimens")
    )


# ---------------------------------------------------------------- corrections
def timed_specimens(t: StudyTables) -> DataFrame:
    """Kept specimens, typed, with their treatment timing: k timing rows give k rows."""
    timing = t.treatment_timing.select(
        F.col("chip_barcode").alias("__tt_barcode"), F.col("treatment_status")
    )
    specimens = excluded_rows(t)
    rows = specimens.join(timing, specimens["chip_barcode"] == timing["__tt_barcode"], "left").drop("__tt_barcode")
    return typed_specimen_columns(rows)


CORRECTIONS = ["listed_status", "listed_date"]


def listed_calls(t: StudyTables) -> DataFrame:
    """Identified calls with the treatment status and date that the correction lists give their record number."""
    calls = identified_call_rows(t).withColumns({c: F.lit(None).cast("string") for c in CORRECTIONS})
    calls = link.apply_list_patches(
        calls,
        "mrn",
        t.id_lists,
        "list_name",
        "id_value",
        {
            "listed_status": [(STATUS_BEFORE_LIST, "before"), (STATUS_AFTER_LIST, "after start")],
            "listed_date": [(DATE_FIX_LIST, TREATMENT_DATE_FIX)],
        },
    )
    return calls.withColumn("listed_date", P.parse_date_text("listed_date"))


def corrected_link(specimens: DataFrame, calls: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Timed specimens linked to listed calls, whose corrections replace the specimens' own values.

    Linking can multiply rows, so all joins and parsing come before it, on the
    specimens or on the calls.
    """
    return with_listed(link_calls(specimens, calls, [*CORRECTIONS, *more]))


def with_listed(rows: DataFrame) -> DataFrame:
    """Linked rows whose listed corrections replace their own treatment status and date."""
    status = F.coalesce("listed_status", "treatment_status")
    return rows.withColumns({
        "treatment_status": R.declare_levels(status, R.LEVELS["treatment_status"]),
        "treatment_date": F.coalesce("listed_date", "treatment_date"),
    }).drop(*CORRECTIONS)


def corrected_rows(t: StudyTables) -> DataFrame:
    """Linked rows with treatment timing attached and list corrections applied."""
    return corrected_link(timed_specimens(t), listed_calls(t))


def treatment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked specimens with corrected treatment status and date."""
    return corrected_rows(StudyTables(spark, data_dir)).select(
        "specimen_id", "mrn", "chip_barcode", "treatment_status", "treatment_date"
    )


def with_filled_age(df: DataFrame) -> DataFrame:
    return df.withColumn("age_at_specimen", P.filled_age("age_at_specimen", "dob", "specimen_date"))


def with_follow_up(df: DataFrame) -> DataFrame:
    """Months from treatment to last status."""
    return df.withColumn("month_at_os", P.months_between_days("treatment_date", "vital_status_date"))


def follow_up_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival time in months, event flag and filled age per linked row."""
    t = StudyTables(spark, data_dir)
    rows = with_follow_up(corrected_link(with_filled_age(timed_specimens(t)), listed_calls(t)))
    return rows.select("specimen_id", "mrn", "month_at_os", "os_event", "age_at_specimen")


# ---------------------------------------------------------------- smoking
def registry_first_rows(t: StudyTables) -> DataFrame:
    first = link.first_value_per_key(
        t.smoking_registry, "patient_id", "derived_tobacco_smoking_status_desc", "status_raw"
    )
    return first.withColumn(
        "smoking_registry", R.recode_exact("status_raw", R.REGISTRY_SMOKING_RULES)
    )


def registry_smoking_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One registry smoking status per patient, grouped into Never / Ever."""
    return registry_first_rows(StudyTables(spark, data_dir))


def smoking_merged_rows(t: StudyTables) -> DataFrame:
    reg = registry_first_rows(t).select("patient_id", "smoking_registry")
    answer = "recently_reported_cigarette_smoking_sv2_desc"
    reports = t.smoking_reports
    ehr = reports.where(F.col("source") == "ehr").select(
        "patient_id", "mrn", R.declare_levels(answer, R.LEVELS["smoking"]).alias("smoking_ehr")
    )
    quest = reports.where(F.col("source") == "questionnaire").select(
        "patient_id", R.declare_levels(answer, R.LEVELS["smoking"]).alias("smoking_questionnaire")
    )
    merged = link.full_outer_merge([reg, ehr, quest], "patient_id")
    return merged.select("patient_id", "mrn", "smoking_registry", "smoking_ehr", "smoking_questionnaire")


def smoking_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry, health-record and questionnaire smoking merged per patient."""
    return smoking_merged_rows(StudyTables(spark, data_dir))


# ---------------------------------------------------------------- recodes
def with_dictionary(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    out = link.dictionary_recode(df, dictionary, R.DICTIONARY_COLUMNS)
    return out.withColumns(
        {
            "new_tnm_stage": F.when(F.col("new_tnm_stage") != "Unknown", F.col("new_tnm_stage")),
            "new_race": R.declare_levels("new_race", R.LEVELS["new_race"]),
            "new_ethnicity": R.declare_levels("new_ethnicity", R.LEVELS["new_ethnicity"]),
        }
    )


def dictionary_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw registry categories of each specimen mapped through the dictionary."""
    t = StudyTables(spark, data_dir)
    return with_dictionary(t.specimens, t.category_map).select(
        "specimen_id", *[c[2] for c in R.DICTIONARY_COLUMNS]
    )


def with_tx_group(df: DataFrame) -> DataFrame:
    return df.withColumn("tx_group", R.collapse("new_tx_summary", R.TX_COLLAPSE))


def tx_summary_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped treatment summaries collapsed to fewer categories."""
    t = StudyTables(spark, data_dir)
    return with_tx_group(with_dictionary(t.specimens, t.category_map)).select(
        "specimen_id", "new_tx_summary", "tx_group"
    )


def with_site_stage(df: DataFrame) -> DataFrame:
    unk = [R.STAGE_UNKNOWN]
    return df.withColumns(
        {
            "tnm_roman": R.classify_substring("tnm_stage", R.TNM_ROMAN_RULES, null_values=unk),
            "clinical_stage": R.classify_substring("tnm_stage", R.CLINICAL_STAGE_RULES, null_values=unk),
            "site": R.classify_substring("primary_site", R.SITE_RULES, passthrough=True),
        }
    )


def site_stage_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roman and clinical stage from stage text, site label from site text."""
    t = StudyTables(spark, data_dir)
    return with_site_stage(t.specimens).select(
        "specimen_id", "tnm_stage", "tnm_roman", "clinical_stage", "primary_site", "site"
    )


# ---------------------------------------------------------------- analysis table
ANALYSIS_COLUMNS = [
    "specimen_id", "mrn", "ch_status", "hiv_status", "sex", "new_race", "new_ethnicity",
    "smoking", "age_at_diagnosis_corrected", "age_at_specimen", *CLOCK_COLUMNS,
    "new_tnm_stage", "tnm_roman", "clinical_stage", "vital_status", "tx_summary",
    "new_tx_summary", "treatment_status", "treatment_date", *LAG_COLUMNS, "specimen_tx_lag",
    "new_primary_site", "site", "month_at_os", "os_event",
]


SMOKING_COLUMNS = ["registry_patient_id", "smoking", "smoking_registry", "smoking_ehr", "smoking_questionnaire"]
# Rows of the analysis table with the same record number; those without one are a group.
GROUP_SIZE = "n_mrn_rows"


def with_group_size(specimens: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the link with the number of linked rows of each call's record number, and of those without any."""
    sizes = link.rows_per_linked_key(specimens, linkable(calls), "batch", LINK_ROUTES, "mrn")
    per_mrn = sizes.where(F.col("mrn").isNotNull()).select(F.col("mrn").alias("__sized_mrn"), F.col("n_rows").alias("n_call_rows"))
    unlinked = sizes.where(F.col("mrn").isNull()).agg(F.sum("n_rows").alias("n_unlinked_rows"))
    calls = calls.join(per_mrn, calls["mrn"] == per_mrn["__sized_mrn"], "left").drop("__sized_mrn")
    return specimens.crossJoin(F.broadcast(unlinked)), calls  # one row


def smoking_calls(t: StudyTables) -> DataFrame:
    """Listed calls with the smoking records of their record number.

    The smoking join is on record number as exact text: a NULL record number
    matches nothing, and k smoking rows give k rows.
    """
    smoke = smoking_merged_rows(t).where(F.col("mrn").isNotNull()).select(
        F.col("mrn").alias("__smoke_mrn"), F.col("patient_id").alias("registry_patient_id"),
        F.col("smoking_registry").alias("smoking"), "smoking_registry", "smoking_ehr", "smoking_questionnaire",
    )
    calls = listed_calls(t)
    return calls.join(smoke, calls["mrn"] == smoke["__smoke_mrn"], "left").drop("__smoke_mrn")


def recoded_specimens(specimens: DataFrame, t: StudyTables) -> DataFrame:
    """Timed specimens with their age filled in and their categories grouped."""
    recoded = with_site_stage(with_dictionary(with_filled_age(specimens), t.category_map))
    return recoded.withColumn("sex", R.declare_levels("sex", R.LEVELS["sex"]))


def enriched_rows(t: StudyTables, keep_mrns: DataFrame | None = None, sized: bool = False) -> DataFrame:
    """Corrected link rows with recodes, follow-up and registry smoking.

    ``keep_mrns`` (a one-column ``mrn`` table, NULL allowed) restricts the rows to those record
    numbers, for incremental refreshes.  ``sized`` adds each record number's row count.
    """
    specimens, calls, more = timed_specimens(t), smoking_calls(t), list(SMOKING_COLUMNS)
    if sized:
        specimens, calls = with_group_size(specimens, calls)
        more.append("n_call_rows")
    if keep_mrns is not None:
        keys = keep_mrns.select(F.col("mrn").alias("__keep_mrn")).distinct()
        calls = calls.join(keys, calls["mrn"] == keys["__keep_mrn"], "left").withColumn("kept_call", F.col("__keep_mrn").isNotNull()).drop("__keep_mrn")
        keep_unlinked = keys.agg(F.coalesce(F.bool_or(F.col("__keep_mrn").isNull()), F.lit(False)).alias("kept_unlinked"))
        specimens = specimens.crossJoin(F.broadcast(keep_unlinked))  # one row
        more.append("kept_call")
    rows = with_follow_up(corrected_link(recoded_specimens(specimens, t), calls, more))
    if keep_mrns is not None:
        rows = rows.where(F.coalesce("kept_call", "kept_unlinked")).drop("kept_call", "kept_unlinked")
    if sized:
        rows = rows.withColumn(GROUP_SIZE, F.coalesce("n_call_rows", "n_unlinked_rows")).drop("n_call_rows", "n_unlinked_rows")
    return rows


# Whether a linked row has a record number, for tables that leave out the number itself.
HAS_MRN = "has_mrn"


def counted_analysis_rows(t: StudyTables, columns: Sequence[str]) -> DataFrame:
    """The analysis table cut down to ``columns`` and what the baseline rule needs, equal rows counted.

    Its rows grow with the square of the specimens and calls without a study id, as these all
    match each other, but few of those pairs differ in anything but their ids.  Of a record
    number's row count it only tells whether that is one.
    """
    specimens, calls = with_group_size(timed_specimens(t), smoking_calls(t))
    specimens = recoded_specimens(specimens, t)
    calls = calls.withColumns({"n_call_rows": F.least("n_call_rows", F.lit(2)), HAS_MRN: F.col("mrn").isNotNull()})
    needed = {"baseline_sample", "n_unlinked_rows", "n_call_rows", *columns}
    dated = "month_at_os" in needed or "treatment_date" in needed or "treatment_status" in needed
    if dated:
        needed |= {"treatment_status", "treatment_date", "vital_status_date", *CORRECTIONS}
    calls = linkable(calls)
    sides = [[c for c in side.columns if c in needed] for side in (specimens, calls)]
    rows = link.counted_link(specimens, calls, "batch", LINK_ROUTES, *sides)
    if dated:
        rows = with_follow_up(with_listed(rows))
    return rows.withColumn(GROUP_SIZE, F.coalesce("n_call_rows", "n_unlinked_rows")).select("baseline_sample", GROUP_SIZE, *columns, COPIES)


def with_levels(df: DataFrame) -> DataFrame:
    """Record declared level lists in the column metadata."""
    return df.select(
        *[
            F.col(c).alias(c, metadata=R.level_metadata(R.LEVELS[c])) if c in R.LEVELS else F.col(c)
            for c in df.columns
        ]
    )


def analysis_rows(t: StudyTables, keep_mrns: DataFrame | None = None, more: Sequence[str] = ()) -> DataFrame:
    """The analysis table: one row per linked specimen (and smoking match), with ``more`` columns if named.

    It holds what the baseline rule needs: the specimen's flag and the row count of its record number.
    """
    rows = enriched_rows(t, keep_mrns, sized=True)
    return with_levels(rows.select("baseline_sample", GROUP_SIZE, *ANALYSIS_COLUMNS, *more))


def analysis_dataset(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the linked, recoded, typed analysis table, save it, and return it as saved."""
    path = out_path or fresh_path(spark, "analysis_dataset")
    rows = enriched_rows(StudyTables(spark, data_dir)).select("baseline_sample", *ANALYSIS_COLUMNS)
    with_levels(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
