"""Reference SQL for the exact data-quality jobs, over the raw tables as views."""

from cohortlens.plans.cleaning_sql import _DATE, _chain

_COLS = (
    "specimen_id, study_id, batch, chip_barcode, sample_id_from_ab, sample_id_for_chip, baseline_sample, "
    "hiv_status, sex, race, ethnicity, primary_site, tnm_stage, tx_summary, vital_status, dob, specimen_date, "
    "vital_status_date, treatment_date, specimen_to_surgery_lag, specimen_to_treatment_lag, specimen_tx_lag, "
    "age_at_specimen, age_at_diagnosis_corrected, grim_age_accel, horvath13, horvath13_acce, dunedin_pace, "
    "received_at, notes"
)

SPECIMEN_DEDUPE_SQL = f"""
SELECT specimen_id, study_id, chip_barcode, CAST(count(*) AS BIGINT) AS copies
FROM specimens GROUP BY {_COLS}"""

DATE_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"""SELECT specimen_id, '{c}' AS column_name, {c} AS raw_value FROM specimens
WHERE {c} IS NOT NULL AND {c} <> 'NA' AND ({_DATE.format(c=c)}) IS NULL"""
    for c in ["dob", "specimen_date", "vital_status_date", "treatment_date"]
)

LEVEL_CONFORMANCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS "column", {col} AS value, CAST(count(*) AS BIGINT) AS n,
  coalesce({col} IN ({levels}), false) AS in_levels
FROM {table} GROUP BY {col}"""
    for label, table, col, levels in [
        ("specimens.sex", "specimens", "sex", "'MALE', 'FEMALE'"),
        ("specimens.hiv_status", "specimens", "hiv_status", "'negative', 'positive'"),
        ("ch_calls.ch", "ch_calls", "ch", "'NO', 'CH'"),
        ("treatment_timing.treatment_status", "treatment_timing", "treatment_status", "'before', 'after start'"),
        ("smoking_reports.recently_reported_cigarette_smoking_sv2_desc", "smoking_reports",
         "recently_reported_cigarette_smoking_sv2_desc", "'Never', 'Ever'"),
    ]
)

SMOKING_SOURCE_AGREEMENT_SQL = f"""WITH {_chain()},
numbered AS (SELECT *, row_number() OVER () AS rid FROM merged)
SELECT smoking_registry, smoking_ehr, smoking_questionnaire, CAST(count(DISTINCT rid) AS BIGINT) AS n,
  CASE WHEN count(DISTINCT x) > 1 THEN false WHEN max(k) >= 2 THEN true END AS agree
FROM (
  SELECT m.*, v.x, (CASE WHEN smoking_registry IS NULL THEN 0 ELSE 1 END
    + CASE WHEN smoking_ehr IS NULL THEN 0 ELSE 1 END
    + CASE WHEN smoking_questionnaire IS NULL THEN 0 ELSE 1 END) AS k
  FROM numbered m, LATERAL (SELECT unnest([smoking_registry, smoking_ehr, smoking_questionnaire]) AS x) v
) GROUP BY smoking_registry, smoking_ehr, smoking_questionnaire"""

CROSSWALK_ID_CONFLICTS_SQL = """
WITH sp AS (SELECT DISTINCT specimen_id, study_id, batch, chip_barcode, sample_id_from_ab, sample_id_for_chip
            FROM specimens),
j AS (
  SELECT x.pipeline_file_name, s.specimen_id, s.study_id, x.study_id_correct,
    s.batch AS specimen_batch, x.batch AS crosswalk_batch,
    CASE WHEN s.specimen_id IS NULL THEN 'orphan'
      WHEN x.study_id_correct IS DISTINCT FROM s.study_id AND x.batch IS DISTINCT FROM s.batch THEN 'both'
      WHEN x.study_id_correct IS DISTINCT FROM s.study_id THEN 'study_id'
      WHEN x.batch IS DISTINCT FROM s.batch THEN 'batch' END AS kind
  FROM id_crosswalk x LEFT JOIN sp s ON x.chip_barcode = s.chip_barcode
    AND x.sample_id_from_anders = s.sample_id_from_ab AND x.sample_id_fo_chip_from_du = s.sample_id_for_chip
)
SELECT * FROM j WHERE kind IS NOT NULL"""
