"""Reference SQL for the cleaning and cohort jobs, over the raw tables as views.

Each constant states in plain SQL what the matching job in ``cleaning`` or
``cohort`` returns; the tests run them in an embedded SQL engine and compare.
"""

# Typed specimen rows: dates, lags, clocks and status parsed as the ingest does.
_DATE = """CASE WHEN regexp_full_match({c}, '(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})( 00:00:00)?')
  OR regexp_full_match({c}, '(\\d{{4}})/(\\d{{1,2}})/(\\d{{1,2}})( 00:00:00)?')
THEN CAST(try_strptime(regexp_extract(replace({c}, '/', '-'), '^(\\d{{4}})-', 1) || '-' ||
  lpad(regexp_extract(replace({c}, '/', '-'), '^\\d{{4}}-(\\d{{1,2}})-', 1), 2, '0') || '-' ||
  lpad(regexp_extract(replace({c}, '/', '-'), '^\\d{{4}}-\\d{{1,2}}-(\\d{{1,2}})', 1), 2, '0'),
  '%Y-%m-%d') AS DATE) END"""
_LAG = """CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"""
_CLOCK = "CASE WHEN NOT isnan({c}) THEN {c} END"


def _typed_select(src: str) -> str:
    dates = ["dob", "specimen_date", "vital_status_date", "treatment_date"]
    bad = " + ".join(
        f"CASE WHEN {c} IS NOT NULL AND {c} <> 'NA' AND ({_DATE.format(c=c)}) IS NULL THEN 1 ELSE 0 END"
        for c in dates
    )
    cols = ", ".join(f"{_DATE.format(c=c)} AS {c}" for c in dates)
    lags = ", ".join(
        f"{_LAG.format(c=c)} AS {c}" for c in ["specimen_to_surgery_lag", "specimen_to_treatment_lag"]
    )
    clocks = ", ".join(
        f"{_CLOCK.format(c=c)} AS {c}" for c in ["grim_age_accel", "horvath13", "horvath13_acce", "dunedin_pace"]
    )
    return f"""SELECT * REPLACE ({cols}, {lags}, {clocks}),
  CAST(CASE WHEN vital_status = 1 THEN 0 WHEN vital_status = 2 THEN 1 END AS INTEGER) AS os_event,
  CAST({bad} AS INTEGER) AS bad_dates
FROM {src}"""


SPECIMEN_INGEST_SQL = f"""
SELECT specimen_id, study_id, batch, chip_barcode, dob, specimen_date, vital_status_date,
  treatment_date, specimen_to_surgery_lag, specimen_to_treatment_lag, os_event,
  grim_age_accel, horvath13, horvath13_acce, dunedin_pace, bad_dates
FROM ({_typed_select('specimens')}) t
"""

# Stage and site labels by ordered substring rules, over a row alias r.
_CLASSIFY = """CASE WHEN r.tnm_stage = '99 UNK' THEN NULL WHEN contains(r.tnm_stage, '1') THEN 'I'
      WHEN contains(r.tnm_stage, '2') THEN 'II' WHEN contains(r.tnm_stage, '3') THEN 'III'
      WHEN contains(r.tnm_stage, '4') THEN 'IV' END AS tnm_roman,
    CASE WHEN r.tnm_stage = '99 UNK' THEN NULL
      WHEN contains(r.tnm_stage, '1') OR contains(r.tnm_stage, '2') THEN 'I-II'
      WHEN contains(r.tnm_stage, '3') OR contains(r.tnm_stage, '4') THEN 'III-IV' END AS clinical_stage,
    CASE WHEN contains(r.primary_site, 'TONGUE') THEN 'Tongue'
      WHEN contains(r.primary_site, 'CHEEK MUCOSA') THEN 'Mouth'
      WHEN contains(r.primary_site, 'INTRAHEPATIC BILE DUC') THEN 'Liver'
      WHEN contains(r.primary_site, 'ESOPHAGUS') THEN 'Esophagus'
      WHEN contains(r.primary_site, 'GASTRIC') OR contains(r.primary_site, 'STOMACH')
        OR contains(r.primary_site, 'DUODENUM') THEN 'Stomach'
      WHEN contains(r.primary_site, 'COLON') OR contains(r.primary_site, 'APPENDIX')
        OR contains(r.primary_site, 'RECTUM') OR contains(r.primary_site, 'ANUS') THEN 'Colorectal'
      WHEN contains(r.primary_site, 'ANAL') THEN 'Anal'
      WHEN contains(r.primary_site, 'PANCREAS') THEN 'Pancreas'
      WHEN contains(r.primary_site, 'LUNG') THEN 'Lung'
      WHEN contains(r.primary_site, 'SKIN') THEN 'Skin'
      WHEN contains(r.primary_site, 'BREAST') THEN 'Breast'
      ELSE r.primary_site END AS site"""

# Shared chain of CTEs from raw tables to the enriched link rows.
_CHAIN_TEMPLATE = """
kept AS (
  SELECT * FROM specimens s
  WHERE s.study_id IS NULL OR s.study_id NOT IN (
    SELECT id_value FROM id_lists WHERE list_name = 'exclude_from_analysis' AND id_value IS NOT NULL)
),
calls AS (
  SELECT CAST(CAST(c.mrn AS DECIMAL(38,0)) AS VARCHAR) AS mrn, c.patient_id,
    x.batch AS call_batch, x.chip_barcode AS call_chip_barcode, x.sample_id_from_anders,
    x.sample_id_fo_chip_from_du, x.study_id_correct,
    CASE WHEN c.ch IN ('NO', 'CH') THEN c.ch END AS ch_status
  FROM ch_calls c JOIN id_crosswalk x
    ON c.mrn = x.newmrn AND c.patient_id = x.pipeline_file_name
  WHERE x.newmrn IS NOT NULL
),
linked AS (
  SELECT k.*, c.mrn, c.patient_id, c.ch_status FROM (SELECT * FROM kept WHERE batch = 'A') k
  LEFT JOIN calls c ON k.chip_barcode IS NOT DISTINCT FROM c.call_chip_barcode
    AND k.batch IS NOT DISTINCT FROM c.call_batch
    AND k.sample_id_from_ab IS NOT DISTINCT FROM c.sample_id_from_anders
    AND k.sample_id_for_chip IS NOT DISTINCT FROM c.sample_id_fo_chip_from_du
  UNION ALL
  SELECT k.*, c.mrn, c.patient_id, c.ch_status FROM (SELECT * FROM kept WHERE batch = 'B') k
  LEFT JOIN calls c ON k.batch IS NOT DISTINCT FROM c.call_batch
    AND k.study_id IS NOT DISTINCT FROM c.study_id_correct
  UNION ALL
  SELECT k.*, c.mrn, c.patient_id, c.ch_status FROM (SELECT * FROM kept WHERE batch = 'C') k
  LEFT JOIN calls c ON k.chip_barcode IS NOT DISTINCT FROM c.call_chip_barcode
    AND k.batch IS NOT DISTINCT FROM c.call_batch
    AND k.sample_id_from_ab IS NOT DISTINCT FROM c.sample_id_from_anders
    AND k.sample_id_for_chip IS NOT DISTINCT FROM c.sample_id_fo_chip_from_du
    AND k.study_id IS NOT DISTINCT FROM c.study_id_correct
),
flags AS (
  SELECT id_value,
    bool_or(list_name = 'treatment_status_before') AS in_before,
    bool_or(list_name = 'treatment_status_after_start') AS in_after,
    bool_or(list_name = 'treatment_date_fix') AS in_fix
  FROM id_lists WHERE id_value IS NOT NULL
  GROUP BY id_value
),
patched AS (
  SELECT l.* REPLACE (
      CASE WHEN f.in_fix THEN '2019-05-21' ELSE l.treatment_date END AS treatment_date),
    CASE WHEN CASE WHEN f.in_before THEN 'before' WHEN f.in_after THEN 'after start'
                   ELSE tt.treatment_status END IN ('before', 'after start')
         THEN CASE WHEN f.in_before THEN 'before' WHEN f.in_after THEN 'after start'
                   ELSE tt.treatment_status END END AS treatment_status
  FROM linked l
  LEFT JOIN treatment_timing tt ON l.chip_barcode = tt.chip_barcode
  LEFT JOIN flags f ON l.mrn = f.id_value
),
corrected AS ({_typed_select('patched')}),
dict AS (
  SELECT variable, category, min(new_category) AS new_category
  FROM category_map WHERE category IS NOT NULL GROUP BY variable, category
),
recoded AS (
  SELECT c.*,
    CASE WHEN d1.new_category IN ('White', 'Black', 'Other') THEN d1.new_category END AS new_race,
    CASE WHEN d2.new_category IN ('Non-Hispanic', 'Hispanic') THEN d2.new_category END AS new_ethnicity,
    d3.new_category AS new_primary_site,
    CASE WHEN d4.new_category <> 'Unknown' THEN d4.new_category END AS new_tnm_stage,
    d5.new_category AS new_tx_summary
  FROM {_RECODE_SOURCE} c
  LEFT JOIN (SELECT * FROM dict WHERE variable = 'Race') d1 ON c.race = d1.category
  LEFT JOIN (SELECT * FROM dict WHERE variable = 'Ethnicity') d2 ON c.ethnicity = d2.category
  LEFT JOIN (SELECT * FROM dict WHERE variable = 'Primary Site') d3 ON c.primary_site = d3.category
  LEFT JOIN (SELECT * FROM dict WHERE variable = 'TNM Stage') d4 ON c.tnm_stage = d4.category
  LEFT JOIN (SELECT * FROM dict WHERE variable = 'Tx Summary') d5 ON c.tx_summary = d5.category
),
reg AS (
  SELECT patient_id, min(derived_tobacco_smoking_status_desc) AS status_raw,
    CASE WHEN min(derived_tobacco_smoking_status_desc) IN ('Current smoker', 'Former smoker') THEN 'Ever'
         WHEN min(derived_tobacco_smoking_status_desc) = 'Never smoker' THEN 'Never' END AS smoking_registry
  FROM smoking_registry GROUP BY patient_id
),
ehr AS (
  SELECT patient_id, mrn, CASE WHEN recently_reported_cigarette_smoking_sv2_desc IN ('Never', 'Ever')
    THEN recently_reported_cigarette_smoking_sv2_desc END AS smoking_ehr
  FROM smoking_reports WHERE source = 'ehr'
),
quest AS (
  SELECT patient_id, CASE WHEN recently_reported_cigarette_smoking_sv2_desc IN ('Never', 'Ever')
    THEN recently_reported_cigarette_smoking_sv2_desc END AS smoking_questionnaire
  FROM smoking_reports WHERE source = 'questionnaire'
),
merged AS (
  SELECT coalesce(re.patient_id, q.patient_id) AS patient_id, re.mrn, re.smoking_registry,
    re.smoking_ehr, q.smoking_questionnaire
  FROM (SELECT coalesce(r.patient_id, e.patient_id) AS patient_id, e.mrn, r.smoking_registry, e.smoking_ehr
        FROM reg r FULL JOIN ehr e ON r.patient_id = e.patient_id) re
  FULL JOIN quest q ON re.patient_id = q.patient_id
),
enriched AS (
  SELECT r.*,
    {_CLASSIFY},
    CAST(r.vital_status_date - r.treatment_date AS DOUBLE) / 30.4375 AS month_at_os,
    coalesce(r.age_at_specimen,
      round_even(CAST(r.specimen_date - r.dob AS DOUBLE) / 365.25, 0)) AS age_filled,
    m.smoking_registry AS smoking,
    CASE WHEN r.sex IN ('MALE', 'FEMALE') THEN r.sex END AS sex_level
  FROM recoded r LEFT JOIN merged m ON r.mrn = m.mrn
),
sizes AS (SELECT mrn, count(*) AS n FROM enriched GROUP BY mrn),
cohort AS (
  SELECT e.specimen_id, e.mrn, e.ch_status, e.hiv_status, e.sex_level AS sex, e.new_race,
    e.new_ethnicity, e.smoking, e.age_at_diagnosis_corrected, e.age_filled AS age_at_specimen,
    e.grim_age_accel, e.horvath13, e.horvath13_acce, e.dunedin_pace, e.new_tnm_stage, e.tnm_roman,
    e.clinical_stage, e.vital_status, e.tx_summary, e.new_tx_summary, e.treatment_status,
    e.treatment_date, e.specimen_to_surgery_lag, e.specimen_to_treatment_lag, e.specimen_tx_lag,
    e.new_primary_site, e.site, e.month_at_os, e.os_event
  FROM enriched e JOIN sizes s ON e.mrn IS NOT DISTINCT FROM s.mrn
  WHERE e.baseline_sample = 1 OR (e.baseline_sample = 2 AND s.n = 1)
)
"""



def _chain(recode_source: str = "corrected") -> str:
    return (
        _CHAIN_TEMPLATE.replace("{_typed_select('patched')}", _typed_select("patched"))
        .replace("{_CLASSIFY}", _CLASSIFY)
        .replace("{_RECODE_SOURCE}", recode_source)
    )


_CHAIN = _chain()

EXCLUDE_LISTED_SPECIMENS_SQL = f"""WITH {_CHAIN}
SELECT specimen_id, study_id, batch, chip_barcode, sample_id_from_ab, sample_id_for_chip,
  baseline_sample FROM kept"""

CALLS_IDENTIFIED_SQL = f"""WITH {_CHAIN}
SELECT mrn, patient_id, call_batch AS batch, call_chip_barcode AS chip_barcode,
  sample_id_from_anders, sample_id_fo_chip_from_du, study_id_correct, ch_status FROM calls"""

SPECIMEN_CH_LINK_SQL = f"""WITH {_CHAIN}
SELECT specimen_id, study_id, batch, chip_barcode, mrn, patient_id, ch_status FROM linked"""

SPECIMENS_PER_PATIENT_SQL = f"""WITH {_CHAIN}
SELECT mrn, count(*) AS n_rows, count(DISTINCT specimen_id) AS n_specimens FROM linked GROUP BY mrn"""

TREATMENT_CORRECTIONS_SQL = f"""WITH {_CHAIN}
SELECT specimen_id, mrn, chip_barcode, treatment_status, treatment_date FROM corrected"""

FOLLOW_UP_ENDPOINT_SQL = f"""WITH {_CHAIN}
SELECT specimen_id, mrn,
  CAST(vital_status_date - treatment_date AS DOUBLE) / 30.4375 AS month_at_os, os_event,
  coalesce(age_at_specimen, round_even(CAST(specimen_date - dob AS DOUBLE) / 365.25, 0)) AS age_at_specimen
FROM corrected"""

REGISTRY_SMOKING_FIRST_SQL = f"""WITH {_CHAIN} SELECT * FROM reg"""

SMOKING_MERGE_SQL = f"""WITH {_CHAIN} SELECT * FROM merged"""

DICTIONARY_RECODE_SQL = f"""WITH {_chain('specimens')}
SELECT specimen_id, new_race, new_ethnicity, new_primary_site, new_tnm_stage, new_tx_summary FROM recoded"""

TX_SUMMARY_COLLAPSE_SQL = f"""WITH {_chain('specimens')}
SELECT specimen_id, new_tx_summary,
  CASE WHEN new_tx_summary IN ('None', 'Surgery') THEN 'None'
    WHEN new_tx_summary = 'CHEM/Rad/Surgery' THEN 'CHEM/Rad'
    WHEN new_tx_summary = 'CHEM/Surgery' THEN 'CHEM'
    WHEN new_tx_summary = 'Rad/Surgery' THEN 'Rad'
    ELSE new_tx_summary END AS tx_group
FROM recoded"""

SITE_STAGE_CLASSIFY_SQL = f"""
SELECT specimen_id, tnm_stage, tnm_roman, clinical_stage, primary_site, site
FROM (SELECT r.*, {_CLASSIFY} FROM specimens r) t"""

BASELINE_COHORT_SQL = f"""WITH {_CHAIN} SELECT * FROM cohort"""

COHORT_ZSCORES_SQL = f"""WITH {_CHAIN},
m AS (SELECT avg(grim_age_accel) AS m1, stddev_samp(grim_age_accel) AS s1,
  avg(horvath13) AS m2, stddev_samp(horvath13) AS s2,
  avg(horvath13_acce) AS m3, stddev_samp(horvath13_acce) AS s3,
  avg(dunedin_pace) AS m4, stddev_samp(dunedin_pace) AS s4 FROM cohort)
SELECT specimen_id,
  CASE WHEN s1 > 0 THEN (grim_age_accel - m1) / s1 END AS z_grim_age_accel,
  CASE WHEN s2 > 0 THEN (horvath13 - m2) / s2 END AS z_horvath13,
  CASE WHEN s3 > 0 THEN (horvath13_acce - m3) / s3 END AS z_horvath13_accel,
  CASE WHEN s4 > 0 THEN (dunedin_pace - m4) / s4 END AS z_dunedin_pace
FROM cohort, m"""

CLOCK_LONG_SQL = f"""WITH {_CHAIN}
SELECT specimen_id, ch_status, hiv_status, 'grim_age_accel' AS measure, grim_age_accel AS value FROM cohort
UNION ALL SELECT specimen_id, ch_status, hiv_status, 'horvath13', horvath13 FROM cohort
UNION ALL SELECT specimen_id, ch_status, hiv_status, 'horvath13_acce', horvath13_acce FROM cohort
UNION ALL SELECT specimen_id, ch_status, hiv_status, 'dunedin_pace', dunedin_pace FROM cohort"""

HIV_CH_CROSSTAB_SQL = f"""WITH {_CHAIN},
c AS (SELECT * FROM cohort WHERE hiv_status IS NOT NULL AND ch_status IS NOT NULL)
SELECT h.hiv_status, l.ch_status, CAST(count(c.specimen_id) AS BIGINT) AS n
FROM (SELECT DISTINCT hiv_status FROM c) h
CROSS JOIN (VALUES ('NO'), ('CH')) l(ch_status)
LEFT JOIN c ON c.hiv_status = h.hiv_status AND c.ch_status = l.ch_status
GROUP BY h.hiv_status, l.ch_status"""
