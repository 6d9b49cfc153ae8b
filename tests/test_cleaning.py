"""The cleaning and cohort jobs agree with their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from cohortlens.plans import cleaning, cleaning_sql, cohort
from tests.helpers import assert_same, duck

CASES = [
    (cleaning.specimen_ingest, cleaning_sql.SPECIMEN_INGEST_SQL),
    (cleaning.exclude_listed_specimens, cleaning_sql.EXCLUDE_LISTED_SPECIMENS_SQL),
    (cleaning.calls_identified, cleaning_sql.CALLS_IDENTIFIED_SQL),
    (cleaning.specimen_ch_link, cleaning_sql.SPECIMEN_CH_LINK_SQL),
    (cleaning.specimens_per_patient, cleaning_sql.SPECIMENS_PER_PATIENT_SQL),
    (cleaning.treatment_corrections, cleaning_sql.TREATMENT_CORRECTIONS_SQL),
    (cleaning.follow_up_endpoint, cleaning_sql.FOLLOW_UP_ENDPOINT_SQL),
    (cleaning.registry_smoking_first, cleaning_sql.REGISTRY_SMOKING_FIRST_SQL),
    (cleaning.smoking_merge, cleaning_sql.SMOKING_MERGE_SQL),
    (cleaning.dictionary_recode, cleaning_sql.DICTIONARY_RECODE_SQL),
    (cleaning.tx_summary_collapse, cleaning_sql.TX_SUMMARY_COLLAPSE_SQL),
    (cleaning.site_stage_classify, cleaning_sql.SITE_STAGE_CLASSIFY_SQL),
    (cohort.baseline_cohort, cleaning_sql.BASELINE_COHORT_SQL),
    (cohort.cohort_zscores, cleaning_sql.COHORT_ZSCORES_SQL),
    (cohort.clock_long, cleaning_sql.CLOCK_LONG_SQL),
    (cohort.hiv_ch_crosstab, cleaning_sql.HIV_CH_CROSSTAB_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_rows(spark, data_root, job, sql):
    import os

    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), sql)
