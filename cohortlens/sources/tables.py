"""Explicit schemas of the raw study tables and a reader that applies them.

Reading with a declared schema avoids a schema-inference pass over the files
and keeps column types stable when a spreadsheet export changes shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (

    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])

S, D, I, L, T = StringType(), DoubleType(), IntegerType(), LongType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "specimens": _schema(
        ("specimen_id", L), ("study_id", S), ("batch", S), ("chip_barcode", S),
        ("sample_id_from_ab", S), ("sample_id_for_chip", S), ("baseline_sample", I),
        ("hiv_status", S), ("sex", S), ("race", S), ("ethnicity", S), ("primary_site", S),
        ("tnm_stage", S), ("tx_summary", S), ("vital_status", I), ("dob", S),
        ("specimen_date", S), ("vital_status_date", S), ("treatment_date", S),
        ("specimen_to_surgery_lag", S), ("specimen_to_treatment_lag", S),
        ("specimen_tx_lag", D), ("age_at_specimen", D), ("age_at_diagnosis_corrected", D),
        ("grim_age_accel", D), ("horvath13", D), ("horvath13_acce", D), ("dunedin_pace", D),
        ("received_at", T), ("notes", S),
    ),
    "ch_calls": _schema(
        ("patient_id", S), ("mrn", D), ("ch", S), ("n_variants", I), ("max_vaf", D),
        ("top_gene", S), ("called_at", T),
    ),
    "id_crosswalk": _schema(
        ("pipeline_file_name", S), ("chip_barcode", S), ("batch", S),
        ("sample_id_from_anders", S), ("sample_id_fo_chip_from_du", S), ("newmrn", D),
        ("study_id_correct", S),
    ),
    "category_map": _schema(("variable", S), ("category", S), ("new_category", S)),
    "smoking_registry": _schema(
        ("patient_id", S), ("derived_tobacco_smoking_status_desc", S), ("abstracted_on", S),
        ("registry_site", S),
    ),
    "smoking_reports": _schema(
        ("report_id", L), ("source", S), ("mrn", S), ("patient_id", S),
        ("recently_reported_cigarette_smoking_sv2_desc", S), ("reported_at", T),
    ),
    "treatment_timing": _schema(("chip_barcode", S), ("treatment_status", S), ("reviewed_by", S)),
    "id_lists": _schema(("list_name", S), ("id_value", S), ("listed_at", T)),
}

STUDY_TABLES = list(SCHEMAS)

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (a parquet file or folder) with its declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)

class StudyTables:
    """Lazily read raw tables of one data folder, each read at most once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "StudyTables":
        """A copy whose table ``name`` is replaced, e.g. by a time slice."""
        out = StudyTables(self.spark, self.data_dir)
        out._cache = dict(self._cache)
        out._cache[name] = df
        return out

