"""CH calls identified as they arrive: a stream-static join with the crosswalk.

The file sink and the checkpoint together make the output exactly-once:
after a stop, the query resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.parse import whole_number_text
from cohortlens.functions.recode import LEVELS, declare_levels
from cohortlens.sources.tables import SCHEMAS

OUTPUT_COLUMNS = ["mrn", "patient_id", "batch", "chip_barcode", "study_id_correct", "ch_status"]


def identify(calls: DataFrame, crosswalk: DataFrame) -> DataFrame:
    xw = crosswalk.where(F.col("newmrn").isNotNull())
    j = calls.join(xw, (calls["mrn"] == xw["newmrn"]) & (calls["patient_id"] == xw["pipeline_file_name"]))
    return j.select(
        whole_number_text(calls["mrn"]).alias("mrn"), calls["patient_id"], xw["batch"], xw["chip_barcode"],
        xw["study_id_correct"], declare_levels(calls["ch"], LEVELS["ch_status"]).alias("ch_status"),
    )


def run_calls_stream(
    spark: SparkSession, source_dir: str, crosswalk: DataFrame, sink_path: str, checkpoint_path: str,
    files_per_batch: int = 1,
) -> None:
    """Identify every call file now in ``source_dir`` and stop; rerun later to resume."""
    calls = (
        spark.readStream.schema(SCHEMAS["ch_calls"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )
    query = (
        identify(calls, crosswalk).writeStream.format("parquet").option("path", sink_path)
        .option("checkpointLocation", checkpoint_path).outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_identified(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*OUTPUT_COLUMNS)
