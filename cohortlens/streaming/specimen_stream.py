"""Specimens ingested as they arrive at the lab, exactly once and without losing late rows.

Each arriving row gets a hash key of the whole raw row; streaming
deduplication on that key keeps every key seen in the query's state store
(checkpointed with the query), so a repeat arriving in any later
micro-batch is dropped, and no watermark is set, so a row arriving years
late is still kept.  The file sink and the checkpoint make the appends
exactly-once across stops and restarts.  On a cluster, use the RocksDB
state store provider so the key state lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.cleaning import typed_specimen_columns
from cohortlens.sources.tables import SCHEMAS

STREAM_COLUMNS = [
    "specimen_id", "study_id", "batch", "chip_barcode", "specimen_date", "vital_status_date", "os_event",
    "received_at",
]


def row_key(columns: list[str]) -> F.Column:
    """A hash key of a whole raw row; NULL is encoded distinctly from any text."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def deduplicated_specimens(stream: DataFrame) -> DataFrame:
    """Typed specimen rows, each distinct raw row once across the whole stream."""
    raw_cols = [f.name for f in SCHEMAS["specimens"].fields]
    keyed = stream.withColumn("row_key", row_key(raw_cols)).dropDuplicates(["row_key"])
    return typed_specimen_columns(keyed).select(*STREAM_COLUMNS, "row_key")


def run_specimen_stream(
    spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str, files_per_batch: int = 1000
) -> None:
    """Process every file now in ``source_dir`` and stop; rerun later to resume.

    Each batch stores the state of all tasks anew, so a batch takes in many files.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["specimens"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        deduplicated_specimens(stream).writeStream.format("parquet").option("path", sink_path)
        .option("checkpointLocation", checkpoint_path).outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_specimen_table(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*STREAM_COLUMNS)
