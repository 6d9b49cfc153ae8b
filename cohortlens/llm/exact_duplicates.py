"""Find documents with identical text in a stream of files.

The stream keeps one state row per digest, on disk and without expiry: the largest
document id seen, where that document's content lies (file and row), and how many
documents had the digest.  New files only update it; a stopped run resumes from its
checkpoint.  Documents whose digest was met more than once are then compared with the
located content byte by byte, so a digest alone never drops a document.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.graph import written
from cohortlens.session import fresh_path

#: State on disk, without space set aside for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _located(docs: DataFrame, id_column: str, text_column: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.struct(F.col(id_column).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"),
                       text.alias("text"), digest(text).alias("digest"))


def follow_digests(
    spark: SparkSession, source: str, state: str, id_column: str = "doc_id", text_column: str = "text",
    digest: Callable[[Column], Column] = sha256, files_at_once: int = 1000,
) -> DataFrame:
    """Take in the parquet files under ``source`` that ``state`` hasn't seen; return (digest, last, copies).

    ``state`` is a folder on shared storage that holds the checkpoint and a log of changed
    groups.  A batch that is repeated after a failure replaces its own log entry.
    """
    log = os.path.join(state, "groups")
    pattern = f"{source[:-1]}[{source[-1]}]"  # unlike a plain path, a pattern may also be a single file
    stream = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", files_at_once).parquet(pattern)
    groups = _located(stream, id_column, text_column, digest).groupBy("digest").agg(F.max("at").alias("last"), F.count("*").alias("copies"))
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        writer = groups.writeStream.outputMode("update").option("checkpointLocation", os.path.join(state, "checkpoint")).trigger(availableNow=True)
        writer.foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{log}/batch={n}")).start().awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    changes = spark.read.schema(groups.schema).parquet(log)
    return changes.groupBy("digest").agg(F.max(F.struct("copies", "last")).alias("now")).select("digest", "now.last", "now.copies")


def exact_duplicates(
    spark: SparkSession, source: str, state: str | None = None, id_column: str = "doc_id", text_column: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row under ``source``.

    Texts are equal when their bytes are; null counts as empty.  Of equal texts the row
    with the largest id stays; of rows that repeat this id too, the last one by file and
    place.  Other columns are not read.  An empty table gives an empty result.
    """
    groups = follow_digests(spark, source, state or fresh_path(spark, "digest-state"), id_column, text_column, digest)
    rows = _located(spark.read.parquet(source), id_column, text_column, digest)
    rows = rows.join(groups.hint("shuffle_hash"), "digest")
    rows = rows.select("at", "digest", "last", "copies", sha256(F.col("text")).alias("text_sha256"), F.when(F.col("copies") > 1, F.col("text")).alias("text"))
    rows = written(spark, rows, "digest-hits")

    hits = rows.where("copies > 1")
    content = hits.where(F.col("at") == F.col("last")).select("digest", F.col("text").alias("content"))
    odd = written(spark, hits.join(content, "digest").where("text != content").select("digest").distinct(), "digest-collisions")
    plain = rows.select("at", "last", "copies", "text_sha256")
    if not odd.isEmpty():
        clash = hits.join(odd, "digest", "left_semi").select("at", "text", "text_sha256")
        own = clash.groupBy("text").agg(F.max("at").alias("last"), F.count("*").alias("copies"))
        plain = rows.join(odd, "digest", "left_anti").select(*plain.columns).union(clash.join(own, "text").select(*plain.columns))
    return plain.select(F.col("at.id").alias(id_column), F.col("last.id").alias("keep_id"), F.col("copies").alias("group_size"),
                        (F.col("at") == F.col("last")).alias("kept"), "text_sha256")


def duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates(spark, os.path.join(sf_dir, "documents.parquet"))
