"""Prepare a training corpus: filter, deduplicate, mix and pack the table of documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import line_runs, mixing, near_duplicates, packing, quality_rules
from cohortlens.llm.graph import written


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages from before; those of which nothing is left go."""
    cut = line_runs.drop_repeated_runs(spark, docs)
    return cut.where(F.col("text").rlike(line_runs.WORD)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(spark, docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that languages come to their target shares."""
    return mixing.mix_documents(spark, docs, mixing.labelled_languages(docs), mixing.LANGUAGE_TARGETS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [("quality", quality), ("lines", lines), ("duplicates", duplicates), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
