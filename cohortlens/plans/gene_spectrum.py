"""Which genes carry clonal haematopoiesis, by HIV status."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.parse import nan_to_null
from cohortlens.operators.compare import two_row_test
from cohortlens.operators.counted import copies, number
from cohortlens.plans.cohort import CALLED_COLUMNS, counted_baseline
from cohortlens.sources.tables import StudyTables

HIV_GROUPS = ("negative", "positive")


def _gene_test(negative: pd.Series, positive: pd.Series, all_negative: pd.Series, all_positive: pd.Series) -> pd.DataFrame:
    out = []
    for a, b, x, y in zip(negative, positive, all_negative, all_positive):
        table = np.array([[a, b], [x - a, y - b]])
        out.append(two_row_test(table) if table.sum(axis=0).all() and table.sum(axis=1).all() else (None, None))
    return pd.DataFrame(out, columns=["test", "p_value"])


def gene_spectrum(rows: DataFrame) -> DataFrame:
    """Per gene and HIV group: rows, their share of the group and the median clone size.

    ``rows`` hold ``hiv_status``, ``top_gene`` and ``max_vaf`` of patients with CH; a NULL
    gene is a gene of its own.  The test compares the gene with all others by HIV status.
    """
    known = rows.where(F.col("hiv_status").isin(*HIV_GROUPS)).withColumn("max_vaf", nan_to_null("max_vaf"))
    member = {g: F.col("hiv_status") == g for g in HIV_GROUPS} | {"overall": F.lit(True)}
    genes = known.groupBy(F.col("top_gene").alias("gene")).agg(
        *[number(known, m).alias(f"n_{g}") for g, m in member.items()],
        *[F.percentile(F.when(m, F.col("max_vaf")), 0.5, copies(known)).alias(f"vaf_{g}") for g, m in member.items()],
    )
    totals = known.agg(*[number(known, m).alias(f"all_{g}") for g, m in member.items()])
    both = genes.crossJoin(F.broadcast(totals))  # one row of totals
    gene_test = F.pandas_udf(_gene_test, "test string, p_value double")
    tested = both.withColumn("t", gene_test("n_negative", "n_positive", "all_negative", "all_positive"))
    cells = [
        F.struct(
            F.lit(g).alias("grp"), F.col(f"n_{g}").alias("n"),
            F.when(F.col(f"all_{g}") > 0, 100.0 * F.col(f"n_{g}") / F.col(f"all_{g}")).alias("pct"),
            F.col(f"vaf_{g}").alias("median_vaf"),
        )
        for g in member
    ]
    return tested.select("gene", "t", F.inline(F.array(*cells))).select("gene", "grp", "n", "pct", "median_vaf", "t.test", "t.p_value")


def ch_gene_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes of the baseline cohort's CH patients by HIV status, with clone sizes and a test per gene."""
    rows = counted_baseline(StudyTables(spark, data_dir), ["hiv_status", "ch_status", *CALLED_COLUMNS])
    return gene_spectrum(rows.where(F.col("ch_status") == "CH"))
