"""Shared pieces of the batched model fitters.

Many models (or constrained refits) are fitted together: their current
coefficient vectors form a small "units" table (one row per unit, sized by the
number of formulas, never by the data), broadcast-joined to the stacked
design rows, and one grouped aggregate per Newton step returns each unit's
gradient and information.  Only those O(p^2) numbers per unit reach the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.counted import COPIES, number
from cohortlens.session import fresh_path


def units_frame(
    spark: SparkSession, units: Mapping[str, tuple[str, np.ndarray]], n_coef: int
) -> DataFrame:
    """(unit, model, b0 .. b{n-1}) rows for the current coefficient vectors."""
    rows = [(u, m, *[float(x) for x in beta]) for u, (m, beta) in units.items()]
    schema = "unit string, model string, " + ", ".join(f"b{i} double" for i in range(n_coef))
    return spark.createDataFrame(rows, schema)


def counted_patterns(stacked: DataFrame) -> DataFrame:
    """Distinct rows with ``rows``, how many subjects share each.

    Models of categories and whole years have few patterns, however many subjects there are, so
    every further pass over the data is short.
    """
    return stacked.groupBy(*[c for c in stacked.columns if c != COPIES]).agg(number(stacked).alias("rows"))


def for_many_passes(stacked: DataFrame, *keys: str) -> DataFrame:
    """Counted patterns, stored and cached for a fit, with equal ``keys`` lying together.

    They belong to a session of their own without adaptive execution: it plans the many sums
    of a pass anew after every stage, which takes longer than the pass itself.
    """
    spark = stacked.sparkSession
    path = fresh_path(spark, "patterns")
    counted_patterns(stacked).write.parquet(path)
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session.read.parquet(path).repartition(*keys).persist(StorageLevel.MEMORY_AND_DISK)


def pair_index(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i, n)]


def unpack_symmetric(values: list[float], n: int) -> np.ndarray:
    m = np.zeros((n, n))
    for (i, j), v in zip(pair_index(n), values):
        m[i, j] = m[j, i] = v
    return m


def aliased_columns(gram: np.ndarray, idx: list[int], tol: float = 1e-7) -> list[int]:
    """Columns (in order) that are linear combinations of earlier kept columns.

    A sequential residual check on a Gram-type matrix, as a pivoting QR
    would drop them: a later column whose residual variance after the kept
    ones is below ``tol`` of its own is aliased.
    """
    kept: list[int] = []
    dropped: list[int] = []
    for k in idx:
        own = gram[k, k]
        if own <= 0 or not np.isfinite(own):
            dropped.append(k)
            continue
        if kept:
            sub = gram[np.ix_(kept, kept)]
            cross = gram[kept, k]
            try:
                resid = own - cross @ np.linalg.solve(sub, cross)
            except np.linalg.LinAlgError:
                resid = 0.0
        else:
            resid = own
        if resid <= tol * own:
            dropped.append(k)
        else:
            kept.append(k)
    return dropped


def safe_inverse(m: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.inv(m)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(m)
