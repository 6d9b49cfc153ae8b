"""Cohort rules: per-patient group sizes, baseline selection and z-scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.counted import COPIES, copies


def group_sizes(df: DataFrame, key: str, count_col: str = "n_rows") -> DataFrame:
    """Rows per key value, all NULL keys forming one group (partial aggregate)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def baseline_rows(df: DataFrame, key: str, flag: str, size: str | None = None) -> DataFrame:
    """Keep rows flagged 1, plus rows flagged 2 that are their group's only row.

    Groups are the key values, with every NULL key forming one group.  A
    group may keep several rows or none; nothing else is deduplicated.

    Group sizes come from an aggregate rather than a window, so a key holding
    a large share of the rows never lands in one task: the flag-2 rows are
    semi-joined to the keys of size one, and the NULL-key group is resolved
    with a one-row aggregate.  A table that already holds each group's size in
    a column ``size`` is only filtered.
    """
    if size is not None:
        return df.where((F.col(flag) == 1) | ((F.col(flag) == 2) & (F.col(size) == 1)))
    sizes = group_sizes(df, key, "__n")
    single = sizes.where((F.col("__n") == 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("__single_key")
    )
    null_single = sizes.where(F.col(key).isNull()).select((F.col("__n") == 1).alias("__null_single"))

    ones = df.where(F.col(flag) == 1)
    twos = df.where((F.col(flag) == 2) & F.col(key).isNotNull())
    twos = twos.join(single, twos[key] == single["__single_key"], "left_semi")
    null_twos = (
        df.where((F.col(flag) == 2) & F.col(key).isNull())
        .crossJoin(F.broadcast(null_single))
        .where(F.col("__null_single"))
        .drop("__null_single")
    )
    return ones.unionByName(twos).unionByName(null_twos)


def _counted_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the mean ``__m_`` and sample SD ``__s_`` of each column of a counted table."""
    known = {c: F.when(F.col(c).isNotNull(), copies(df)) for c in columns}
    means = df.agg(*[(F.sum(F.col(c) * n) / F.sum(n)).alias(f"__m_{c}") for c, n in known.items()])

    def deviation(c: str) -> Column:
        squares = F.sum(F.pow(F.col(c) - F.col(f"__m_{c}"), 2) * known[c])
        n = F.sum(known[c])
        # a rounded mean must not give equal values a deviation
        return F.when(F.min(c) == F.max(c), F.when(n > 1, 0.0)).otherwise(F.sqrt(squares / (n - 1)))

    deviations = df.crossJoin(F.broadcast(means)).agg(*[deviation(c).alias(f"__s_{c}") for c in columns])
    return means.crossJoin(deviations)  # one row each


def zscores(df: DataFrame, columns: Mapping[str, str], over: DataFrame | None = None) -> DataFrame:
    """Standardise columns by their mean and sample SD over all rows, or over the rows of ``over``.

    ``columns`` maps input to output names.  NULLs are skipped in the moments
    and stay NULL; a zero or undefined SD gives NULL for the whole column.
    The moments are partial aggregates, attached by a broadcast one-row
    join, so no window runs over the unpartitioned table.
    """
    over = df if over is None else over
    moments = _counted_moments(over, list(columns)) if COPIES in over.columns else over.agg(
        *[f(src).alias(f"__{k}_{src}") for src in columns for k, f in (("m", F.avg), ("s", F.stddev_samp))])
    out = df.crossJoin(F.broadcast(moments))
    for src, dst in columns.items():
        s = F.col(f"__s_{src}")
        z = F.when((s > 0) & ~F.isnan(s), (F.col(src) - F.col(f"__m_{src}")) / s)
        out = out.withColumn(dst, z)
    return out.drop(*[f"__{k}_{src}" for src in columns for k in ("m", "s")])
