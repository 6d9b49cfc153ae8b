"""Descriptive summaries: variable kinds, quantiles, level counts, missing counts.

Many variables are summarised in one pass by unpivoting them into long form
(variable, value) and grouping on the variable, so the number of scans does
not grow with the number of variables or strata.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from cohortlens.operators.counted import carried, number

CONTINUOUS, CATEGORICAL, DICHOTOMOUS = "continuous", "categorical", "dichotomous"
DISTINCT_LIMIT = 10


def variable_kinds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Classify columns as continuous, categorical or dichotomous.

    Dichotomous: non-NULL values exactly {0, 1}, or boolean.  Categorical:
    text or dates, numbers with fewer than ten distinct values, or no values
    at all.  Otherwise continuous.  One aggregate computes every column's
    exact distinct count and range.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    # exact distinct counts of all columns in one shuffle: distinct (variable, value)
    # pairs are combined map-side, then counted per variable
    long = long_values(df, [], columns, as_text=True).where(F.col("value").isNotNull())
    nd = long.select("variable", "value").distinct().groupBy("variable").agg(F.count(F.lit(1)).alias("nd"))
    nd_row = nd.groupBy().pivot("variable", list(columns)).agg(F.first("nd"))
    aggs = []
    for c in columns:
        if isinstance(fields[c], NumericType):
            aggs += [F.min(c).cast("double").alias(f"{c}__lo"), F.max(c).cast("double").alias(f"{c}__hi")]
    ranges = df.agg(*aggs) if aggs else df.sparkSession.range(1).drop("id")
    row = ranges.crossJoin(nd_row.select(*[F.coalesce(F.col(c), F.lit(0)).alias(f"{c}__nd") for c in columns]))
    items = []
    for c in columns:
        t = fields[c]
        nd = F.col(f"{c}__nd")
        if isinstance(t, BooleanType):
            kind = F.lit(DICHOTOMOUS)
        elif isinstance(t, NumericType):
            lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
            kind = (
                F.when((nd == 2) & (lo == 0) & (hi == 1), F.lit(DICHOTOMOUS))
                .when(nd < DISTINCT_LIMIT, F.lit(CATEGORICAL))
                .otherwise(F.lit(CONTINUOUS))
            )
        else:
            kind = F.lit(CATEGORICAL)
        items.append(F.struct(F.lit(c).alias("variable"), kind.alias("kind"), nd.cast("long").alias("n_distinct")))
    return row.select(F.explode(F.array(*items)).alias("k")).select("k.*")


def kinds_map(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Variable kinds as a small dict (one entry per column) for planning later jobs."""
    return {r["variable"]: r["kind"] for r in variable_kinds(df, columns).collect()}


def long_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], as_text: bool
) -> DataFrame:
    """Unpivot columns to (keys..., variable, value); text values when ``as_text``.

    Dates become ISO text, whole numbers their digits.  Counted rows stay counted.
    """
    items = []
    for c in columns:
        v = F.col(c)
        if as_text:
            dtype = df.schema[c].dataType
            v = F.date_format(v, "yyyy-MM-dd") if isinstance(dtype, (DateType, TimestampType)) else v.cast("string")
        else:
            v = v.cast("double")
        items.append(F.struct(F.lit(c).alias("variable"), v.alias("value")))
    kept = [*keys, *carried(df)]
    return df.select(*kept, F.explode(F.array(*items)).alias("__kv")).select(*kept, "__kv.variable", "__kv.value")


def ranked_values(long: DataFrame, keys: Sequence[str], value: str = "value", buckets: int = 64,
                  extra: Mapping[str, F.Column] | None = None) -> DataFrame:
    """Distinct values per key with their count and the number of smaller values.

    A two-level running sum: distinct values are first placed in buckets by
    approximate quantiles of those of their key, bucket totals give offsets, and the
    running sum runs only within one (key, bucket).  No window ever holds a
    whole key, so a variable with billions of distinct values is spread over
    many tasks.  ``extra`` adds per-value sums (e.g. counts per group).
    """
    keys = list(keys)
    base = long.where(F.col(value).isNotNull())
    aggs = [number(base).alias("cnt")]
    for name, expr in (extra or {}).items():
        aggs.append(F.sum(expr).alias(name))
    counts = base.groupBy(*keys, value).agg(*aggs)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(F.percentile_approx(value, probs, 10000).alias("__bounds"))
    counts = counts.join(bounds, keys).withColumn(
        "__bucket", F.size(F.filter("__bounds", lambda b: b < F.col(value)))
    ).drop("__bounds")
    totals = counts.groupBy(*keys, "__bucket").agg(F.sum("cnt").alias("__btot"))
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__offset", F.coalesce(F.sum("__btot").over(before), F.lit(0)))
    inside = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("__within", F.coalesce(F.sum("cnt").over(inside), F.lit(0)))
    ranked = ranked.join(totals.select(*keys, "__bucket", "__offset"), [*keys, "__bucket"])
    return ranked.withColumn("cum_before", F.col("__offset") + F.col("__within")).drop(
        "__bucket", "__offset", "__within"
    )


def quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
              names: Sequence[str] = ("q1", "median", "q3"), value: str = "value") -> DataFrame:
    """Type-7 quantiles (linear interpolation between order statistics) per key.

    Returns keys, n (non-NULL values), n_missing and one column per quantile.
    """
    keys = list(keys)
    ranked = ranked_values(long, keys, value)
    sizes = long.groupBy(*keys).agg(
        number(long, F.col(value).isNotNull()).alias("n"), number(long, F.col(value).isNull()).alias("n_missing")
    )
    joined = ranked.join(sizes.select(*keys, "n"), keys)
    aggs = []
    for p, name in zip(probs, names):
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n"))
        hit_lo = (F.col("cum_before") < lo) & (lo <= F.col("cum_before") + F.col("cnt"))
        hit_hi = (F.col("cum_before") < hi) & (hi <= F.col("cum_before") + F.col("cnt"))
        aggs += [
            F.max(F.when(hit_lo, F.col(value))).alias(f"{name}__lo"),
            F.max(F.when(hit_hi, F.col(value))).alias(f"{name}__hi"),
            F.first(h - lo).alias(f"{name}__frac"),
        ]
    q = joined.groupBy(*keys).agg(*aggs)
    out = sizes.join(q, keys, "left")
    cols = []
    for name in names:
        lo, hi, frac = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__frac")
        cols.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return out.select(*keys, F.col("n").cast("long"), F.col("n_missing").cast("long"), *cols)


def level_counts(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    declared: Mapping[str, Sequence[str]],
    positive_only: Sequence[str] = (),
) -> DataFrame:
    """Count and percent of each level of each categorical column per key.

    Declared levels always appear (zero counts included) and other values of
    those columns do not; undeclared columns show every value seen for that
    variable across all keys.  ``positive_only`` columns show only level '1'.
    The percent's denominator is the column's non-NULL rows within the key.
    """
    keys = list(keys)
    spark = df.sparkSession
    long = long_values(df, keys, columns, as_text=True)
    counts = long.where(F.col("value").isNotNull()).groupBy(*keys, "variable", F.col("value").alias("level")).agg(
        number(long).alias("n")
    )
    denom = counts.groupBy(*keys, "variable").agg(F.sum("n").alias("__nonnull"))
    decl_rows = [(c, lv) for c in columns if c in declared for lv in declared[c]]
    decl = spark.createDataFrame(decl_rows or [("", "")], "variable string, level string")
    seen = counts.where(~F.col("variable").isin(list(declared))).select("variable", "level").distinct()
    levels = seen.unionByName(F.broadcast(decl).where(F.col("variable") != ""))
    if positive_only:
        levels = levels.where(~F.col("variable").isin(list(positive_only)) | (F.col("level") == "1"))
    key_values = df.select(*keys).distinct() if keys else None
    grid = levels.crossJoin(key_values) if keys else levels
    out = grid.join(counts, [*keys, "variable", "level"], "left").join(denom, [*keys, "variable"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    pct = F.when(F.col("__nonnull") > 0, F.lit(100.0) * n / F.col("__nonnull"))
    return out.select(*keys, "variable", "level", n.alias("n"), pct.alias("pct"))


def missing_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """NULL count of each column per key, with the key's row count."""
    keys = list(keys)
    aggs = [number(df).alias("n_rows")] + [number(df, F.col(c).isNull()).alias(f"{c}") for c in columns]
    wide = df.groupBy(*keys).agg(*aggs)
    return wide.unpivot([*keys, "n_rows"], list(columns), "variable", "n_missing").select(
        *keys, "variable", F.col("n_missing").cast("long"), F.col("n_rows").cast("long")
    )


def boxplot_stats(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per key."""
    keys = list(keys)
    q = quantiles(long, keys, value=value).where(F.col("n") > 0)
    fences = q.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    ).withColumns({
        "__lo": F.col("q1") - 1.5 * F.col("iqr"),
        "__hi": F.col("q3") + 1.5 * F.col("iqr"),
    })
    vals = long.where(F.col(value).isNotNull()).join(fences.select(*keys, "__lo", "__hi"), keys)
    ext = vals.groupBy(*keys).agg(
        F.min(F.when(F.col(value) >= F.col("__lo"), F.col(value))).alias("lower_whisker"),
        F.max(F.when(F.col(value) <= F.col("__hi"), F.col(value))).alias("upper_whisker"),
        number(vals, (F.col(value) < F.col("__lo")) | (F.col(value) > F.col("__hi"))).alias("n_outliers"),
    )
    return fences.join(ext, keys).select(
        *keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("long"),
    )




def merge_side_by_side(
    tables: Mapping[str, DataFrame], keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Put result tables side by side, aligned on ``keys`` (e.g. variable, level).

    Each table is tagged with its spanner name, the tags are stacked, and one
    grouped pivot gives columns ``<spanner>__<value>``; rows missing from a
    table get NULLs in its columns.
    """
    keys, values = list(keys), list(values)
    tagged = None
    for tag, df in tables.items():
        part = df.select(*keys, *values, F.lit(tag).alias("__spanner"))
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = [F.first(v, ignorenulls=True).alias(v) for v in values]
    wide = tagged.groupBy(*keys).pivot("__spanner", list(tables)).agg(*aggs)
    if len(values) == 1:
        wide = wide.select(*keys, *[F.col(t).alias(f"{t}__{values[0]}") for t in tables])
    else:
        wide = wide.select(*keys, *[F.col(f"{t}_{v}").alias(f"{t}__{v}") for t in tables for v in values])
    return wide
