"""The study's descriptive tables and group comparisons over the baseline cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.recode import LEVELS, SITE_GROUPS
from cohortlens.operators import compare as C
from cohortlens.operators import describe as D
from cohortlens.operators.counted import COPIES
from cohortlens.plans.cleaning import CLOCK_COLUMNS, HAS_MRN, LAG_COLUMNS
from cohortlens.plans.cohort import ZSCORE_COLUMNS, counted_cohort, persisted

# Variables of the study's descriptive tables, in table order.
TABLE_VARIABLES = [
    "age_at_diagnosis_corrected", "age_at_specimen", "hiv_status", *CLOCK_COLUMNS, *ZSCORE_COLUMNS,
    "new_race", "new_ethnicity", "sex", "new_tnm_stage", "clinical_stage", "vital_status",
    "tx_summary", "tx_group", "treatment_status", *LAG_COLUMNS, "specimen_tx_lag",
    "new_primary_site", "site", "smoking",
]
OVERALL = "overall"
# Clinical stages have an order for the models, but tables list only those that occur.
TABLE_LEVELS = {c: levels for c, levels in LEVELS.items() if c != "clinical_stage"}


def _kind_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (HAS_MRN, COPIES)]


def _stored_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds and distinct counts of every analysis variable, computed once per cohort."""
    scored = counted_cohort(spark, data_dir)
    return persisted(spark, data_dir, "kinds", lambda: D.variable_kinds(scored, _kind_columns(scored)))


def cohort_kinds(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Kinds of every analysis variable of the scored cohort (a dict of a few dozen entries)."""
    return {r["variable"]: r["kind"] for r in _stored_kinds(spark, data_dir).collect()}


def variable_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous, categorical or dichotomous kind of each analysis variable."""
    return _stored_kinds(spark, data_dir).where("variable != 'tx_group'")


def continuous_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each continuous analysis variable over the cohort."""
    scored = counted_cohort(spark, data_dir)
    kinds = cohort_kinds(spark, data_dir)
    cols = [c for c in _kind_columns(scored.drop("tx_group")) if kinds[c] == D.CONTINUOUS]
    long = D.long_values(scored, [], cols, as_text=False)
    return D.quantiles(long, ["variable"])


def _categorical_columns(kinds: dict[str, str], columns: Sequence[str]) -> tuple[list[str], list[str]]:
    cats = [c for c in columns if kinds.get(c) in (D.CATEGORICAL, D.DICHOTOMOUS)]
    return cats, [c for c in cats if kinds[c] == D.DICHOTOMOUS]


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of each level of each categorical variable, empty declared levels included."""
    scored = counted_cohort(spark, data_dir)
    kinds = cohort_kinds(spark, data_dir)
    cats, dich = _categorical_columns(kinds, [c for c in _kind_columns(scored) if c not in ZSCORE_COLUMNS])
    return D.level_counts(scored, [], cats, TABLE_LEVELS, positive_only=dich)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per analysis variable, listed where there are any."""
    scored = counted_cohort(spark, data_dir).drop("tx_group").withColumn("mrn", F.when(F.col(HAS_MRN), True))
    cols = ["mrn", *_kind_columns(scored.drop("mrn"))]
    return D.missing_counts(scored, [], cols).where(F.col("n_missing") > 0)


# ------------------------------------------------------------------ tests
def compare_groups_frame(
    df: DataFrame,
    group: str,
    variables: Sequence[str],
    kinds: dict[str, str],
    strata: Sequence[str] = (),
    group_order: Sequence[str] | None = None,
) -> DataFrame:
    """The fitting test per (stratum, variable): rank tests or chi-square / Fisher."""
    strata = list(strata)
    conts = [v for v in variables if kinds.get(v) == D.CONTINUOUS]
    cats = [v for v in variables if kinds.get(v) != D.CONTINUOUS]
    parts = []
    if cats:
        cat = C.categorical_tests(df, strata, group, cats)
        parts.append(cat.select(*strata, "variable", "test", C.choose_categorical_p(cat).alias("p_value")))
    if conts:
        rk = C.rank_tests(df, strata, group, conts, group_order)
        p = F.when(F.col("test") == "wilcoxon", F.col("rank_sum_p")).otherwise(F.col("kruskal_p"))
        parts.append(rk.select(*strata, "variable", "test", p.alias("p_value")))
    out = parts[0]
    for nxt in parts[1:]:
        out = out.unionByName(nxt)
    return out.withColumn("significant", F.col("p_value") < 0.05)


def compare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test of each table variable against CH status, with significance at 0.05."""
    df = counted_cohort(spark, data_dir).where(F.col("ch_status").isNotNull())
    kinds = cohort_kinds(spark, data_dir)
    return compare_groups_frame(df, "ch_status", TABLE_VARIABLES, kinds, group_order=LEVELS["ch_status"])


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square of CH status against each categorical table variable."""
    df = counted_cohort(spark, data_dir).where(F.col("ch_status").isNotNull())
    kinds = cohort_kinds(spark, data_dir)
    cats = [v for v in TABLE_VARIABLES if kinds[v] != D.CONTINUOUS]
    return C.categorical_tests(df, [], "ch_status", cats, fisher="never").select(
        "variable", "n", "statistic", "df", "p_value", "min_expected"
    )


def _site_strata(df: DataFrame) -> DataFrame:
    """Rows once per site group they belong to and once under 'all'."""
    site = F.when(F.col("new_primary_site").isin(SITE_GROUPS), F.col("new_primary_site"))
    return df.select(
        "*", F.explode(F.array_compact(F.array(site, F.lit("all")))).alias("stratum")
    )


def fisher_exact_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher exact test of HIV status against CH status in each site group and overall."""
    df = _site_strata(counted_cohort(spark, data_dir))
    t = C.categorical_tests(df, ["stratum"], "hiv_status", ["ch_status"], fisher="always", spread_limit=None)
    return t.select("stratum", "n", F.col("fisher_p_value").alias("p_value"))


def rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilcoxon rank-sum test of each continuous table variable between CH groups."""
    df = counted_cohort(spark, data_dir).where(F.col("ch_status").isin(LEVELS["ch_status"]))
    kinds = cohort_kinds(spark, data_dir)
    conts = [v for v in TABLE_VARIABLES if kinds[v] == D.CONTINUOUS]
    rk = C.rank_tests(df, [], "ch_status", conts, LEVELS["ch_status"])
    return rk.select("variable", "n1", "n2", "w", F.col("rank_sum_p").alias("p_value"))


def kruskal_wallis_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of each continuous table variable across tumour site groups."""
    df = counted_cohort(spark, data_dir)
    kinds = cohort_kinds(spark, data_dir)
    conts = [v for v in TABLE_VARIABLES if kinds[v] == D.CONTINUOUS]
    rk = C.rank_tests(df, [], "new_primary_site", conts)
    ok = F.col("n_groups") >= 2
    return rk.select(
        "variable", "n", "n_groups",
        F.when(ok, F.col("statistic")).alias("statistic"),
        "df",
        F.when(ok, F.col("kruskal_p")).alias("p_value"),
    )


def clock_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum tests of every clock measure and z-score by CH and by HIV status."""
    scored = counted_cohort(spark, data_dir)
    prefixes = ("grim", "horvath", "dunedin", "z_")
    measures = list(dict.fromkeys(c for c in scored.columns if c.lower().startswith(prefixes)))
    parts = []
    for grouping, col in (("ch", "ch_status"), ("hiv", "hiv_status")):
        df = scored.where(F.col(col).isin(LEVELS[col]))
        rk = C.rank_tests(df, [], col, measures, LEVELS[col])
        parts.append(rk.select(F.lit(grouping).alias("grouping"), F.col("variable").alias("measure"),
                               "n1", "n2", "w", F.col("rank_sum_p").alias("p_value")))
    return parts[0].unionByName(parts[1])


def clock_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each clock and z-score by CH status and by HIV status."""
    scored = counted_cohort(spark, data_dir)
    measures = [*CLOCK_COLUMNS, *ZSCORE_COLUMNS]
    parts = []
    for grouping, col in (("ch_status", "ch_status"), ("hiv_status", "hiv_status")):
        long = D.long_values(scored.where(F.col(col).isNotNull()), [col], measures, as_text=False)
        parts.append(long.select(F.lit(grouping).alias("grouping"), F.col(col).alias("grp"),
                                 F.col("variable").alias("measure"), "value", COPIES))
    long = parts[0].unionByName(parts[1])
    box = D.boxplot_stats(long, ["measure", "grouping", "grp"])
    return box.select("measure", "grouping", "grp", "n", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "n_outliers")


# ------------------------------------------------------------------ tables
def grouped_table(
    df: DataFrame,
    group: str,
    variables: Sequence[str],
    kinds: dict[str, str],
    strata: Sequence[str] = (),
    group_order: Sequence[str] | None = None,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """A descriptive table by group with an overall column and a test per variable.

    Each row appears once under its group and once under 'overall', so one
    aggregate per statistic yields every column of the table.
    """
    strata = list(strata)
    rows = df.where(F.col(group).isNotNull())
    if groups is not None:
        rows = rows.where(F.col(group).isin(list(groups)))
    tagged = rows.select(
        "*", F.explode(F.array(F.col(group).cast("string"), F.lit(OVERALL))).alias("grp")
    )
    keys = [*strata, "grp"]
    conts = [v for v in variables if kinds.get(v) == D.CONTINUOUS]
    cats = [v for v in variables if kinds.get(v) != D.CONTINUOUS]
    dich = [v for v in cats if kinds.get(v) == D.DICHOTOMOUS]
    parts = []
    if cats:
        lc = D.level_counts(tagged, keys, cats, TABLE_LEVELS, positive_only=dich)
        parts.append(lc.select(*strata, "variable", "level", "grp", "n", "pct",
                               *[F.lit(None).cast("double").alias(c) for c in ("q1", "median", "q3")]))
    if conts:
        q = D.quantiles(D.long_values(tagged, keys, conts, as_text=False), [*keys, "variable"])
        parts.append(q.select(*strata, "variable", F.lit(None).cast("string").alias("level"), "grp", "n",
                              F.lit(None).cast("double").alias("pct"), "q1", "median", "q3"))
    miss = D.missing_counts(tagged, keys, list(variables)).where(F.col("n_missing") > 0)
    parts.append(miss.select(*strata, "variable", F.lit("(missing)").alias("level"), "grp",
                             F.col("n_missing").alias("n"), F.lit(None).cast("double").alias("pct"),
                             *[F.lit(None).cast("double").alias(c) for c in ("q1", "median", "q3")]))
    table = parts[0]
    for nxt in parts[1:]:
        table = table.unionByName(nxt)
    tests = compare_groups_frame(rows, group, variables, kinds, strata, group_order)
    return table.join(tests, [*strata, "variable"], "left")


def table1_by_ch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All study variables by CH status, with an overall column and tests."""
    df = counted_cohort(spark, data_dir)
    kinds = cohort_kinds(spark, data_dir)
    return grouped_table(df, "ch_status", TABLE_VARIABLES, kinds, group_order=LEVELS["ch_status"])


def table3_by_hiv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All study variables by HIV status text, with an overall column and tests."""
    df = counted_cohort(spark, data_dir)
    kinds = cohort_kinds(spark, data_dir)
    variables = ["ch_status" if v == "hiv_status" else v for v in TABLE_VARIABLES]
    return grouped_table(df, "hiv_status", variables, kinds, group_order=LEVELS["hiv_status"])


def site_by_hiv_within_ch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumour site group by HIV status within CH and within non-CH patients."""
    df = counted_cohort(spark, data_dir)
    stratum = F.when(F.col("ch_status") == "CH", "CH").when(F.col("ch_status") == "NO", "No CH")
    df = df.withColumn("stratum", stratum).where(F.col("stratum").isNotNull())
    kinds = {"new_primary_site": D.CATEGORICAL}
    t = grouped_table(df, "hiv_status", ["new_primary_site"], kinds, ["stratum"])
    t = t.where(F.col("level") != "(missing)")
    # a level seen in either stratum appears in both
    levels = t.select("level").distinct()
    cells = t.select("stratum", "grp").distinct().crossJoin(levels)
    tests = t.select("stratum", "test", "p_value").distinct()
    full = cells.join(t.select("stratum", "grp", "level", "n", "pct"), ["stratum", "grp", "level"], "left")
    return full.join(tests, "stratum", "left").select(
        "stratum", "level", "grp", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("pct", F.when(F.col("n").isNull(), F.lit(0.0))).alias("pct"), "test", "p_value",
    )


def ch_by_primary_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """CH status across tumour site groups, with an overall column and a test."""
    df = counted_cohort(spark, data_dir).where(F.col("new_primary_site").isNotNull())
    kinds = {"ch_status": D.CATEGORICAL}
    t = grouped_table(df, "new_primary_site", ["ch_status"], kinds)
    return t.where(F.col("level") != "(missing)").select("level", "grp", "n", "pct", "test", "p_value")


def site_stratified_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """CH status by HIV status within each of the seven tumour site groups."""
    df = counted_cohort(spark, data_dir).where(F.col("new_primary_site").isin(SITE_GROUPS))
    df = df.withColumn("site", F.col("new_primary_site"))
    kinds = {"ch_status": D.CATEGORICAL}
    t = grouped_table(df, "hiv_status", ["ch_status"], kinds, ["site"])
    return t.where(F.col("level") != "(missing)").select("site", "level", "grp", "n", "pct", "test", "p_value")
