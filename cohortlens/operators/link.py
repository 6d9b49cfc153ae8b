"""Record linkage: exclusion lists, keyed and routed joins, merges and patches.

All joins are equi-joins that Catalyst plans as hash or sort-merge joins; with
adaptive execution on, a side that proves small at run time is broadcast.
Only tables with a promised fixed size (the category dictionary) are
broadcast by hint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.counted import COPIES


def key_condition(
    left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], nulls_match: bool
) -> Column:
    """Conjunction of key equalities; ``nulls_match`` makes NULL equal NULL."""
    conds = []
    for lc, rc in pairs:
        a, b = left[lc], right[rc]
        conds.append(a.eqNullSafe(b) if nulls_match else a == b)
    return reduce(lambda x, y: x & y, conds)


def spread_missing(key: str, by: str, parts: int = 1000) -> Column:
    """A text key for the left side of a left join, in which missing values differ from row to row.

    A missing key matches nothing, but as one value all its rows would land in one task.  The
    zero character at the start keeps the replacements apart from every real key.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\0"), F.pmod(F.xxhash64(by), F.lit(parts)).cast("string")))


def exclude_ids(df: DataFrame, id_col: str, ids: DataFrame, ids_col: str) -> DataFrame:
    """Drop rows whose id is listed; rows without an id are kept.

    An anti-join: listed ids repeated in the list act once and a NULL id
    matches nothing, so it survives.
    """
    listed = ids.select(F.col(ids_col).alias("__listed_id")).where(F.col("__listed_id").isNotNull())
    return df.join(listed, df[id_col] == listed["__listed_id"], "left_anti")


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on key pairs whose names may differ by side; keys of the right are kept."""
    return left.join(right, key_condition(left, right, pairs, nulls_match), how)


# Parts over which the pairs of rows that both miss a link key are spread.
MISSING_PARTS = 256
# Join tasks per core.  The tables before a link tell little of the number of pairs after it,
# so adaptive execution, which goes by their size, would leave most cores without work.
TASKS_PER_CORE = 4
# The same where equal rows are counted first, which leaves far fewer.
COUNTED_MISSING_PARTS = 16


def _any_missing(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def route_sides(
    left: DataFrame, right: DataFrame, route_col: str, value: str, pairs: Sequence[tuple[str, str]]
) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides that can take part in one route.

    The route value is fixed on the left, so only right rows with it can link;
    the filter reaches the right side's scan and each route reads its share only.
    """
    lpart = left.where(F.col(route_col) == F.lit(value))
    for lc, rc in pairs:
        if lc == route_col:
            right = right.where(F.col(rc) == F.lit(value))
    return lpart, right


def _missing_in_parts(
    left: DataFrame, left_keys: Sequence[str], by: Sequence[str], right: DataFrame, right_keys: Sequence[str], parts: int
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a part to join on: left rows that miss a key are dealt to parts ``by`` columns, right ones go to each."""
    part = F.pmod(F.xxhash64(*by), F.lit(parts)).cast("int")
    every = F.sequence(F.lit(0), F.lit(parts - 1))
    left = left.withColumn("__part", F.when(_any_missing(left_keys), part).otherwise(0))
    return left, right.withColumn("__right_part", F.explode(F.when(_any_missing(right_keys), every).otherwise(F.array(F.lit(0)))))


def _spread_join(left: DataFrame, left_keys: Sequence[str], by: str, right: DataFrame, right_keys: Sequence[str]) -> DataFrame:
    """Left join in which NULL equals NULL, with the pairs of rows that miss a key dealt to many tasks."""
    context = left.sparkSession.sparkContext
    tasks = max(TASKS_PER_CORE * context.defaultParallelism, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    left, right = _missing_in_parts(left, left_keys, [by], right, right_keys, MISSING_PARTS)
    # fields of structs are equal where both are NULL; a part never is
    link = lambda part, keys: F.struct(F.coalesce(part, F.lit(0)).alias("part"), *[F.col(c).alias(f"key_{i}") for i, c in enumerate(keys)])
    left = left.withColumn("__link", link("__part", left_keys)).drop("__part").repartition(tasks, "__link")
    right = right.withColumn("__right_link", link("__right_part", right_keys)).drop("__right_part", *right_keys).repartition(tasks, "__right_link")
    return left.join(right, F.col("__link") == F.col("__right_link"), "left")


def counted_link(
    left: DataFrame,
    right: DataFrame,
    route_col: str,
    routes: Mapping[str, Sequence[tuple[str, str]]],
    left_cols: Sequence[str],
    right_cols: Sequence[str],
) -> DataFrame:
    """The rows of ``routed_link`` cut down to some columns, equal ones counted in ``copies``.

    Both sides are counted per set of link keys before they are joined.  Rows without a key, which
    all match each other, so give one row per pair of different values, not one per pair of rows.
    """
    parts = []
    for value, pairs in routes.items():
        lpart, rpart = route_sides(left, right, route_col, value, pairs)
        lkeys, rkeys = [[f"__{side}_key_{i}" for i in range(len(pairs))] for side in ("left", "right")]
        lcount = lpart.groupBy(*[F.col(lc).alias(k) for (lc, _), k in zip(pairs, lkeys)], *left_cols).agg(F.count(F.lit(1)).alias("__n_left"))
        rcount = rpart.groupBy(*[F.col(rc).alias(k) for (_, rc), k in zip(pairs, rkeys)], *right_cols).agg(F.count(F.lit(1)).alias("__n_right"))
        lcount, rcount = _missing_in_parts(lcount, lkeys, left_cols, rcount, rkeys, COUNTED_MISSING_PARTS)
        on = key_condition(lcount, rcount, [*zip(lkeys, rkeys), ("__part", "__right_part")], True)
        n = F.col("__n_left") * F.coalesce("__n_right", F.lit(1))
        parts.append(lcount.join(rcount, on, "left").select(*left_cols, *right_cols, n.alias(COPIES)))
    return reduce(DataFrame.unionByName, parts)


def rows_per_linked_key(
    left: DataFrame, right: DataFrame, route_col: str, routes: Mapping[str, Sequence[tuple[str, str]]], key: str
) -> DataFrame:
    """How many rows ``routed_link`` gives for each value of the right column ``key``: (key, n_rows).

    Rows are counted per set of link keys before the counts are joined, so the
    pairs themselves are never formed.  Unmatched left rows count under NULL.
    """
    parts = []
    for value, pairs in routes.items():
        lpart, rpart = route_sides(left, right, route_col, value, pairs)
        lcount = lpart.groupBy(*[lc for lc, _ in pairs]).agg(F.count(F.lit(1)).alias("__n_left"))
        rcount = rpart.groupBy(*[rc for _, rc in pairs], key).agg(F.count(F.lit(1)).alias("__n_right"))
        n = F.col("__n_left") * F.coalesce(F.col("__n_right"), F.lit(1))
        parts.append(lcount.join(rcount, key_condition(lcount, rcount, pairs, True), "left").select(rcount[key], n.alias("n")))
    return reduce(DataFrame.unionByName, parts).groupBy(key).agg(F.sum("n").alias("n_rows"))


def routed_link(
    left: DataFrame,
    right: DataFrame,
    route_col: str,
    routes: Mapping[str, Sequence[tuple[str, str]]],
    right_cols: Sequence[str],
    nulls_match: bool = True,
    spread_by: str | None = None,
) -> DataFrame:
    """Link each left row by the key set of its route and stack the routes.

    Rows whose route value is not listed (NULL included) are dropped.  Each
    route is a left join, so an unmatched row stays once with NULL right
    columns and a row with k matches appears k times.  ``right_cols`` name the
    right-side columns to carry, which must not clash with left names.

    Where NULL equals NULL, all rows without a key match each other, and their
    pairs grow with the square of the table.  ``spread_by`` names a left column
    by which such rows are dealt to many parts; the right ones go to each part.
    """
    parts = []
    for value, pairs in routes.items():
        lpart, rpart = route_sides(left, right, route_col, value, pairs)
        keys = [f"__key_{i}" for i in range(len(pairs))]
        rpart = rpart.select(*[F.col(rc).alias(k) for (_, rc), k in zip(pairs, keys)], *right_cols)
        if nulls_match and spread_by:
            joined = _spread_join(lpart, [lc for lc, _ in pairs], spread_by, rpart, keys)
        else:
            equal = [F.col(lc).eqNullSafe(F.col(k)) if nulls_match else F.col(lc) == F.col(k) for (lc, _), k in zip(pairs, keys)]
            joined = lpart.join(rpart, reduce(lambda x, y: x & y, equal), "left")
        parts.append(joined.select(*left.columns, *right_cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def first_value_per_key(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """One row per key with the value that sorts first by byte order, NULL last.

    The smallest non-NULL value is the first in ascending order, so a plain
    ``min`` (a partial, map-side combined aggregate) gives it without a sort.
    """
    return df.groupBy(key).agg(F.min(value).alias(alias))


def full_outer_merge(
    frames: Sequence[DataFrame], key: str
) -> DataFrame:
    """Full outer joins of several sources on one key, the key coalesced.

    Other column names must be distinct across frames.  A key with k rows in
    one source and m in another gives k*m rows.
    """
    out = frames[0]
    for nxt in frames[1:]:
        renamed = nxt.withColumnRenamed(key, "__merge_key")
        out = out.join(renamed, out[key] == renamed["__merge_key"], "full")
        out = out.withColumn(key, F.coalesce(out[key], F.col("__merge_key"))).drop("__merge_key")
    return out


def dictionary_recode(
    df: DataFrame,
    dictionary: DataFrame,
    specs: Sequence[tuple[str, str, str]],
    variable_col: str = "variable",
    category_col: str = "category",
    new_col: str = "new_category",
) -> DataFrame:
    """Map raw columns through a long (variable, category, new category) table.

    ``specs`` lists (raw column, dictionary variable, output column).  Exactly
    repeated dictionary rows act once; unmatched or NULL raw values give
    NULL.  The dictionary has a fixed, small size, so each slice is broadcast
    and the recode costs no shuffle.
    """
    dedup = (
        dictionary.select(variable_col, category_col, new_col)
        .where(F.col(category_col).isNotNull())
        .groupBy(variable_col, category_col)
        .agg(F.min(new_col).alias(new_col))
    )
    out = df
    for i, (raw, variable, target) in enumerate(specs):
        cat, val = f"__dict_cat_{i}", f"__dict_val_{i}"
        part = dedup.where(F.col(variable_col) == F.lit(variable)).select(
            F.col(category_col).alias(cat), F.col(new_col).alias(val)
        )
        out = out.join(F.broadcast(part), out[raw] == F.col(cat), "left")
        out = out.withColumn(target, F.col(val)).drop(cat, val)
    return out


def list_flags(
    lists: DataFrame, list_col: str, id_col: str, names: Sequence[str], key_alias: str
) -> DataFrame:
    """One row per listed id with a boolean membership column per list name."""
    wanted = lists.where(F.col(list_col).isin(list(names)) & F.col(id_col).isNotNull())
    aggs = [F.max(F.col(list_col) == F.lit(n)).alias(f"in_{i}") for i, n in enumerate(names)]
    return wanted.groupBy(F.col(id_col).alias(key_alias)).agg(*aggs)


def apply_list_patches(
    df: DataFrame,
    key: str,
    lists: DataFrame,
    list_col: str,
    id_col: str,
    patches: Mapping[str, Sequence[tuple[str, object]]],
    spread_by: str | None = None,
) -> DataFrame:
    """Overwrite columns for ids on correction lists; the first listed patch wins.

    ``patches`` maps a target column to an ordered list of (list name, new
    value).  Membership compares the key with listed ids as exact text; a
    NULL key is on no list.  All lists are reduced to one flag table and
    joined once.  ``spread_by`` names a column by which rows without a key are spread over tasks.
    """
    names = sorted({n for plist in patches.values() for n, _ in plist})
    flags = list_flags(lists, list_col, id_col, names, "__patch_key")
    out = df.join(flags, (spread_missing(key, spread_by) if spread_by else df[key]) == flags["__patch_key"], "left")
    for target, plist in patches.items():
        expr = None
        for name, value in plist:
            flag = F.coalesce(F.col(f"in_{names.index(name)}"), F.lit(False))
            expr = F.when(flag, F.lit(value)) if expr is None else expr.when(flag, F.lit(value))
        out = out.withColumn(target, expr.otherwise(F.col(target)))
    return out.drop("__patch_key", *[f"in_{i}" for i in range(len(names))])
