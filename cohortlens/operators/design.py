"""Model formulas and complete-case design matrices.

A formula is a list of terms: a column name, or a pair ``(a, b)`` meaning
``a * b`` (both main effects and their product).  Text columns are
dummy-coded against their first level; the level lists come from the caller
(declared levels) or, for undeclared text columns, from the sorted distinct
values.  Values outside a declared list count as missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlens.operators.counted import carried

Term = str | tuple[str, str]
PRODUCT = "×"


@dataclass
class DesignColumn:
    name: str           # design column name, e.g. "sex:FEMALE" or "a:x×b:y"
    variable: str       # source variable, or "a:b" for a product
    level: str | None   # level for dummies, product column name for products
    expr: Column


@dataclass
class Formula:
    """A named model: outcome columns, ordered variables and design columns."""

    name: str
    variables: list[str]
    products: list[tuple[str, str]]
    columns: list[DesignColumn] = field(default_factory=list)
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def expand_terms(terms: Sequence[Term]) -> tuple[list[str], list[tuple[str, str]]]:
    """Main effects in order of first appearance, then products; repeats count once."""
    mains: list[str] = []
    prods: list[tuple[str, str]] = []
    for t in terms:
        parts = list(t) if isinstance(t, tuple) else [t]
        for p in parts:
            if p not in mains:
                mains.append(p)
        if isinstance(t, tuple) and t not in prods:
            prods.append(t)
    return mains, prods


def resolve_levels(df: DataFrame, variables: Sequence[str], declared: Mapping[str, Sequence[str]]) -> dict[str, list[str]]:
    """Level lists of the text variables: declared ones, else sorted distinct values.

    Only undeclared text columns need a (small, distinct-only) query.
    """
    out: dict[str, list[str]] = {}
    todo = []
    for v in variables:
        if not isinstance(df.schema[v].dataType, StringType):
            continue
        if v in declared:
            out[v] = list(declared[v])
        else:
            todo.append(v)
    for v in todo:
        out[v] = sorted(r[0] for r in df.select(v).where(F.col(v).isNotNull()).distinct().collect())
    return out


def build_formula(
    df: DataFrame, name: str, terms: Sequence[Term], declared: Mapping[str, Sequence[str]]
) -> Formula:
    mains, prods = expand_terms(terms)
    levels = resolve_levels(df, mains, declared)
    f = Formula(name, mains, prods, levels=levels)
    per_var: dict[str, list[DesignColumn]] = {}
    for v in mains:
        if v in levels:
            cols = [
                DesignColumn(f"{v}:{lv}", v, lv, F.when(F.col(v) == lv, 1.0).otherwise(0.0))
                for lv in levels[v][1:]
            ]
        else:
            cols = [DesignColumn(v, v, None, F.col(v).cast("double"))]
        per_var[v] = cols
        f.columns += cols
    for a, b in prods:
        for ca in per_var[a]:
            for cb in per_var[b]:
                nm = f"{ca.name}{PRODUCT}{cb.name}"
                f.columns.append(DesignColumn(nm, f"{a}:{b}", nm, ca.expr * cb.expr))
    return f


def complete_rows(df: DataFrame, formula: Formula, required: Sequence[str]) -> DataFrame:
    """Rows where the outcome columns and every model variable are present.

    A text value outside its level list counts as missing.
    """
    cond = F.lit(True)
    for c in list(required) + formula.variables:
        cond = cond & F.col(c).isNotNull()
        if c in formula.levels:
            cond = cond & F.col(c).isin(formula.levels[c])
        elif not isinstance(df.schema[c].dataType, StringType):
            cond = cond & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)


def stacked_design(
    df: DataFrame,
    formulas: Sequence[Formula],
    outcome: Sequence[tuple[str, Column]],
    carry: Sequence[str] = (),
    required: Sequence[str] = (),
    extra_filter: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, int]:
    """One table of every formula's complete rows, keyed by ``model``.

    Design columns are ``x0 .. x{K-1}`` (K the widest formula), zero beyond a
    formula's own width, so one aggregate can serve a batch of models.
    ``outcome`` gives (name, expression) pairs carried for the fitter;
    ``extra_filter`` restricts the rows of a formula (a subgroup).
    """
    width = max(len(f.columns) for f in formulas)
    parts = []
    for f in formulas:
        rows = complete_rows(df, f, required)
        if extra_filter and f.name in extra_filter:
            rows = rows.where(extra_filter[f.name])
        xs = [c.expr for c in f.columns] + [F.lit(0.0)] * (width - len(f.columns))
        parts.append(
            rows.select(
                F.lit(f.name).alias("model"),
                *[e.alias(n) for n, e in outcome],
                *carry,
                *carried(df),
                *[x.alias(f"x{i}") for i, x in enumerate(xs)],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, width


def design_long(stacked: DataFrame, formulas: Sequence[Formula], id_col: str) -> DataFrame:
    """Long form (formula, row_no, id, design_column, value) of a stacked design."""
    names = {f.name: f.names for f in formulas}
    items = []
    for f in formulas:
        for i, n in enumerate(f.names):
            items.append((f.name, i, n))
    spark = stacked.sparkSession
    cols = spark.createDataFrame(items, "model string, idx int, design_column string")
    width = max(len(v) for v in names.values())
    numbered = stacked.withColumn("row_no", F.monotonically_increasing_id())
    arr = F.array(*[F.col(f"x{i}") for i in range(width)])
    joined = numbered.join(F.broadcast(cols), "model")
    return joined.select(
        F.col("model").alias("formula"), "row_no", id_col, "design_column",
        F.element_at(arr, F.col("idx") + 1).alias("value"),
    )
