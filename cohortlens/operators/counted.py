"""Counted tables, in which one row may stand for many equal ones.

A table with a column ``copies`` tells how many equal rows each of its rows stands for.
Summaries, tests and model fits read such tables and plain ones alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "copies"


def carried(df: DataFrame) -> list[str]:
    """The columns that a selection must keep for its rows to stay counted."""
    return [COPIES] if COPIES in df.columns else []


def copies(df: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def number(df: DataFrame, where: Column | None = None) -> Column:
    """An aggregate: how many rows there are, or for how many of them ``where`` is true."""
    if COPIES not in df.columns:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    return F.coalesce(F.sum(COPIES if where is None else F.when(where, F.col(COPIES))), F.lit(0).cast("long"))
