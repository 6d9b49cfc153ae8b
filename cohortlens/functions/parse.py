"""Parsing of spreadsheet-exported text into typed values.

Every function here returns a ``Column`` built from built-in Spark
expressions, so the parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day or year/month/day, one- or two-digit month and day, with an
# optional midnight time suffix as written by spreadsheet exports.
DATE_DASH_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})( 00:00:00)?\z"
DATE_SLASH_PATTERN = r"^(\d{4})/(\d{1,2})/(\d{1,2})( 00:00:00)?\z"
# A plain decimal number with an optional sign.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """Text date to ``DateType``; anything not a real calendar date is NULL."""
    c = _col(c)
    ok = c.rlike(DATE_DASH_PATTERN) | c.rlike(DATE_SLASH_PATTERN)
    dashed = F.regexp_replace(c, "/", "-")
    y = F.regexp_extract(dashed, DATE_DASH_PATTERN, 1)
    m = F.lpad(F.regexp_extract(dashed, DATE_DASH_PATTERN, 2), 2, "0")
    d = F.lpad(F.regexp_extract(dashed, DATE_DASH_PATTERN, 3), 2, "0")
    iso = F.concat_ws("-", y, m, d)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def is_bad_date_text(c: str | Column) -> Column:
    """True when the text is present, is not the NA marker and does not parse."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("NA")) & parse_date_text(c).isNull()


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_number_text(c: str | Column) -> Column:
    """Trimmed decimal text to double; sentinels such as NA or pending are NULL."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN becomes NULL; other values pass unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def whole_number_text(c: str | Column) -> Column:
    """A whole-valued double as plain digits (12345678.0 -> '12345678').

    A direct cast to string would give scientific notation for large values.
    """
    return _col(c).cast("decimal(38,0)").cast("string")


def canonical_record_number(c: str | Column, is_text: bool) -> Column:
    """Record numbers from floats or text in one comparable text form.

    A whole, non-negative double becomes its digits; text is trimmed and kept
    only if it is all digits, with leading zeros as given.  Anything else is
    NULL.
    """
    c = _col(c)
    if is_text:
        t = trim_space(c)
        return F.when(t.rlike(r"^\d+$"), t)
    whole = (~F.isnan(c)) & (c >= 0) & (c == F.floor(c)) & (c < F.lit(1e38))
    return F.when(whole, whole_number_text(c))


def status_to_event(c: str | Column) -> Column:
    """Vital status 1 (alive at last contact) -> 0, 2 (dead) -> 1, else NULL."""
    c = _col(c)
    return F.when(c == 1, F.lit(0)).when(c == 2, F.lit(1)).cast("int")


def months_between_days(start: str | Column, end: str | Column) -> Column:
    """Signed elapsed months, a month being 30.4375 days."""
    return F.datediff(_col(end), _col(start)).cast("double") / F.lit(30.4375)


def filled_age(age: str | Column, dob: str | Column, at: str | Column) -> Column:
    """The recorded age, else whole years between two dates, halves to even."""
    derived = F.bround(F.datediff(_col(at), _col(dob)).cast("double") / F.lit(365.25), 0)
    return F.coalesce(_col(age), derived)
