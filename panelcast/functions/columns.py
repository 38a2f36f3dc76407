"""Scalar column expressions.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation. All of them are safe with ANSI mode
on: bad text gives ``NULL`` rather than an error, and divisions use
``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar text is written year-month-day; a single ``M`` and ``d`` accept both
# ``2001-07-04`` and ``2001-7-4`` and reject impossible dates such as 2001-02-30.
YMD_PATTERN = "yyyy-M-d"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so aggregates skip it."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def parse_ymd(c: str | Column) -> Column:
    """Text to date, with or without zero padding; NULL for junk or impossible dates."""
    return F.try_to_date(as_col(c), YMD_PATTERN)


def normalize_code(c: str | Column) -> Column:
    """Area codes as typed: strip surrounding white space and upper-case."""
    return F.upper(F.regexp_replace(as_col(c), r"^\s+|\s+$", ""))


def quarter_start(d: str | Column) -> Column:
    """First day of the calendar quarter holding ``d``."""
    return F.trunc(as_col(d), "quarter")


def quarter_end(d: str | Column) -> Column:
    """Last day of the calendar quarter holding ``d`` (2020-02-29 -> 2020-03-31)."""
    return F.last_day(F.add_months(quarter_start(d), 2))


def calendar_year(d: str | Column) -> Column:
    return F.year(as_col(d)).cast("int")


def calendar_quarter(d: str | Column) -> Column:
    return F.quarter(as_col(d)).cast("int")


def quarter_label(d: str | Column) -> Column:
    """Label such as ``2006-Q3``."""
    d = as_col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def days_since_epoch(d: str | Column) -> Column:
    """Whole days from 1970-01-01."""
    return F.unix_date(as_col(d)).cast("int")


def year_to_date(y: str | Column) -> Column:
    """Year number to its 1 January."""
    return F.make_date(as_col(y).cast("int"), F.lit(1), F.lit(1))


def growth_sign(c: str | Column) -> Column:
    """-1, 0 or 1; NULL stays NULL."""
    return F.signum(as_col(c)).cast("int")


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    """Round halves to even, so 2.5 becomes 2."""
    return F.bround(as_col(c), scale)
