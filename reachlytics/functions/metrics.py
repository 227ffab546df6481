"""Shared column expressions: guarded ratios, percentages and half-up rounding.

Every ratio goes through ``try_divide`` so a zero divisor yields NULL instead of
failing under ANSI mode.  ``F.round`` rounds half up on the decimal reading of a
double, which is what a reader of the report expects (1.005 -> 1.01).  All
expressions are built-in, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column) -> Column:
    """Round half up to two places."""
    return F.round(c, 2)


def r1(c: Column) -> Column:
    """Round half up to one place."""
    return F.round(c, 1)


# Money is summed and averaged as an exact decimal: a double sum of amounts
# such as 765.15 can land just below a half cent, and half-up rounding of
# revenue per contact would then go the wrong way.  Eight decimal places keep
# any stored double amount of ordinary size exactly.
MONEY = "decimal(24,8)"


def money(c: str | Column) -> Column:
    """An amount as an exact decimal (the double's shortest decimal reading)."""
    return col_(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of the non-NULL amounts (NULL if all are NULL), as a decimal."""
    return F.sum(money(c))


def money_ratio(total: str | Column, n: str | Column) -> Column:
    """``total / n`` in decimal arithmetic; NULL when ``n`` is 0 or NULL."""
    return F.try_divide(col_(total).cast("decimal(38,12)"), col_(n).cast("decimal(20,0)"))
