"""Date parameters of an analysis: the trailing period that ends at ``as_of``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-08-31"
DEFAULT_MONTHS = 18


def to_date(value: str | dt.date | None) -> dt.date:
    """Parse an ``as_of`` argument; ``None`` means today in the session's time zone."""
    if value is None:
        session = SparkSession.getActiveSession()
        return session.sql("SELECT current_date()").first()[0] if session else dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift with the day clamped to the month's end (as Spark's ``add_months``)."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def period_bounds(as_of=DEFAULT_AS_OF, months: int | None = DEFAULT_MONTHS, days: int | None = None) -> tuple[dt.date, dt.date]:
    """First and last day of the trailing period, both included.

    ``days`` takes precedence over ``months`` when given.  The bounds are
    computed on the driver as literals, so Spark pushes them to the Parquet scan
    as plain date comparisons.
    """
    end = to_date(as_of)
    if days is not None:
        return end - dt.timedelta(days=int(days)), end
    return add_months(end, -int(months)), end


def year_month(c: str | Column) -> Column:
    """``yyyy-MM`` label of a date column."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")
