"""The trailing analysis period: every analysis starts from the rows it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, DEFAULT_MONTHS, period_bounds


def analysis_window(
    df: DataFrame,
    as_of=DEFAULT_AS_OF,
    months: int | None = DEFAULT_MONTHS,
    days: int | None = None,
    date_col: str = "deployment_date",
    month_col: str = "year_month",
) -> DataFrame:
    """Keep the rows dated in the trailing period ending at ``as_of``, both ends included.

    The period is ``months`` calendar months long (the start day clamped to the
    month's end, so 2025-08-31 minus 18 months is 2024-02-29), or ``days`` days
    when given.  Rows with a NULL date drop.  Nothing else changes: repeated rows
    stay repeated.  The bounds are date literals compared with the bare column,
    so the filter reaches the Parquet scan as a pushed predicate; when the log
    carries a ``yyyy-MM`` partition column (as written by the month-partitioned
    sink) the matching month bounds prune partitions too.
    """
    start, end = period_bounds(as_of, months, days)
    kept = df.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    if month_col in df.columns:
        # A log stored partitioned by month: the same bounds on the month label
        # let Spark skip whole partitions before reading any file.
        kept = kept.where(F.col(month_col).between(F.lit(start.strftime("%Y-%m")), F.lit(end.strftime("%Y-%m"))))
    return kept
