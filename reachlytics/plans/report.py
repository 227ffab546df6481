"""The batch report job: every analysis from one shared read, written as tables and text."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, to_date
from ..operators.campaigns import campaign_performance, executive_summary, monthly_trends, top_campaigns
from ..operators.clients import client_engagement, client_segments
from ..operators.frequency import best_frequency, contact_outcomes, frequency_impact, optimal_frequency, top_frequencies
from ..operators.period import analysis_window
from ..sources.sinks import write_concurrently, write_result, write_text

DEFAULT_TITLE = "Campaign Performance Executive Summary"

# Columns of the log the report's analyses read; only these are kept while it runs.
REPORT_INPUT_COLUMNS = (
    "tactic_id",
    "client_id",
    "campaign_id",
    "campaign_name",
    "deployment_date",
    "channel",
    "offer_type",
    "response_flag",
    "response_date",
    "conversion_flag",
    "conversion_date",
    "revenue",
)


def default_generated_at(as_of=DEFAULT_AS_OF) -> dt.datetime:
    """A reproducible report time: midnight at the start of ``as_of``."""
    return dt.datetime.combine(to_date(as_of), dt.time())


def _numbered(df: DataFrame, order, first: int) -> DataFrame:
    """Number the rows of a small ranked table from ``first`` (the table holds at most k rows)."""
    return df.withColumn("_i", F.row_number().over(Window.orderBy(*order))).withColumn(
        "line_no", (F.col("_i") + F.lit(first - 1)).cast("bigint")
    )


def report_lines(summary: DataFrame, top: DataFrame, frequencies: DataFrame, top_k: int = 5, freq_k: int = 10) -> DataFrame:
    """Format the summary row, the top campaigns and the top frequencies as ``(line_no, line)`` text rows.

    Numbers use thousands separators; rates are percentages with two decimals.
    Header lines come first, then one line per ranked row; the ranked tables
    are at most ``top_k`` and ``freq_k`` rows long.
    """
    s = summary
    header = s.select(
        F.array(
            F.format_string("=== %s ===", "report_title"),
            F.format_string("Generated at: %s", F.date_format("generated_at", "yyyy-MM-dd HH:mm:ss")),
            F.format_string("Total deployments: %s", F.format_number("total_deployments", 0)),
            F.format_string("Unique clients: %s", F.format_number("unique_clients", 0)),
            F.format_string("Overall response rate: %s%%", F.coalesce(F.format_number("overall_response_rate", 2), F.lit("n/a"))),
            F.format_string("Overall conversion rate: %s%%", F.coalesce(F.format_number("overall_conversion_rate", 2), F.lit("n/a"))),
            F.format_string("Total revenue: %s", F.coalesce(F.format_number("total_revenue", 2), F.lit("n/a"))),
            F.lit(""),
            F.format_string("Top %d campaigns by conversion rate:", F.lit(top_k)),
        ).alias("_lines")
    ).select(F.posexplode("_lines").alias("_p", "line")).select((F.col("_p") + 1).cast("bigint").alias("line_no"), "line")
    n_head = 9
    camp = _numbered(
        top,
        [F.col("conversion_rate").desc_nulls_last(), F.col("campaign_id").asc_nulls_first(), F.col("campaign_name").asc_nulls_first(),
         F.col("channel").asc_nulls_first(), F.col("offer_type").asc_nulls_first()],
        n_head + 1,
    ).select(
        "line_no",
        F.format_string(
            "%d. %s [%s] %s / %s: conversion %s%%, response %s%%, deployments %s, revenue %s",
            F.col("_i"),
            F.coalesce("campaign_name", F.lit("NULL")),
            F.coalesce("campaign_id", F.lit("NULL")),
            F.coalesce("channel", F.lit("NULL")),
            F.coalesce("offer_type", F.lit("NULL")),
            F.coalesce(F.format_number("conversion_rate", 2), F.lit("n/a")),
            F.coalesce(F.format_number("response_rate", 2), F.lit("n/a")),
            F.format_number("total_deployments", 0),
            F.coalesce(F.format_number("total_revenue", 2), F.lit("n/a")),
        ).alias("line"),
    )
    mid_no = n_head + top_k + 1
    mid = s.select(F.lit(mid_no).cast("bigint").alias("line_no"), F.format_string("Top %d contact frequencies by average revenue:", F.lit(freq_k)).alias("line"))
    freq = _numbered(
        frequencies,
        [F.col("avg_revenue").desc_nulls_last(), F.col("channel").asc_nulls_first(), F.col("contacts_last_30d").asc()],
        mid_no + 1,
    ).select(
        "line_no",
        F.format_string(
            "%d. %s at %d contacts in 30 days: average revenue %s, conversion %s%%, sample %s",
            F.col("_i"),
            F.coalesce("channel", F.lit("NULL")),
            F.col("contacts_last_30d"),
            F.coalesce(F.format_number("avg_revenue", 2), F.lit("n/a")),
            F.coalesce(F.format_number("conversion_rate", 2), F.lit("n/a")),
            F.format_number("sample_size", 0),
        ).alias("line"),
    )
    return header.unionByName(camp).unionByName(mid).unionByName(freq)


def _write_report(spark: SparkSession, outputs: Mapping[str, tuple[DataFrame, bool]], out: str, top_k: int, freq_k: int) -> None:
    """Write each output (with whether it is small enough for one file), then the text summary from what was written."""
    write_concurrently([partial(write_result, df, f"{out}/{name}", single) for name, (df, single) in outputs.items()])
    written = spark.read.parquet(f"{out}/executive_summary")
    top = top_campaigns(spark.read.parquet(f"{out}/campaign_performance"), k=top_k, min_deployments=None)
    top_freq = top_frequencies(spark.read.parquet(f"{out}/optimal_frequency"), k=freq_k)
    write_text(report_lines(written, top, top_freq, top_k, freq_k), f"{out}/summary")


def campaign_report(
    log: DataFrame,
    out: str,
    as_of=DEFAULT_AS_OF,
    title: str = DEFAULT_TITLE,
    generated_at=None,
    top_k: int = 5,
    freq_k: int = 10,
) -> DataFrame:
    """Run the whole report over a contact log and write it under ``out``; return the summary row.

    The period rows, cut to the twelve columns the analyses use (the long
    creative ids and the load times are never kept), and the outcome sums with
    their contact counts are persisted while the outputs are written, so the log
    is scanned once and the window work is done once; both are released at the
    end.  Every output is overwritten, so a rerun replaces the previous run.
    """
    if generated_at is None:
        generated_at = default_generated_at(as_of)
    dep = analysis_window(log, as_of).select(*REPORT_INPUT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    freq = None
    try:
        freq = contact_outcomes(dep, [30]).persist(StorageLevel.MEMORY_AND_DISK)
        perf = campaign_performance(dep)
        optimal = optimal_frequency(freq)
        segments = client_segments(client_engagement(dep, as_of))
        outputs = {
            "campaign_performance": (perf, True),
            "frequency_impact": (frequency_impact(freq), True),
            "client_segments": (segments, False),
            "optimal_frequency": (optimal, True),
            "best_frequency": (best_frequency(optimal), True),
            "monthly_trends": (monthly_trends(dep), True),
            "executive_summary": (executive_summary(dep, title, generated_at), True),
        }
        # Fill both caches first, then write the outputs as concurrent Spark
        # jobs: each reads only the cached data, and the scheduler interleaves
        # their tasks on the executors.
        freq.count()
        _write_report(log.sparkSession, outputs, out, top_k, freq_k)
    finally:
        if freq is not None:
            freq.unpersist()
        dep.unpersist()
    return log.sparkSession.read.parquet(f"{out}/executive_summary")


def report_from_exports(contacts: DataFrame, out: str, as_of=DEFAULT_AS_OF, days: int = 548, title: str = DEFAULT_TITLE,
                        top_k: int = 5, freq_k: int = 10) -> DataFrame:
    """Write every analysis of the contacts typed from export files under ``out``; return the monthly trends.

    Exports carry no load times, so volumes count the rows with a deployment id
    and figures stay unrounded; the trends give rates as fractions.  A rerun
    replaces every output.
    """
    dep = analysis_window(contacts, as_of, days=days).select(*REPORT_INPUT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    freq = contact_outcomes(dep, [30], count="ids").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        freq.count()
        trends = monthly_trends(dep, skip_null_flags=True, percent=False, rounded=False, count="ids")
        outputs = {
            "campaign_performance": (campaign_performance(dep, count="ids", rounded=False), True),
            "frequency_impact": (frequency_impact(freq, count="ids", rounded=False), True),
            "client_engagement": (client_engagement(dep, as_of, score="linear", count="ids", rounded=False), False),
            "optimal_frequency": (optimal_frequency(freq, count="ids", rounded=False), True),
            "monthly_trends": (trends.drop("prev_month_deployments", "deployment_growth_pct"), True),
            "executive_summary": (executive_summary(dep, title, default_generated_at(as_of)), True),
        }
        _write_report(contacts.sparkSession, outputs, out, top_k, freq_k)
    finally:
        freq.unpersist()
        dep.unpersist()
    return contacts.sparkSession.read.parquet(f"{out}/monthly_trends")
