"""Campaign funnel, monthly trends and the overall summary.

All of these are one ``groupBy().agg()`` over the period rows, so Spark runs a
map-side partial aggregate before the shuffle and the shuffle carries one row
per group and partition, whatever the skew of the input.  Rates are built from
integer sums and counts inside the same aggregate (``try_divide`` makes a zero
divisor NULL).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import year_month
from ..functions.metrics import money_ratio, money_sum, r1, r2

CAMPAIGN_GRAIN = ("campaign_id", "campaign_name", "channel", "offer_type")


def campaign_performance(
    dep: DataFrame,
    count: str = "rows",
    percent: bool = True,
    rounded: bool = True,
    grain: Sequence[str] = CAMPAIGN_GRAIN,
) -> DataFrame:
    """Volume, funnel rates, revenue and days to act per campaign, channel and offer.

    With ``count="rows"`` (default) the rate divisor is the group's row count and
    ``total_deployments`` counts distinct non-NULL ids.  With ``count="ids"`` the
    divisor and ``total_deployments`` are the count of non-NULL ids.  ``percent``
    and ``rounded`` switch between rounded percentages and unrounded values.
    NULL is a group value of its own; text compares as stored.
    """
    if count not in ("rows", "ids"):
        raise ValueError("count must be 'rows' or 'ids'")
    n = F.count(F.lit(1)) if count == "rows" else F.count(F.col("tactic_id"))
    deployments = F.count_distinct("tactic_id") if count == "rows" else F.count(F.col("tactic_id"))
    g = dep.groupBy(*grain).agg(
        n.alias("_n"),
        deployments.alias("total_deployments"),
        F.count_distinct("client_id").alias("unique_clients"),
        *performance_sums(),
    )
    return finish_campaign_performance(g, grain, percent, rounded)


def performance_sums() -> list:
    """Mergeable per-group sums behind the funnel metrics (sums of partial sums give the total)."""
    resp_days = F.when(F.col("response_flag") == 1, F.datediff("response_date", "deployment_date"))
    conv_days = F.when(F.col("conversion_flag") == 1, F.datediff("conversion_date", "deployment_date"))
    return [
        F.sum("response_flag").alias("total_responses"),
        F.sum("conversion_flag").alias("total_conversions"),
        money_sum("revenue").alias("total_revenue"),
        F.count("revenue").alias("_rev_n"),
        F.sum(resp_days).alias("_resp_days"),
        F.count(resp_days).alias("_resp_n"),
        F.sum(conv_days).alias("_conv_days"),
        F.count(conv_days).alias("_conv_n"),
    ]


def finish_campaign_performance(
    g: DataFrame, grain: Sequence[str] = CAMPAIGN_GRAIN, percent: bool = True, rounded: bool = True
) -> DataFrame:
    """Funnel metrics from per-group counts (``_n``, distinct counts) and ``performance_sums``."""
    scale = 100.0 if percent else 1.0
    rnd2 = r2 if rounded else (lambda c: c)
    rnd1 = r1 if rounded else (lambda c: c)
    R, C, V, N = (F.col(c) for c in ("total_responses", "total_conversions", "total_revenue", "_n"))
    return g.select(
        *grain,
        F.col("total_deployments").cast("bigint").alias("total_deployments"),
        F.col("unique_clients").cast("bigint").alias("unique_clients"),
        R.cast("bigint").alias("total_responses"),
        C.cast("bigint").alias("total_conversions"),
        V.cast("double").alias("total_revenue"),
        rnd2(F.try_divide(F.lit(scale) * R, N.cast("double"))).alias("response_rate"),
        rnd2(F.try_divide(F.lit(scale) * C, N.cast("double"))).alias("conversion_rate"),
        rnd2(F.try_divide(F.lit(scale) * C, R.cast("double"))).alias("response_to_conversion_rate"),
        rnd2(money_ratio(V, "_rev_n")).cast("double").alias("avg_revenue_per_deployment"),
        rnd2(money_ratio(V, "unique_clients")).cast("double").alias("revenue_per_client"),
        rnd1(F.try_divide(F.col("_resp_days").cast("double"), F.col("_resp_n").cast("double"))).alias("avg_days_to_response"),
        rnd1(F.try_divide(F.col("_conv_days").cast("double"), F.col("_conv_n").cast("double"))).alias("avg_days_to_conversion"),
    )


def monthly_trends(
    dep: DataFrame,
    skip_null_flags: bool = False,
    by: str = "channel",
    percent: bool = True,
    rounded: bool = True,
    count: str = "rows",
) -> DataFrame:
    """Monthly volume, distinct clients, rates and revenue per ``by`` value, with growth
    over that value's previous month with data (no gap filling).

    Rates divide by the row count, so a NULL flag counts as a non-response;
    ``skip_null_flags=True`` divides by the non-NULL flags instead.  With
    ``count="ids"`` only rows carrying a deployment id count as deployments.
    """
    if count not in ("rows", "ids"):
        raise ValueError("count must be 'rows' or 'ids'")
    n = F.count(F.lit(1)) if count == "rows" else F.count(F.col("tactic_id"))
    scale = 100.0 if percent else 1.0
    rnd = r2 if rounded else (lambda c: c)
    g = dep.groupBy(year_month("deployment_date").alias("year_month"), by).agg(
        n.alias("deployments"),
        F.count_distinct("client_id").alias("unique_clients"),
        F.sum("response_flag").alias("_r"),
        F.count("response_flag").alias("_rm"),
        F.sum("conversion_flag").alias("_c"),
        F.count("conversion_flag").alias("_cm"),
        money_sum("revenue").alias("total_revenue"),
    )
    rd = F.col("_rm") if skip_null_flags else F.col("deployments")
    cd = F.col("_cm") if skip_null_flags else F.col("deployments")
    trends = g.select(
        "year_month",
        by,
        F.col("deployments").cast("bigint").alias("deployments"),
        F.col("unique_clients").cast("bigint").alias("unique_clients"),
        rnd(F.try_divide(F.lit(scale) * F.col("_r"), rd.cast("double"))).alias("response_rate"),
        rnd(F.try_divide(F.lit(scale) * F.col("_c"), cd.cast("double"))).alias("conversion_rate"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
    )
    return monthly_growth(trends, by).orderBy("year_month", F.col(by).asc_nulls_first())


def monthly_growth(trends: DataFrame, by: str = "channel") -> DataFrame:
    """Add (or replace) the volume of each value's previous month with data, and the growth over it."""
    n, p = F.col("deployments"), F.col("prev_month_deployments")
    prev = F.lag("deployments").over(Window.partitionBy(by).orderBy("year_month"))
    return trends.drop("prev_month_deployments", "deployment_growth_pct").withColumn("prev_month_deployments", prev).withColumn(
        "deployment_growth_pct", r2(F.try_divide(F.lit(100.0) * (n - p), p.cast("double")))
    )


def executive_summary(
    dep: DataFrame,
    title: str = "Campaign Performance Executive Summary",
    generated_at=None,
    null_as_value: bool = False,
) -> DataFrame:
    """One row of overall totals and rates, also for an empty input.

    Distinct counts ignore NULL unless ``null_as_value``, which counts NULL as
    one more value when present.  Flag rates average the non-NULL flags.
    """
    def distinct(c: str):
        d = F.count_distinct(c)
        if null_as_value:
            d = d + F.max(F.col(c).isNull().cast("int"))
        return F.coalesce(d, F.lit(0)).cast("bigint")

    if generated_at is None:
        ts = F.current_timestamp()
    else:
        if isinstance(generated_at, str):
            generated_at = dt.datetime.fromisoformat(generated_at)
        ts = F.lit(generated_at).cast("timestamp")
    g = dep.agg(
        distinct("tactic_id").alias("total_deployments"),
        distinct("client_id").alias("unique_clients"),
        distinct("campaign_id").alias("total_campaigns"),
        r2(F.try_divide(F.lit(100.0) * F.sum("response_flag"), F.count("response_flag").cast("double"))).alias(
            "overall_response_rate"
        ),
        r2(F.try_divide(F.lit(100.0) * F.sum("conversion_flag"), F.count("conversion_flag").cast("double"))).alias(
            "overall_conversion_rate"
        ),
        money_sum("revenue").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
    )
    return g.select(F.lit(title).alias("report_title"), ts.alias("generated_at"), *g.columns)


def top_campaigns(
    perf: DataFrame,
    k: int = 10,
    min_deployments: int | None = 1000,
    section: str = "Top 10 Campaigns by Conversion Rate",
) -> DataFrame:
    """The ``k`` campaign rows with the highest (rounded) conversion rate.

    Rows under ``min_deployments`` are left out first (``None`` or 0: no floor);
    ties break on the campaign grain, NULL first, so the result is deterministic.
    """
    if min_deployments:
        perf = perf.where(F.col("total_deployments") >= int(min_deployments))
    ordered = perf.orderBy(
        F.col("conversion_rate").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in CAMPAIGN_GRAIN]
    ).limit(int(k))
    return ordered.select(
        F.lit(section).alias("report_section"),
        *CAMPAIGN_GRAIN,
        "total_deployments",
        "unique_clients",
        "response_rate",
        "conversion_rate",
        "total_revenue",
    )


def campaign_daily_volume(dep: DataFrame, days: int = 7) -> DataFrame:
    """Per campaign and contact day: volume, outcomes and a trailing ``days``-day contact total.

    The trailing total is a range window over the day table (one row per
    campaign and day), so a window partition is bounded by calendar days.
    """
    g = dep.groupBy("campaign_id", "deployment_date").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.sum("response_flag").cast("bigint").alias("responses"),
        F.sum("conversion_flag").cast("bigint").alias("conversions"),
        money_sum("revenue").cast("double").alias("revenue"),
    )
    w = Window.partitionBy("campaign_id").orderBy(F.unix_date("deployment_date")).rangeBetween(-(int(days) - 1), 0)
    return g.select(
        "campaign_id",
        "deployment_date",
        F.col("contacts").cast("bigint").alias("contacts"),
        "responses",
        "conversions",
        "revenue",
        F.sum("contacts").over(w).cast("bigint").alias("contacts_7d" if days == 7 else f"contacts_{days}d"),
    )


def campaign_channel_offer_rollup(dep: DataFrame) -> DataFrame:
    """Contacts, responses, conversions and revenue at campaign/channel/offer, campaign/channel,
    campaign and total level (``level`` = number of rolled-up columns).

    ``rollup`` tells a rolled-up NULL from a real NULL group through
    ``grouping_id``; the partial aggregate runs before the shuffle.
    """
    g = dep.rollup("campaign_id", "channel", "offer_type").agg(
        F.grouping_id("campaign_id", "channel", "offer_type").alias("_gid"),
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.sum("response_flag").cast("bigint").alias("responses"),
        F.sum("conversion_flag").cast("bigint").alias("conversions"),
        money_sum("revenue").cast("double").alias("revenue"),
    )
    level = (
        F.col("_gid").bitwiseAND(F.lit(1)) + F.shiftright("_gid", 1).bitwiseAND(F.lit(1)) + F.shiftright("_gid", 2).bitwiseAND(F.lit(1))
    ).cast("int")
    return g.select(level.alias("level"), "campaign_id", "channel", "offer_type", "contacts", "responses", "conversions", "revenue")
