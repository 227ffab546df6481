"""Contact pressure per client: daily load, rolling windows, bursts, caps and gaps.

Everything starts from the (client, day) table: a map-side partial aggregate
turns any number of contacts of one client on one day into one row, so every
window below is partitioned by client over at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import r2


def client_days(dep: DataFrame, by: Sequence[str] = ("client_id",), date_col: str = "deployment_date") -> DataFrame:
    """Contacts (and summed non-NULL response flags) per ``by`` and day."""
    return dep.where(F.col(date_col).isNotNull()).groupBy(*by, date_col).agg(
        F.count(F.lit(1)).alias("contacts_day"), F.sum("response_flag").alias("_responses")
    )


def _trailing(days_back: int, by: Sequence[str], date_col: str = "deployment_date"):
    return Window.partitionBy(*by).orderBy(F.unix_date(F.col(date_col))).rangeBetween(-int(days_back), 0)


def client_daily_pressure(dep: DataFrame) -> DataFrame:
    """Per client and contact day: contacts that day and in the 31 and 91 days ending that day."""
    days = client_days(dep)
    return days.select(
        "client_id",
        "deployment_date",
        F.col("contacts_day").cast("bigint").alias("contacts_day"),
        F.sum("contacts_day").over(_trailing(30, ["client_id"])).cast("bigint").alias("contacts_31d"),
        F.sum("contacts_day").over(_trailing(90, ["client_id"])).cast("bigint").alias("contacts_91d"),
    )


def over_contacted_clients(dep: DataFrame, min_contacts: int = 8, days_back: int = 30) -> DataFrame:
    """Clients whose contacts within ``[d - 30, d]`` reached ``min_contacts`` on some contact day,
    with the peak, the first day it was reached and the client's contacts in the period."""
    days = client_days(dep.where(F.col("client_id").isNotNull()))
    days = days.select("client_id", "deployment_date", "contacts_day",
                       F.sum("contacts_day").over(_trailing(days_back, ["client_id"])).alias("_w"))
    per = days.groupBy("client_id").agg(
        F.max("_w").alias("peak_contacts"),
        F.min_by("deployment_date", F.struct(-F.col("_w"), F.col("deployment_date"))).alias("peak_date"),
        F.sum("contacts_day").alias("total_contacts"),
    )
    return per.where(F.col("peak_contacts") >= int(min_contacts)).select(
        "client_id",
        F.col("peak_contacts").cast("bigint").alias("peak_contacts"),
        "peak_date",
        F.col("total_contacts").cast("bigint").alias("total_contacts"),
    )


def frequency_cap_breaches(dep: DataFrame, cap: int = 3, days: int = 7) -> DataFrame:
    """Per channel: client-days where a client had more than ``cap`` contacts of that channel
    within ``days`` days, the clients concerned and the greatest window count."""
    cd = client_days(dep.where(F.col("client_id").isNotNull()), by=("client_id", "channel"))
    cd = cd.select("client_id", "channel",
                   F.sum("contacts_day").over(_trailing(int(days) - 1, ["client_id", "channel"])).alias("_w"))
    g = cd.groupBy("channel").agg(
        F.count_if(F.col("_w") > int(cap)).cast("bigint").alias("breach_days"),
        F.count_distinct(F.when(F.col("_w") > int(cap), F.col("client_id"))).cast("bigint").alias("clients_breaching"),
        F.max("_w").cast("bigint").alias("max_window_count"),
    )
    return g.where(F.col("breach_days") > 0)


def client_contact_bursts(dep: DataFrame, gap_days: int = 7) -> DataFrame:
    """Each client's contacts split into bursts separated by more than ``gap_days`` quiet days."""
    days = client_days(dep.where(F.col("client_id").isNotNull()))
    w = Window.partitionBy("client_id").orderBy("deployment_date")
    gap = F.datediff("deployment_date", F.lag("deployment_date").over(w))
    days = days.withColumn("_new", F.when(gap.isNull() | (gap > int(gap_days)), 1).otherwise(0))
    days = days.withColumn("_burst", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return days.groupBy("client_id", "_burst").agg(
        F.min("deployment_date").alias("burst_start"),
        F.max("deployment_date").alias("burst_end"),
        F.sum("contacts_day").cast("bigint").alias("contacts"),
        F.sum("_responses").cast("bigint").alias("responses"),
    ).drop("_burst")


def gap_band(days: str = "days_since_last_contact"):
    """Label of the gap since the previous contact: first, 0, 1-7, 8-30, 31-90, 91+."""
    d = F.col(days)
    return (
        F.when(d.isNull(), "first").when(d == 0, "0").when(d <= 7, "1-7").when(d <= 30, "8-30").when(d <= 90, "31-90").otherwise("91+")
    )


def contact_gap_distribution(dep: DataFrame) -> DataFrame:
    """Per channel and gap band: contacts and response rate (non-NULL flags).

    Only the first contact of a client's day has a gap to an earlier day; the
    day's other contacts follow on the same day.  So one row per client and day
    goes through the window, and band ``0`` is each channel's total less these
    first contacts.  The first contact is the one with the smallest id (NULL
    last), then the smallest other columns, as in ``contact_frequency``.
    """
    dated = dep.where(F.col("deployment_date").isNotNull())
    others = [c for c in dated.columns if c not in ("client_id", "deployment_date", "tactic_id")]
    earliest = F.min(F.struct(F.col("tactic_id").isNull().alias("_no_id"), "tactic_id", *others))
    days = dated.groupBy("client_id", "deployment_date").agg(earliest.alias("_first"))
    gap = F.datediff("deployment_date", F.lag("deployment_date").over(Window.partitionBy("client_id").orderBy("deployment_date")))
    firsts = days.select("_first.channel", "_first.response_flag", gap.alias("days_since_last_contact"))
    sums = {"contacts": F.count(F.lit(1)), "_responses": F.coalesce(F.sum("response_flag"), F.lit(0)), "_known": F.count("response_flag")}
    named = [total.alias(name) for name, total in sums.items()]
    by_band = firsts.groupBy("channel", gap_band().alias("gap_band")).agg(*named)
    same_day = F.lit("0").alias("gap_band")
    parts = by_band.unionByName(dated.groupBy("channel", same_day).agg(*named)).unionByName(
        by_band.select("channel", same_day, *[(-F.col(name)).alias(name) for name in sums])
    )
    g = parts.groupBy("channel", "gap_band").agg(*[F.sum(name).alias(name) for name in sums]).where(F.col("contacts") > 0)
    rate = r2(F.try_divide(F.lit(100.0) * F.col("_responses"), F.col("_known").cast("double")))
    return g.select("channel", "gap_band", F.col("contacts").cast("bigint").alias("contacts"), rate.alias("response_rate"))


def campaign_saturation(dep: DataFrame, days: int = 30) -> DataFrame:
    """Per campaign and month: contacts, and those to a client the same campaign had already
    contacted in the ``days`` days before (same-day contacts do not count as earlier).

    Works on the (client, campaign, day) table, so the trailing window is
    bounded by calendar days per client and campaign.
    """
    cd = client_days(dep.where(F.col("client_id").isNotNull()), by=("client_id", "campaign_id"))
    earlier = Window.partitionBy("client_id", "campaign_id").orderBy(F.unix_date("deployment_date")).rangeBetween(-int(days), -1)
    cd = cd.withColumn("_before", F.coalesce(F.sum("contacts_day").over(earlier), F.lit(0)))
    g = cd.groupBy("campaign_id", F.date_format("deployment_date", "yyyy-MM").alias("year_month")).agg(
        F.sum("contacts_day").cast("bigint").alias("contacts"),
        F.sum(F.when(F.col("_before") > 0, F.col("contacts_day")).otherwise(F.lit(0))).cast("bigint").alias("repeat_contacts"),
    )
    return g.withColumn("repeat_share", r2(F.try_divide(F.lit(100.0) * F.col("repeat_contacts"), F.col("contacts").cast("double"))))


def channel_switch_effect(freq: DataFrame) -> DataFrame:
    """Response rate of contacts by whether the client's previous contact came through the same channel.

    The previous contact is the timeline row numbered one less; joining on
    (client, contact number) pairs each row with it without a row-level
    window over a client's whole timeline.
    """
    f = freq.where(F.col("client_id").isNotNull())
    prev = f.select("client_id", (F.col("contact_number") + 1).alias("contact_number"), F.col("channel").alias("_prev_channel"))
    j = f.join(prev, ["client_id", "contact_number"], "left")
    switch = (
        F.when(F.col("contact_number") == 1, F.lit("first"))
        .when(F.col("_prev_channel").eqNullSafe(F.col("channel")), F.lit("same"))
        .otherwise(F.lit("switched"))
    )
    return j.groupBy("channel", switch.alias("previous_channel")).agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        r2(F.try_divide(F.lit(100.0) * F.sum("response_flag"), F.count("response_flag").cast("double"))).alias("response_rate"),
    )
