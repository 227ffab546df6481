"""Audience views: who was reached by what, when clients respond, and what followed offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import year_month
from ..functions.metrics import r2


def response_latency_distribution(dep: DataFrame) -> DataFrame:
    """Per channel and days from contact to response: responses and the cumulative share of the channel."""
    r = dep.where((F.col("response_flag") == 1) & F.col("response_date").isNotNull())
    g = r.groupBy("channel", F.datediff("response_date", "deployment_date").cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("responses")
    )
    upto = Window.partitionBy("channel").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("channel")
    return g.select(
        "channel",
        "days",
        F.col("responses").cast("bigint").alias("responses"),
        (F.sum("responses").over(upto) / F.sum("responses").over(whole)).cast("double").alias("cumulative_share"),
    )


def campaign_overlap(dep: DataFrame) -> DataFrame:
    """For every pair of campaigns, the clients both reached, and each campaign's clients.

    Clients are first reduced to their sorted campaign set (bounded by the
    number of campaigns) and identical sets are counted together, so pairs are
    emitted once per distinct set, not once per client.
    """
    pairs = dep.where(F.col("client_id").isNotNull() & F.col("campaign_id").isNotNull())
    sets = pairs.groupBy("client_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("_set"))
    by_set = sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_clients"))
    a = by_set.select("_set", "_clients", F.posexplode("_set").alias("_i", "campaign_a"))
    ab = a.select("_clients", "_i", "campaign_a", F.posexplode("_set").alias("_j", "campaign_b")).where(F.col("_i") < F.col("_j"))
    shared = ab.groupBy("campaign_a", "campaign_b").agg(F.sum("_clients").cast("bigint").alias("shared_clients"))
    per = a.groupBy(F.col("campaign_a").alias("_c")).agg(F.sum("_clients").cast("bigint").alias("_n"))
    out = shared.join(per.select(F.col("_c").alias("campaign_a"), F.col("_n").alias("clients_a")), "campaign_a")
    out = out.join(per.select(F.col("_c").alias("campaign_b"), F.col("_n").alias("clients_b")), "campaign_b")
    return out.select("campaign_a", "campaign_b", "shared_clients", "clients_a", "clients_b")


def channel_mix_per_client(dep: DataFrame) -> DataFrame:
    """Clients grouped by the exact set of channels that reached them, with contacts and conversions."""
    c = dep.where(F.col("client_id").isNotNull())
    per = c.groupBy("client_id").agg(
        F.array_join(F.array_sort(F.collect_set("channel")), "+").alias("channel_set"),
        F.count(F.lit(1)).alias("_contacts"),
        F.sum("conversion_flag").alias("_conv"),
    )
    return per.groupBy("channel_set").agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.sum("_contacts").cast("bigint").alias("contacts"),
        F.sum("_conv").cast("bigint").alias("conversions"),
    )


def cohort_response_by_first_month(dep: DataFrame) -> DataFrame:
    """Cohorts by month of first contact: active and responding clients in each later month."""
    c = dep.where(F.col("client_id").isNotNull())
    month = F.trunc("deployment_date", "month")
    cm = c.groupBy("client_id", month.alias("_m")).agg(F.max(F.col("response_flag") == 1).alias("_resp"))
    first = cm.groupBy("client_id").agg(F.min("_m").alias("_cohort"))
    j = cm.join(first, "client_id")
    g = j.groupBy("_cohort", F.months_between("_m", "_cohort").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_clients"),
        F.count_if(F.coalesce(F.col("_resp"), F.lit(False))).cast("bigint").alias("responding_clients"),
    )
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    return g.join(sizes, "_cohort").select(
        year_month("_cohort").alias("cohort_month"), "months_since", "cohort_size", "active_clients", "responding_clients"
    )


def treatment_window_outcomes(treatments: DataFrame, dep: DataFrame, window_days: int = 14) -> DataFrame:
    """Per treatment channel: treatments, treated clients and treatments followed by a response
    within ``window_days`` days.

    Treatments are one row per id (earliest load day) with a client.  Each
    response day is expanded to the ``window_days + 1`` treatment days it
    follows (a fixed fan-out) and matched by an equi-join.
    """
    first = treatments.groupBy("trtmnt_id").agg(
        F.min_by(F.struct("clnt_id", "chnl", "trtmnt_ts"), F.col("effect_date")).alias("_t")
    ).select("trtmnt_id", "_t.clnt_id", "_t.chnl", F.to_date("_t.trtmnt_ts").alias("_day"))
    first = first.where(F.col("clnt_id").isNotNull())
    resp = dep.where((F.col("response_flag") == 1) & F.col("response_date").isNotNull() & F.col("client_id").isNotNull())
    covered = resp.select(
        F.col("client_id").alias("clnt_id"),
        F.explode(F.sequence(F.date_sub("response_date", int(window_days)), F.col("response_date"))).alias("_day"),
    ).distinct()
    marked = first.join(covered.withColumn("_followed", F.lit(True)), ["clnt_id", "_day"], "left")
    g = marked.groupBy("chnl").agg(
        F.count(F.lit(1)).cast("bigint").alias("treatments"),
        F.count_distinct("clnt_id").cast("bigint").alias("treated_clients"),
        F.count_if(F.coalesce(F.col("_followed"), F.lit(False))).cast("bigint").alias("followed"),
    )
    return g.withColumn("follow_rate", r2(F.try_divide(F.lit(100.0) * F.col("followed"), F.col("treatments").cast("double"))))


def response_by_weekday(dep: DataFrame) -> DataFrame:
    """Per channel and weekday of contact (1 = Sunday .. 7 = Saturday): contacts and outcome rates.

    Tells which days a channel's contacts are answered; one partial aggregate.
    """
    g = dep.groupBy("channel", F.dayofweek("deployment_date").alias("weekday")).agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.sum("response_flag").alias("_r"),
        F.count("response_flag").alias("_rm"),
        F.sum("conversion_flag").alias("_c"),
        F.count("conversion_flag").alias("_cm"),
    )
    return g.select(
        "channel",
        F.col("weekday").cast("int").alias("weekday"),
        "contacts",
        r2(F.try_divide(F.lit(100.0) * F.col("_r"), F.col("_rm").cast("double"))).alias("response_rate"),
        r2(F.try_divide(F.lit(100.0) * F.col("_c"), F.col("_cm").cast("double"))).alias("conversion_rate"),
    )
