"""Conversion attribution to campaigns: last touch and equal split over a trailing window.

Both are range or as-of joins between conversion events and contacts of the
same client.  Events and touches are first reduced to (client, day) rows, so
a very active client costs at most one row per day on each side:

* last touch: events and touch days are merged into one timeline per client
  and the latest touch day on or before each event day is carried forward with
  ``last(..., ignorenulls=True)``;
* linear: each event day is expanded to the ``days + 1`` days it looks back
  over (a fixed fan-out) and equi-joined with the touch days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import money


def conversion_events(dep: DataFrame) -> DataFrame:
    """Conversions per (client, conversion day): how many and their revenue (NULL counts 0)."""
    ev = dep.where((F.col("conversion_flag") == 1) & F.col("conversion_date").isNotNull() & F.col("client_id").isNotNull())
    return ev.groupBy("client_id", F.col("conversion_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_events"), F.sum(F.coalesce(money("revenue"), F.lit(0).cast("decimal(24,8)"))).alias("_value")
    )


def touch_days(dep: DataFrame) -> DataFrame:
    """Touches per (client, day, campaign) and per (client, day) in total."""
    t = dep.where(F.col("client_id").isNotNull() & F.col("deployment_date").isNotNull())
    per = t.groupBy("client_id", F.col("deployment_date").alias("_day"), "campaign_id").agg(F.count(F.lit(1)).alias("_k"))
    return per.withColumn("_total", F.sum("_k").over(Window.partitionBy("client_id", "_day")))


def _credit(events_on: DataFrame, touches: DataFrame) -> DataFrame:
    """Split each event day's conversions and value over the matched touches by campaign share."""
    share = F.col("_k") / F.col("_total")
    credited = events_on.join(touches, ["client_id", "_day"], "inner").select(
        "campaign_id",
        (F.col("_events") * share).alias("_c"),
        (F.col("_value").cast("double") * share).alias("_v"),
    )
    return credited.groupBy("campaign_id").agg(
        F.sum("_c").cast("double").alias("credited_conversions"), F.sum("_v").cast("double").alias("credited_revenue")
    )


def last_touch_attribution(dep: DataFrame) -> DataFrame:
    """Credit each conversion to the client's touches on the latest touch day on or before it."""
    events = conversion_events(dep)
    touches = touch_days(dep)
    days = dep.where(F.col("client_id").isNotNull() & F.col("deployment_date").isNotNull()).select(
        "client_id", F.col("deployment_date").alias("_day")
    ).distinct()
    timeline = days.withColumn("_touch", F.col("_day")).unionByName(events, allowMissingColumns=True)
    # On one day the touch comes first, so a conversion on a touch day is credited to that day.
    w = Window.partitionBy("client_id").orderBy("_day", F.col("_touch").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    carried = timeline.withColumn("_last", F.last("_touch", ignorenulls=True).over(w))
    credited = carried.where(F.col("_events").isNotNull() & F.col("_last").isNotNull())
    return _credit(credited.select("client_id", F.col("_last").alias("_day"), "_events", "_value"), touches)


def linear_touch_attribution(dep: DataFrame, days: int = 30) -> DataFrame:
    """Split each conversion equally among the client's touches within ``[conversion - days, conversion]``."""
    events = conversion_events(dep)
    touches = touch_days(dep)
    back = events.select(
        "client_id", "_events", "_value", F.col("_day").alias("_event_day"),
        F.explode(F.sequence(F.date_sub("_day", int(days)), F.col("_day"))).alias("_day"),
    )
    matched = back.join(touches.drop("_total"), ["client_id", "_day"], "inner")
    matched = matched.withColumn("_total", F.sum("_k").over(Window.partitionBy("client_id", "_event_day")))
    share = F.col("_k") / F.col("_total")
    credited = matched.select(
        "campaign_id", (F.col("_events") * share).alias("_c"), (F.col("_value").cast("double") * share).alias("_v")
    )
    return credited.groupBy("campaign_id").agg(
        F.sum("_c").cast("double").alias("credited_conversions"), F.sum("_v").cast("double").alias("credited_revenue")
    )
