"""Exact reach of campaigns over any run of months, from their clients per month.

Distinct counts of single months cannot be added up.  But a client reached in a
run of months is new to it in exactly one month: the one whose previous month
with a contact lies before the run.  Counting each month's clients by that
previous month gives a small table that answers every run exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import year_month


def monthly_clients(contacts: DataFrame) -> DataFrame:
    """One row per campaign, month and client (NULL one of them): contacts and whether the client responded."""
    return contacts.groupBy("campaign_id", year_month("deployment_date").alias("year_month"), "client_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.coalesce(F.bool_or(F.col("response_flag") == 1), F.lit(False)).alias("responded")
    )


def reach_by_period(months: DataFrame) -> DataFrame:
    """Contacts, distinct clients and responding clients for every run of a campaign's months.

    ``months`` is the table of ``monthly_clients``.  Only counts per campaign,
    month and previous month are combined into runs.
    """
    timeline = Window.partitionBy("campaign_id", "client_id").orderBy("year_month")
    answered = F.when(F.col("responded"), F.col("year_month"))
    before = timeline.rowsBetween(Window.unboundedPreceding, -1)
    seen = months.select(
        "campaign_id", "year_month", "client_id", "contacts", "responded",
        F.lag("year_month").over(timeline).alias("_seen"), F.max(answered).over(before).alias("_answered"),
    )
    known = F.col("client_id").isNotNull()
    counts = seen.groupBy("campaign_id", "year_month", "_seen", "_answered").agg(
        F.sum("contacts").alias("_n"), F.count_if(known).alias("_c"), F.count_if(known & F.col("responded")).alias("_r")
    )
    listed = counts.groupBy("campaign_id").agg(F.sort_array(F.collect_set("year_month")).alias("_months"))
    starts = listed.select("campaign_id", "_months", F.explode("_months").alias("from_month"))
    runs = starts.select("campaign_id", "from_month", F.explode("_months").alias("to_month")).where("from_month <= to_month")
    inside = F.col("r.campaign_id").eqNullSafe(F.col("c.campaign_id")) & F.col("year_month").between(F.col("from_month"), F.col("to_month"))

    def new_to_run(previous: str, n: str):
        return F.sum(F.when(F.coalesce(F.col(previous) < F.col("from_month"), F.lit(True)), F.col(n)).otherwise(0))

    return runs.alias("r").join(counts.alias("c"), inside).groupBy("r.campaign_id", "from_month", "to_month").agg(
        F.sum("_n").alias("contacts"), new_to_run("_seen", "_c").alias("unique_clients"), new_to_run("_answered", "_r").alias("responding_clients")
    )
