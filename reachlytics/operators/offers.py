"""Offers: what became of the treatments sent for them, and whom to contact next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, period_bounds
from ..functions.metrics import money_sum, r2


def offer_response_report(treatments: DataFrame, links: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per offer: treatments, how many were delivered, answered and converted, and the revenue they earned.

    ``links`` names the deployment that delivered a treatment; the latest link
    counts, and one without a deployment id withdraws the treatment.  A contact
    delivers a treatment of its own client only, and its revenue is split
    equally among all treatments it delivered.  Treatments are counted per
    (deployment, client, offer) before they meet the contacts, which are summed
    per (deployment, client), so no key fans out.
    """
    sent = treatments.groupBy("trtmnt_id").agg(F.min(F.struct("effect_date", "clnt_id", "offr_id")).alias("_t"))
    latest = links.groupBy("trtmnt_id").agg(F.max(F.struct("linked_at", "tactic_id")).alias("_l"))
    delivery = ["tactic_id", "client_id"]
    per_delivery = sent.join(latest, "trtmnt_id", "left").groupBy(
        F.col("_l.tactic_id").alias("tactic_id"), F.col("_t.clnt_id").alias("client_id"), F.col("_t.offr_id").alias("offr_id")
    ).agg(F.count(F.lit(1)).alias("_n"))
    shared = per_delivery.withColumn("_all", F.sum("_n").over(Window.partitionBy(*delivery)))
    outcomes = contacts.where(F.col("tactic_id").isNotNull() & F.col("client_id").isNotNull()).groupBy(*delivery).agg(
        F.lit(True).alias("_delivered"),
        F.coalesce(F.bool_or(F.col("response_flag") == 1), F.lit(False)).alias("_responded"),
        F.coalesce(F.bool_or(F.col("conversion_flag") == 1), F.lit(False)).alias("_converted"),
        money_sum("revenue").cast("double").alias("_revenue"),
    )

    def treatments_where(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("_n"))), F.lit(0)).cast("bigint")

    return shared.join(outcomes, delivery, "left").groupBy("offr_id").agg(
        F.sum("_n").cast("bigint").alias("treatments"),
        treatments_where("_delivered").alias("delivered"),
        treatments_where("_responded").alias("responded"),
        treatments_where("_converted").alias("converted"),
        r2(F.try_divide(F.lit(100.0) * treatments_where("_responded"), treatments_where("_delivered").cast("double"))).alias("response_rate"),
        F.coalesce(F.sum(F.col("_revenue") * F.col("_n") / F.col("_all")), F.lit(0.0)).alias("revenue"),
    )


def _daily_states(snapshots: DataFrame) -> DataFrame:
    """State of each (client, offer) pair per load day, with the day's place among the loaded days.

    A pair listed twice on a day has the state of its latest change.  The
    numbered days are as many as the calendar has, so they are broadcast.
    """
    days = snapshots.groupBy("effect_date").agg(F.lit(1).alias("_one"))
    order = Window.orderBy("effect_date")
    days = days.select(
        "effect_date", F.row_number().over(order).alias("_day"), F.lead("effect_date").over(order).alias("_next_date")
    )
    latest = F.max(F.struct("last_updt_ts", F.upper(F.trim("offr_sts")).alias("status"), F.col("offr_amt").alias("amount")))
    pairs = snapshots.where(F.col("clnt_id").isNotNull() & F.col("offr_id").isNotNull()).groupBy("clnt_id", "offr_id", "effect_date")
    states = pairs.agg(latest.alias("_s")).select("clnt_id", "offr_id", "effect_date", "_s.status", "_s.amount")
    return states.join(F.broadcast(days), "effect_date")


def offer_change_feed(snapshots: DataFrame) -> DataFrame:
    """What changed between each loaded day of the offer snapshots and the loaded day before.

    ``added`` and ``removed`` pairs have no old or no new values; ``changed``
    ones differ in status or amount.  All days are compared in one pass: each
    pair's days are sorted once, and a gap in them is a removal and an addition.
    """
    pair = Window.partitionBy("clnt_id", "offr_id").orderBy("_day")
    none = F.struct(F.lit(None).cast("string").alias("status"), F.lit(None).cast("double").alias("amount"))
    state = F.struct("status", "amount")
    rows = _daily_states(snapshots).select(
        "*", F.lag("_day").over(pair).alias("_before"), F.lag(state).over(pair).alias("_old"), F.lead("_day").over(pair).alias("_after")
    )
    stays = F.col("_before") == F.col("_day") - 1

    def event(day, change: str, old, new):
        return F.struct(day.alias("effect_date"), F.lit(change).alias("change"), old.alias("old"), new.alias("new"))

    here, gone = F.col("effect_date"), F.col("_next_date").isNotNull() & ~F.coalesce(F.col("_after") == F.col("_day") + 1, F.lit(False))
    events = F.array_compact(F.array(
        F.when(stays & ~F.col("_old").eqNullSafe(state), event(here, "changed", F.col("_old"), state))
        .when(~F.coalesce(stays, F.lit(False)) & (F.col("_day") > 1), event(here, "added", none, state)),
        F.when(gone, event(F.col("_next_date"), "removed", state, none)),
    ))
    return rows.select("clnt_id", "offr_id", F.explode(events).alias("_e")).select(
        "_e.effect_date", "clnt_id", "offr_id", "_e.change", F.col("_e.old.status").alias("old_status"),
        F.col("_e.new.status").alias("new_status"), F.col("_e.old.amount").alias("old_amount"), F.col("_e.new.amount").alias("new_amount"),
    )


def offer_acceptance_after_treatment(snapshots: DataFrame, treatments: DataFrame) -> DataFrame:
    """Daily acceptance rate of active offers by days since the client was last shown the offer.

    Each day that an offer is active and listed again on the next loaded day is
    one chance to accept it.  Treatment dates and chances of a pair are sorted
    together, so the latest treatment is carried along instead of joined.
    """
    pair = ["clnt_id", "offr_id"]
    days = Window.partitionBy(*pair).orderBy("_day")
    listed_next = F.lead("_day").over(days) == F.col("_day") + 1
    chances = _daily_states(snapshots).select(
        *pair, F.col("effect_date").alias("day"), "status", F.when(listed_next, F.lead("status").over(days).eqNullSafe("ACCEPTED")).alias("accepted")
    ).where((F.col("status") == "ACTIVE") & F.col("accepted").isNotNull()).drop("status")
    shown = treatments.where(F.col("clnt_id").isNotNull() & F.col("offr_id").isNotNull()).select(
        *pair, F.to_date("trtmnt_ts").alias("day"), F.lit(None).cast("boolean").alias("accepted")
    ).distinct()
    latest = F.max(F.when(F.col("accepted").isNull(), F.col("day"))).over(Window.partitionBy(*pair).orderBy("day"))
    seen = chances.unionByName(shown).select("day", "accepted", latest.alias("_shown")).where(F.col("accepted").isNotNull())
    n, taken = F.count(F.lit(1)), F.count_if(F.col("accepted"))
    return seen.groupBy(F.datediff("day", "_shown").alias("days_since_treatment")).agg(
        n.alias("chances"), taken.alias("accepted"), r2(100.0 * taken / n).alias("acceptance_rate")
    )


def next_contact_plan(profile: DataFrame, snapshot: DataFrame, best: DataFrame) -> DataFrame:
    """Clients to contact next: channel, best active offer, and contacts left before the best frequency is passed.

    A client is contacted on the channel it answers most (``client_profile``),
    as long as its recent contacts are within that channel's best frequency
    (``best_frequency``, the lowest on a tie).
    """
    limits = best.groupBy("channel").agg(F.min("optimal_contacts_per_30d").alias("_limit"))
    active = snapshot.where(F.col("clnt_id").isNotNull() & F.col("offr_id").isNotNull() & (F.upper("offr_sts") == "ACTIVE"))
    # The smallest id among the offers of the highest amount.
    highest = active.groupBy(F.col("clnt_id").alias("client_id"), "offr_amt").agg(F.min("offr_id").alias("offr_id"))
    offers = highest.groupBy("client_id").agg(F.max(F.struct("offr_amt", "offr_id")).alias("_o"))
    return (
        profile.join(limits, profile["top_channel"] == limits["channel"])
        .where(F.col("contacts_30d") <= F.col("_limit"))
        .join(offers, "client_id")
        .select("client_id", "channel", "contacts_30d", (F.col("_limit") - F.col("contacts_30d") + 1).alias("contacts_left"), "_o.offr_id", "_o.offr_amt")
    )


def client_profile(segments: DataFrame, period: DataFrame, snapshot: DataFrame, treatments: DataFrame,
                   as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One row per client with its segment, recent contacts, best-answered channel, active offers and recent treatments.

    Clients come from ``segments``, the latest offer ``snapshot`` and the
    treatments of the last ``days`` days.  Each source is reduced to one row per
    client before the joins.
    """
    start, end = period_bounds(as_of, days=days)
    known = segments.where(F.col("client_id").isNotNull()).select(
        "client_id", "client_segment", "engagement_score", "total_contacts", "last_contact_date"
    )
    by_channel = period.where(F.col("client_id").isNotNull()).groupBy("client_id", F.upper(F.trim("channel")).alias("_channel")).agg(
        F.count_if(F.col("deployment_date").between(F.lit(start), F.lit(end))).alias("_recent"),
        F.count_if(F.col("response_flag") == 1).alias("_answers"),
    )
    answered = F.col("_channel").isNotNull() & (F.col("_answers") > 0)
    contacts = by_channel.groupBy("client_id").agg(
        F.sum("_recent").alias("contacts_30d"),
        F.min(F.when(answered, F.struct(-F.col("_answers"), F.col("_channel").alias("channel"))))["channel"].alias("top_channel"),
    )
    offers = snapshot.where(F.col("clnt_id").isNotNull()).groupBy(F.col("clnt_id").alias("client_id")).agg(
        F.count_distinct(F.when(F.upper("offr_sts") == "ACTIVE", F.col("offr_id"))).alias("active_offers")
    )
    recent = treatments.where(F.col("clnt_id").isNotNull() & F.to_date("trtmnt_ts").between(F.lit(start), F.lit(end)))
    treated = recent.groupBy(F.col("clnt_id").alias("client_id")).agg(F.count_distinct("trtmnt_id").alias("treatments_30d"))
    joined = known.join(contacts, "client_id", "left").join(offers, "client_id", "full_outer").join(treated, "client_id", "full_outer")

    def number(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return joined.select(*known.columns, number("contacts_30d"), "top_channel", number("active_offers"), number("treatments_30d"))
