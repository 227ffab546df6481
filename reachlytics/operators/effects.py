"""Effects told apart from timing, chance and mix: who answers how fast, which contact
frequencies really convert differently, and which creatives do better than their campaign.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.dates import DEFAULT_AS_OF, to_date


def response_delay_curve(contacts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per campaign, the share of contacts answered within each number of days (Kaplan-Meier).

    A contact without an answer yet counts only for the days it could be watched
    until ``as_of``, so recent contacts do not lower the curve.  Rows whose flag
    and dates contradict each other are left out.  Contacts are counted per
    campaign and day before the windows, which then run over a few hundred rows.
    """
    end = F.lit(to_date(as_of))
    flag, sent, answer = F.col("response_flag"), F.col("deployment_date"), F.col("response_date")
    answered = (flag == 1) & answer.between(sent, end)
    waiting = (flag == 0) | ((flag == 1) & (answer > end))
    days = F.when(answered, F.datediff(answer, sent)).when(waiting, F.datediff(end, sent))
    counts = (
        contacts.select("campaign_id", days.alias("days"), F.when(answered, 1).otherwise(0).alias("_a"))
        .where(F.col("days").isNotNull())
        .groupBy("campaign_id", "days")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_a").alias("answered"))
    )
    campaign = Window.partitionBy("campaign_id").orderBy("days")
    later = campaign.rowsBetween(0, Window.unboundedFollowing)
    steps = counts.withColumn("at_risk", F.sum("_n").over(later)).where(F.col("answered") > 0)
    left = F.collect_list(1 - F.col("answered") / F.col("at_risk")).over(campaign.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select(
        "campaign_id", "days", "at_risk", F.col("answered").cast("bigint").alias("answered"),
        (1 - F.aggregate(left, F.lit(1.0), lambda product, share: product * share)).alias("answered_share"),
    )


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least this far from zero."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))


def frequency_lift_test(outcomes: DataFrame, optimal: DataFrame, window: int = 30, level: float = 0.05) -> DataFrame:
    """Test each frequency's conversion against its channel's lowest one, with false finds under control.

    Contacts of one client are alike, so every client counts once per cell, with
    its own conversion rate there.  With many cells some look good by chance;
    the Benjamini-Hochberg adjustment keeps the expected share of such finds
    among all significant rows at ``level``.

    ``outcomes`` holds ``contact_outcomes`` and ``optimal`` the cells to test
    (``optimal_frequency``).  Only those few cells reach the last windows and
    the normal distribution, which Spark has no function for.
    """
    bucket = f"contacts_last_{window}d"
    cell = ["channel", bucket]
    clients = outcomes.where(F.col("client_id").isNotNull()).groupBy("client_id", *cell).agg(
        F.try_divide(F.sum("converted"), F.sum("conversion_known").cast("double")).alias("_v")
    )
    sums = clients.where(F.col("_v").isNotNull()).groupBy(*cell).agg(
        F.count("_v").alias("_n"), F.sum("_v").alias("_s"), F.sum(F.col("_v") * F.col("_v")).alias("_q"),
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
    )
    tested = optimal.select(*cell, "conversion_lift_pct").alias("o").join(
        sums.alias("s"), F.col("o.channel").eqNullSafe(F.col("s.channel")) & (F.col(f"o.{bucket}") == F.col(f"s.{bucket}")), "left"
    ).select("o.*", *[F.col(c) for c in ("_n", "_s", "_q", "_lo", "_hi")])
    channel = Window.partitionBy("channel").orderBy(bucket)
    base = {c: F.first(c).over(channel.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{c}0") for c in ("_n", "_s", "_q", "_lo", "_hi")}
    pairs = tested.select("*", F.row_number().over(channel).alias("_i"), *base.values()).where(F.col("_i") > 1)
    n = F.col("_n") + F.col("_n0")
    mean = (F.col("_s") + F.col("_s0")) / n
    variance = (F.col("_q") + F.col("_q0")) / n - mean * mean
    differ = F.greatest("_hi", "_hi0") > F.least("_lo", "_lo0")
    z = (F.col("_s") / F.col("_n") - F.col("_s0") / F.col("_n0")) / F.sqrt(variance * (1 / F.col("_n") + 1 / F.col("_n0")))
    comparable = F.col("_n").isNotNull() & F.col("_n0").isNotNull() & differ
    scored = pairs.select(*cell, "conversion_lift_pct", _two_sided(F.when(comparable, z).otherwise(0.0)).alias("_p"))
    by_p = Window.orderBy("_p", *[F.col(c).asc_nulls_first() for c in cell])
    ranked = scored.select("*", F.row_number().over(by_p).alias("_rank"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_m"))
    at_most = F.min(F.col("_p") * F.col("_m") / F.col("_rank")).over(by_p.rowsBetween(0, Window.unboundedFollowing))
    return ranked.withColumn("_adjusted", F.least(at_most, F.lit(1.0))).select(
        "channel", bucket, "conversion_lift_pct", F.round("_p", 6).alias("p_value"),
        F.round("_adjusted", 6).alias("adjusted_p_value"), (F.col("_adjusted") <= level).alias("significant"),
    )


def creative_comparison(contacts: DataFrame) -> DataFrame:
    """Per campaign and creative: responses against what the campaign usually gets on the same channels.

    A creative used mostly on a strong channel would look good by itself; here
    each contact is expected to bring the usual rate of its campaign and channel
    (compared without case and surrounding spaces).  An index over 100 means
    that the creative is answered more than usual.
    """
    known = contacts.where(F.col("campaign_id").isNotNull() & F.col("response_flag").isin(0, 1))
    channel = F.upper(F.trim("channel")).alias("_channel")
    cells = known.groupBy("campaign_id", "creative_id", channel).agg(F.count(F.lit(1)).alias("_n"), F.sum("response_flag").alias("_r"))
    usual = cells.groupBy("campaign_id", "_channel").agg((F.sum("_r") / F.sum("_n")).alias("_rate"))
    same = (F.col("c.campaign_id") == F.col("u.campaign_id")) & F.col("c._channel").eqNullSafe(F.col("u._channel"))
    return cells.alias("c").join(usual.alias("u"), same).groupBy("c.campaign_id", "creative_id").agg(
        F.sum("_n").alias("contacts"), F.sum("_r").alias("responses"), F.sum(F.col("_n") * F.col("_rate")).alias("expected_responses")
    ).withColumn("response_index", F.try_divide(F.lit(100.0) * F.col("responses"), F.col("expected_responses")))
