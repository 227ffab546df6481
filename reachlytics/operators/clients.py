"""Per-client engagement, scores and segments.

The per-client aggregate is a single ``groupBy(client_id)``; its partial
aggregate collapses a very active client to one row per input partition before
the shuffle, so the heaviest client costs no more than any other in the reduce.
Per-client results are returned, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, to_date
from ..functions.metrics import money, money_ratio, money_sum, r2
from ..functions.ranking import count_below
from ..sources.workspace import cut_lineage

ENGAGEMENT_COLUMNS = (
    "client_id",
    "total_contacts",
    "total_responses",
    "total_conversions",
    "total_revenue",
    "first_contact_date",
    "last_contact_date",
    "response_rate",
    "conversion_rate",
    "revenue_per_contact",
    "days_since_last_contact",
    "customer_lifetime_days",
    "engagement_score",
)

# Ordered segment rules over the rounded engagement columns: (label, condition).
# The first rule that holds wins; a NULL condition does not hold.
DEFAULT_SEGMENT_RULES: tuple[tuple[str, str], ...] = (
    ("High Value", "conversion_rate >= 10 AND total_revenue >= 1000"),
    ("Medium Value", "conversion_rate >= 5 OR total_revenue >= 500"),
    ("Engaged Non-Converter", "response_rate >= 20"),
    ("Over-Contacted", "total_contacts >= 10"),
)
DEFAULT_SEGMENT = "Low Engagement"

# Weights of the capped engagement score: response rate, conversion rate and
# the revenue term (revenue per contact / 100, at most 1).
SCORE_WEIGHTS = (0.3, 0.5, 20)
# Weights of the linear score over response, conversion and revenue per contact.
LINEAR_WEIGHTS = (0.3, 0.5, 0.2)


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,2)")


def capped_score(rr: Column, cr: Column, rpc: Column, weights=SCORE_WEIGHTS) -> Column:
    """``r2(w1 rr + w2 cr + w3 min(rpc / 100, 1))`` in exact decimal arithmetic, NULL if any input is NULL.

    The inputs are already rounded to two places, so decimal arithmetic makes
    the half-up rounding of the score exact.
    """
    w1, w2, w3 = (F.lit(str(w)).cast("decimal(6,2)") for w in weights)
    term = F.least(_dec(rpc) / F.lit(100).cast("decimal(3,0)"), F.lit(1).cast("decimal(3,0)"))
    s = w1 * _dec(rr) + w2 * _dec(cr) + w3 * term
    s = F.when(rr.isNull() | cr.isNull() | rpc.isNull(), F.lit(None)).otherwise(F.round(s, 2))
    return s.cast("double")


def client_engagement(
    dep: DataFrame,
    as_of=DEFAULT_AS_OF,
    score: str = "capped",
    count: str = "rows",
    percent: bool = True,
    rounded: bool = True,
) -> DataFrame:
    """Per-client totals, rates, recency, tenure and an engagement score.

    ``score="capped"``: ``r2(0.3 response_rate + 0.5 conversion_rate + 20 min(revenue_per_contact/100, 1))``
    from the rounded columns.  ``score="linear"``: ``0.3 R/n + 0.5 C/n + 0.2 V/n``,
    unrounded and unbounded.  NULL-client rows form one client.
    """
    if score not in ("capped", "linear"):
        raise ValueError("score must be 'capped' or 'linear'")
    n = F.count(F.lit(1)) if count == "rows" else F.count(F.col("tactic_id"))
    g = dep.groupBy("client_id").agg(n.alias("total_contacts"), *engagement_sums())
    return finish_client_engagement(g, as_of, score, percent, rounded)


def engagement_sums() -> list:
    """Mergeable per-client aggregates behind the engagement metrics."""
    return [
        F.sum("response_flag").alias("total_responses"),
        F.sum("conversion_flag").alias("total_conversions"),
        money_sum("revenue").alias("total_revenue"),
        F.min("deployment_date").alias("first_contact_date"),
        F.max("deployment_date").alias("last_contact_date"),
    ]


def finish_client_engagement(
    g: DataFrame, as_of=DEFAULT_AS_OF, score: str = "capped", percent: bool = True, rounded: bool = True
) -> DataFrame:
    """Engagement metrics and score from per-client ``total_contacts`` and ``engagement_sums``."""
    if score not in ("capped", "linear"):
        raise ValueError("score must be 'capped' or 'linear'")
    day = to_date(as_of)
    scale = 100.0 if percent else 1.0
    rnd = r2 if rounded else (lambda c: c)
    N, R, C, V = (F.col(c) for c in ("total_contacts", "total_responses", "total_conversions", "total_revenue"))
    g = g.select(
        "client_id",
        N.cast("bigint").alias("total_contacts"),
        R.cast("bigint").alias("total_responses"),
        C.cast("bigint").alias("total_conversions"),
        V.cast("double").alias("total_revenue"),
        "first_contact_date",
        "last_contact_date",
        rnd(F.try_divide(F.lit(scale) * R, N.cast("double"))).alias("response_rate"),
        rnd(F.try_divide(F.lit(scale) * C, N.cast("double"))).alias("conversion_rate"),
        rnd(money_ratio(V, N)).cast("double").alias("revenue_per_contact"),
        F.datediff(F.lit(day), F.col("last_contact_date")).cast("int").alias("days_since_last_contact"),
        F.datediff("last_contact_date", "first_contact_date").cast("int").alias("customer_lifetime_days"),
    )
    if score == "capped":
        s = capped_score(F.col("response_rate"), F.col("conversion_rate"), F.col("revenue_per_contact"))
    else:
        a, b, c = LINEAR_WEIGHTS
        nd = F.col("total_contacts").cast("double")
        s = (
            F.lit(a) * F.try_divide(F.col("total_responses").cast("double"), nd)
            + F.lit(b) * F.try_divide(F.col("total_conversions").cast("double"), nd)
            + F.lit(c) * F.try_divide(F.col("total_revenue"), nd)
        )
    return g.withColumn("engagement_score", s)


def segment_expr(rules: Sequence[tuple[str, str]] = DEFAULT_SEGMENT_RULES, default: str = DEFAULT_SEGMENT) -> Column:
    """Ordered ``CASE WHEN`` over SQL conditions; the first that holds wins."""
    out = None
    for label, cond in rules:
        out = F.when(F.expr(cond), F.lit(label)) if out is None else out.when(F.expr(cond), F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def client_segments(
    engagement: DataFrame,
    rules: Sequence[tuple[str, str]] = DEFAULT_SEGMENT_RULES,
    default: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Give every client exactly one segment by ordered business rules."""
    return engagement.withColumn("client_segment", segment_expr(rules, default))


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Per segment: clients, contacts, revenue and average engagement score."""
    return segments.groupBy("client_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.sum("total_contacts").cast("bigint").alias("total_contacts"),
        money_sum("total_revenue").cast("double").alias("total_revenue"),
        r2(F.avg(money("engagement_score"))).cast("double").alias("avg_engagement_score"),
    )


def engagement_score_histogram(segments: DataFrame, width: int = 10) -> DataFrame:
    """Clients per segment and ``width``-point band of the engagement score (NULL score, NULL band)."""
    band = (F.floor(F.col("engagement_score") / F.lit(float(width))) * F.lit(width)).cast("bigint")
    return segments.groupBy("client_segment", band.alias("band")).agg(F.count(F.lit(1)).cast("bigint").alias("clients"))


def segment_migration(before: DataFrame, after: DataFrame, absent: str = "Absent") -> DataFrame:
    """Clients moving between segments from one segmentation to a later one.

    A full outer join on the (non-NULL) client id pairs both sides; a client
    missing on one side is ``absent`` there.  The join shuffles both sides by
    client; per-client rows are unique on each side, so no key fans out.
    """
    b = before.where(F.col("client_id").isNotNull()).select("client_id", F.col("client_segment").alias("from_segment"))
    a = after.where(F.col("client_id").isNotNull()).select("client_id", F.col("client_segment").alias("to_segment"))
    j = b.join(a, "client_id", "full_outer")
    return j.groupBy(
        F.coalesce("from_segment", F.lit(absent)).alias("from_segment"),
        F.coalesce("to_segment", F.lit(absent)).alias("to_segment"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("clients"))


def rfm_scores(dep: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every (non-NULL) client by rank among all clients.

    For a value x among N clients, ``q(x) = 1 + floor(5 L / N)`` with L the
    clients holding a strictly smaller value; ties share q.  So q rises where x
    passes one of four order statistics.  These bounds come from each measure's
    distinct values, and every client is scored against them in place: no join
    and no sort of clients.  The per-client totals are checkpointed, so the log
    is read once.
    """
    day = to_date(as_of)
    per = cut_lineage(dep.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.datediff(F.lit(day), F.max("deployment_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.coalesce(money_sum("revenue").cast("double"), F.lit(0.0)).alias("monetary"),
    ))

    def fifth(measure: str) -> Column:
        values = per.groupBy(measure).agg(F.count(F.lit(1)).alias("_cnt"))
        if measure == "monetary":
            ranked = count_below(values, measure, "_cnt")
        else:
            # Recency takes at most one value per day of the period and a contact
            # count at most sqrt(2 x rows) distinct values, so one ordered window
            # over the distinct values is bounded.
            ranked = values.select(
                measure,
                F.coalesce(F.sum("_cnt").over(Window.orderBy(measure).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_below"),
                F.sum("_cnt").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
            )
        # The k-th bound is the largest value with 5 L < k N.
        bounds = ranked.agg(
            F.array(*[F.max(F.when(F.lit(5) * F.col("_below") < F.lit(k) * F.col("_total"), F.col(measure))) for k in range(1, 5)])
        ).scalar()
        return sum(((F.col(measure) > bounds[k]).cast("int") for k in range(4)), F.lit(1))

    scored = per.select("*", (F.lit(6) - fifth("recency_days")).alias("r_score"), fifth("frequency").alias("f_score"), fifth("monetary").alias("m_score"))
    return scored.withColumn("rfm_code", F.concat("r_score", "f_score", "m_score"))


def _with_segment(sums: DataFrame, segments: DataFrame) -> DataFrame:
    """Per-client sums with their client's segment; NULL clients are one client."""
    seg = segments.select(F.col("client_id").alias("_client"), "client_segment")
    return sums.join(seg, F.col("client_id").eqNullSafe(F.col("_client")))


def revenue_by_segment_month(dep: DataFrame, segments: DataFrame) -> DataFrame:
    """Per client segment (as of the end of the period) and contact month: contacts, revenue and
    revenue per contact, to follow how the segments' value moves month by month.

    Contacts are summed per client and month before they meet the segments, so
    a very active client joins with one row per month.
    """
    months = dep.groupBy("client_id", F.date_format("deployment_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("_n"), money_sum("revenue").alias("_v")
    )
    g = _with_segment(months, segments).groupBy("client_segment", "year_month").agg(
        F.sum("_n").cast("bigint").alias("contacts"), F.sum("_v").alias("_v")
    )
    return g.select(
        "client_segment", "year_month", "contacts", F.col("_v").cast("double").alias("total_revenue"),
        r2(money_ratio(F.col("_v"), F.col("contacts"))).cast("double").alias("revenue_per_contact"),
    )


def segment_response_by_channel(dep: DataFrame, segments: DataFrame) -> DataFrame:
    """Per client segment and channel: contacts and response and conversion rates (non-NULL flags),
    to pick the channel that works for each segment.  Summed per client first, as in ``revenue_by_segment_month``."""
    flags = ("response_flag", "conversion_flag")
    channels = dep.groupBy("client_id", "channel").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in flags], *[F.count(c).alias(f"_{c}s") for c in flags]
    )

    def rate(flag: str):
        return r2(F.try_divide(F.lit(100.0) * F.sum(flag), F.sum(f"_{flag}s").cast("double")))

    return _with_segment(channels, segments).groupBy("client_segment", "channel").agg(
        F.sum("_n").cast("bigint").alias("contacts"), rate("response_flag").alias("response_rate"), rate("conversion_flag").alias("conversion_rate")
    )
