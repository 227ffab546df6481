"""Approximate answers for very large logs, from mergeable sketches.

* distinct clients: HLL sketches (``hll_sketch_agg``), which count small
  groups exactly (list and set modes) and stay within about 1% otherwise; the
  sketches merge, so a daily sketch table rolls up to months without rescans;
* quantiles: ``percentile_approx`` with a rank error of 1/accuracy, returning
  observed values;
* heavy clients: exact per-client counts from one map-side-combined aggregate;
* partition overlap: Theta sketches of both key sets, whose intersection and
  differences are estimated from retained hashes (exact below the sketch size,
  and an empty intersection is estimated as exactly 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import year_month
from ..sources.workspace import cut_lineage
from .partitions import verdict

HLL_LG_K = 14
THETA_LG_K = 14


def _estimate(sketch: Column) -> Column:
    return F.round(F.hll_sketch_estimate(sketch)).cast("bigint")


def approx_unique_clients(dep: DataFrame, by: Sequence[Column | str], rows_name: str = "rows") -> DataFrame:
    """Exact rows and estimated distinct non-NULL clients per group."""
    g = dep.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias(rows_name),
        F.hll_sketch_agg(F.concat(F.lit("c"), "client_id"), HLL_LG_K).alias("_sketch"),  # the sketch skips empty text
    )
    return g.withColumn("approx_clients", F.coalesce(_estimate(F.col("_sketch")), F.lit(0).cast("bigint"))).drop("_sketch")


def approx_unique_clients_by_campaign_month(dep: DataFrame) -> DataFrame:
    """Estimated distinct clients per campaign and month."""
    out = approx_unique_clients(dep, ["campaign_id", year_month("deployment_date").alias("year_month")])
    return out.select("campaign_id", "year_month", "rows", "approx_clients")


def approx_daily_unique_clients(dep: DataFrame) -> DataFrame:
    """Estimated distinct clients per contact day and channel."""
    out = approx_unique_clients(dep, ["deployment_date", "channel"], rows_name="contacts")
    return out.select("deployment_date", "channel", "contacts", "approx_clients")


def approx_response_days_quantiles(dep: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days from contact to response per channel."""
    r = dep.where((F.col("response_flag") == 1) & F.col("response_date").isNotNull())
    days = F.datediff("response_date", "deployment_date")
    g = r.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.percentile_approx(days, list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return g.select("channel", "responses", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_heavy_contact_clients(dep: DataFrame, share: float = 0.001) -> DataFrame:
    """Clients holding at least ``share`` of all contacts, with their contact counts.

    The log is read once: per-client counts (one row per client after the
    map-side combine, NULL clients included for the total) are checkpointed to
    the shared folder, and both the total and the filter read that table.
    """
    per = cut_lineage(dep.groupBy("client_id").agg(F.count(F.lit(1)).alias("approx_contacts")))
    n = per.agg(F.sum("approx_contacts").alias("n")).first()["n"] or 0
    return per.where(F.col("client_id").isNotNull() & (F.col("approx_contacts") >= F.lit(share * n))).select(
        "client_id", F.col("approx_contacts").cast("bigint").alias("approx_contacts")
    )


def _key_text(keys: Sequence[str]) -> Column:
    """A text form of a key tuple that keeps NULL parts apart from any value."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def _estimate_set(sketch: Column) -> Column:
    return F.round(F.theta_sketch_estimate(sketch)).cast("bigint")


def approx_partition_overlap(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact row counts and Theta-sketch estimates of the overlap counts of two partitions, with the verdict.

    Both sides are tagged and unioned, so one aggregate builds both sketches.
    """
    keys = list(keys)
    tagged = old.select(_key_text(keys).alias("_k"), F.lit(True).alias("_old")).unionByName(
        new.select(_key_text(keys).alias("_k"), F.lit(False).alias("_old"))
    )
    both = tagged.agg(
        F.count_if(F.col("_old")).alias("old_rows"),
        F.count_if(~F.col("_old")).alias("new_rows"),
        F.theta_sketch_agg(F.when(F.col("_old"), F.col("_k")), THETA_LG_K).alias("_a"),
        F.theta_sketch_agg(F.when(~F.col("_old"), F.col("_k")), THETA_LG_K).alias("_b"),
    )
    out = both.select(
        F.col("old_rows").cast("bigint").alias("old_rows"),
        F.col("new_rows").cast("bigint").alias("new_rows"),
        _estimate_set(F.theta_intersection("_a", "_b")).alias("overlap"),
        _estimate_set(F.theta_difference("_b", "_a")).alias("only_in_new"),
        _estimate_set(F.theta_difference("_a", "_b")).alias("only_in_old"),
    )
    pattern, _ = verdict(F.col("overlap"), F.col("only_in_new"))
    return out.withColumn("pattern", pattern)
