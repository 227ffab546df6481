"""Exact ranks over a whole table without an unpartitioned window.

A global rank needs every value's count of smaller values.  Sorting everything
in one task does not scale, so values are cut into ranges at approximate
quantiles (a bounded list of cut points computed by Spark), each range is
ranked by a window partitioned by the range, and a small per-range prefix table
(one row per range, size fixed by ``buckets``) adds the counts of the ranges
below.  The result is exact; only the load balance depends on the estimate.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_below(values: DataFrame, value_col: str, weight_col: str, buckets: int = 512) -> DataFrame:
    """Add ``_below`` (total weight of strictly smaller values) and ``_total`` (all weight).

    ``values`` must hold one row per distinct non-NULL ``value_col`` with its
    weight.  The per-range prefix table has at most ``buckets`` rows, so it is
    broadcast with a proven size bound.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = values.select(F.col(value_col).cast("double").alias(value_col)).approxQuantile(value_col, probs, 0.5 / buckets)
    cuts = sorted({float(c) for c in cuts if c is not None})
    splits = [float("-inf")] + (cuts or [0.0]) + [float("inf")]
    staged = values.withColumn("_v", F.col(value_col).cast("double"))
    ranged = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(staged)
    per_range = ranged.groupBy("_b").agg(F.sum(weight_col).alias("_bw"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prefix = per_range.select(
        "_b",
        F.coalesce(
            F.sum("_bw").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_prefix"),
        F.sum("_bw").over(everything).alias("_total"),
    )
    inside = Window.partitionBy("_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_inside", F.coalesce(F.sum(weight_col).over(inside), F.lit(0)))
    out = ranked.join(F.broadcast(prefix), "_b", "inner")
    return out.select(
        *values.columns,
        (F.col("_prefix") + F.col("_inside")).cast("bigint").alias("_below"),
        F.col("_total").cast("bigint").alias("_total"),
    )
