"""Stable shards by rendezvous hashing over weighted shards.

Every shard draws a score from the record's key and its own number; the highest score wins.  A
shard's scores don't depend on the others, so a new shard only takes rows into itself and a removed
one only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlytics.sources.workspace import cut_lineage


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that a key belongs to; shard i gets a share of keys in proportion to ``weights[i]``.

    A null key is a key like any other.  A shard of weight 0 gets no rows.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    key = F.coalesce(key.cast("string"), F.lit("\0"))
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
            scores.append(F.struct((F.lit(float(weight)) / -F.log(drawn)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_in_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add (or replace) ``slot``, which numbers each shard's rows from 0 without gaps.

    Rows are written once and counted per stored partition; a row's slot is its place there after
    the rows of earlier partitions.  No task sees more than a stored partition, however few shards
    there are or however often one key repeats.
    """
    part, place, before = (_free(rows, name) for name in ("part", "place", "before"))
    stored = cut_lineage(rows)
    placed = stored.withColumn(part, F.spark_partition_id()).withColumn(place, F.monotonically_increasing_id())
    counts = placed.groupBy(shard, part).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, part, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before))
    here = F.row_number().over(Window.partitionBy(shard, part).orderBy(place))
    numbered = placed.withColumn(place, here).join(offsets, [shard, part])
    columns = [c for c in rows.columns if c != slot]
    return numbered.select(*columns, (F.col(before) + F.col(place) - 1).cast("bigint").alias(slot))


def _free(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't use."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
