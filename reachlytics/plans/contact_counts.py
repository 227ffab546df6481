"""Contact counts per client and day, kept current from newly landed rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..streaming.common import BucketTable, bucket_of, touched_buckets

WINDOWS = (30, 60, 90)


def refresh_contact_counts(log: DataFrame, state: str, buckets: int = 64) -> DataFrame:
    """Bring the counts stored at ``state`` up to date with ``log`` and return them.

    One row per client and contact day: ``contacts`` of that day, the rolling
    ``contacts_last_{N}d`` and the days since the client's previous contact day.
    A run reads the rows loaded since the run before and recounts only clients
    with new contacts, from their first changed day on; a late row may change
    days that are long stored.  The table and its high-water mark change in one
    step, so a run that was cut off is simply repeated.

    Rows that land later with the very load time of the mark are counted too:
    each day keeps how many of its rows carry that time (``_at_mark``), and
    these are read again.  For a large log pass more ``buckets``; their number
    must stay the same.
    """
    table = BucketTable(log.sparkSession, state, buckets)
    mark = table.note("loaded_at")
    landed = log if mark is None else log.where(F.col("loaded_at") >= F.lit(mark).cast("timestamp_ntz"))
    newest = landed.agg(F.max("loaded_at").cast("string")).first()[0]
    if newest is None:
        return _result(table, log)
    at_mark = F.count_if(F.col("loaded_at") == F.lit(newest).cast("timestamp_ntz"))
    fresh = landed.where(F.col("deployment_date").isNotNull()).groupBy("client_id", "deployment_date").agg(
        F.count(F.lit(1)).alias("contacts"), at_mark.alias("_at_mark")
    ).withColumn("bucket", bucket_of(F.col("client_id"), buckets))
    touched = touched_buckets(fresh)
    stored = table.read(touched)
    if stored is None:
        counted = _count(fresh)
    else:
        days = ["client_id", "deployment_date", "bucket"]
        features = [c for c in stored.columns if c not in (*days, "contacts", "_at_mark")]
        # A stored row gives up the contacts that are read again.
        parts = stored.withColumns({"_old": F.col("contacts"), "contacts": F.col("contacts") - F.col("_at_mark"), "_at_mark": F.lit(0)})
        merged = parts.unionByName(fresh, allowMissingColumns=True).groupBy(*days).agg(
            F.sum("contacts").alias("contacts"), F.sum("_at_mark").alias("_at_mark"), F.max("_old").alias("_old"),
            *[F.max(c).alias(c) for c in features],
        )
        differs = ~F.col("contacts").eqNullSafe(F.col("_old"))
        since = merged.where(differs).groupBy("client_id").agg(F.min("deployment_date").alias("_since")).withColumnRenamed("client_id", "_client")
        joined = merged.join(since, F.col("client_id").eqNullSafe(F.col("_client")), "left").drop("_client", "_old")
        recounted = _count(joined.where(F.col("_since").isNotNull()).drop(*features), F.col("deployment_date") >= F.col("_since"))
        kept = joined.where(F.col("_since").isNull() | (F.col("deployment_date") < F.col("_since")))
        counted = kept.unionByName(recounted).drop("_since")
    table.write(counted, table.last_batch() + 1, touched, loaded_at=newest)
    return _result(table, log)


def _count(days: DataFrame, wanted=None) -> DataFrame:
    """Rolling counts and gaps over each client's days; of the ``wanted`` days only."""
    timeline = Window.partitionBy("client_id").orderBy(F.unix_date("deployment_date"))
    rolling = {f"contacts_last_{n}d": F.sum("contacts").over(timeline.rangeBetween(-n, 0)) - 1 for n in WINDOWS}
    gap = F.datediff("deployment_date", F.lag("deployment_date").over(timeline))
    counted = days.withColumns({**rolling, "days_since_last_contact_day": gap})
    return counted if wanted is None else counted.where(wanted)


def _result(table: BucketTable, log: DataFrame) -> DataFrame:
    rows = table.read()
    if rows is None:
        rows = _count(log.limit(0).groupBy("client_id", "deployment_date").agg(F.count(F.lit(1)).alias("contacts")))
    return rows.select("client_id", "deployment_date", "contacts", *[f"contacts_last_{n}d" for n in WINDOWS], "days_since_last_contact_day")
