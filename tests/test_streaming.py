"""Streaming jobs on small landed files: restarts, late rows and replayed batches."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reachlytics.operators.campaigns import campaign_performance
from reachlytics.operators.period import analysis_window
from reachlytics.schema import deployment_schema
from reachlytics.streaming.common import BucketTable, SlotTable, bucket_of, kept_batch

from .oracle import rows_of

D = dt.date


def _row(tactic, client, day, resp, loaded, campaign="K1", channel="EMAIL"):
    # Made-up contacts for the test.
    return (tactic, client, campaign, "N", day, channel, "CR", "S", "POINTS", resp, None, 0, None, 1.0, loaded)


def _land(spark, rows, landing):
    spark.createDataFrame(rows, deployment_schema()).coalesce(1).write.mode("append").parquet(landing)


def test_a_batch_is_computed_once_however_often_it_is_read(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize([(i,) for i in range(5)], 1).map(count), "x int")
    kept_batch(lambda rows, _: [rows.collect() for _ in range(3)])(batch, 0)
    assert computed.value == 5


def test_slot_table_skips_committed_and_redoes_uncommitted(spark, tmp_path):
    table = SlotTable(spark, str(tmp_path / "t"))
    assert table.read() is None and table.last_batch() == -1
    table.write(spark.createDataFrame([(1,)], "x int"), 0)
    table.write(spark.createDataFrame([(2,)], "x int"), 1)
    assert [r.x for r in table.read().collect()] == [2] and table.last_batch() == 1
    # A batch that wrote its slot but failed before committing leaves the last commit readable.
    spark.createDataFrame([(99,)], "x int").write.mode("overwrite").parquet(str(tmp_path / "t" / "slot=0"))
    assert [r.x for r in table.read().collect()] == [2]
    table.write(spark.createDataFrame([(3,)], "x int"), 2)
    assert [r.x for r in table.read().collect()] == [3] and table.last_batch() == 2


def test_bucket_table_keeps_every_row_when_a_write_is_cut_off(spark, tmp_path):
    path = str(tmp_path / "t")
    table = BucketTable(spark, path, 4)
    assert table.read() is None
    rows = spark.range(40).withColumn("bucket", bucket_of(F.col("id"), 4)).withColumn("v", F.lit(0))
    table.write(rows, 0, [0, 1, 2, 3])
    changed = rows.where("bucket IN (1, 2)").withColumn("v", F.lit(1))
    # A batch that replaced one of its two buckets and stopped before its commit.
    changed.where("bucket = 1").limit(1).selectExpr("*", "0 AS slot").write.partitionBy("slot", "bucket").mode("append").parquet(path)
    assert Counter(rows_of(BucketTable(spark, path, 4).read().select("id", "bucket", "v"))) == Counter(rows_of(rows))
    table.write(changed, 1, [1, 2])
    want = changed.unionByName(rows.where("bucket IN (0, 3)"))
    assert Counter(rows_of(table.read().select("id", "bucket", "v"))) == Counter(rows_of(want))
    assert table.read([1]).select("bucket").distinct().count() == 1 and table.last_batch() == 1
    # The next version of a bucket is computed from the one being read.
    table.write(table.read([1]).withColumn("v", F.col("v") + 1), 2, [1])
    assert {(r.bucket, r.v) for r in table.read().collect()} == {(0, 0), (1, 2), (2, 1), (3, 0)}
    with pytest.raises(ValueError):
        BucketTable(spark, path, 8)
