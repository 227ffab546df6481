"""Round trips through every source and sink."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reachlytics.operators.campaigns import monthly_trends
from reachlytics.operators.period import analysis_window
from reachlytics.plans import jobs
from reachlytics.plans.report import campaign_report, report_lines
from reachlytics.schema import LOG_COLUMNS, LOG_HEADER
from reachlytics.sources.tables import read_deployments_catalog, read_deployments_csv, read_deployments_table, read_partition, read_table

from .oracle import rows_of


def test_csv_export_round_trip(spark, sf001, tmp_path):
    log = read_deployments_table(spark, sf001).select(*LOG_COLUMNS)
    path = str(tmp_path / "csv")
    log.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_deployments_csv(spark, path)
    assert back.columns == list(LOG_COLUMNS)
    assert Counter(rows_of(back)) == Counter(rows_of(log))


def test_csv_bad_values_become_null(spark, tmp_path):
    path = tmp_path / "bad.csv"
    # Made-up export for the test: a malformed date and a non-numeric flag.
    path.write_text(LOG_HEADER + "\nT1,C1,K1,N,2025-13-45,EMAIL,CR,S,POINTS,Y,,0,,1.5\n")
    r = read_deployments_csv(spark, str(path)).first()
    assert r.deployment_date is None and r.response_flag is None and r.revenue == 1.5


def test_partition_read_tags_the_date(spark, sf001):
    df = read_partition(spark, f"{sf001}/offer_snapshots.parquet", "2025-08-20")
    assert {r.partition_date for r in df.collect()} == {"2025-08-20"}
    assert df.count() == spark.read.parquet(f"{sf001}/offer_snapshots.parquet").where("effect_date = DATE'2025-08-20'").count()


def test_report_job_writes_and_reruns(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    log = read_deployments_table(spark, sf001)
    first = rows_of(campaign_report(log, out))
    second = rows_of(campaign_report(log, out))
    assert first == second and len(first) == 1
    for name in ("campaign_performance", "frequency_impact", "client_segments", "optimal_frequency", "monthly_trends"):
        written = spark.read.parquet(f"{out}/{name}")
        assert Counter(rows_of(written)) == Counter(rows_of(getattr(jobs, name)(spark, sf001).select(*written.columns)))
    text = [r.value for r in spark.read.text(f"{out}/summary").collect()]
    assert text[0].startswith("=== ") and len(text) == len(report_lines(
        jobs.executive_summary(spark, sf001), jobs.top_campaigns_unfloored(spark, sf001), jobs.top_frequencies(spark, sf001)
    ).collect())


def test_jobs_run_on_a_csv_export_and_a_catalog_table(spark, sf001, tmp_path):
    log = read_deployments_table(spark, sf001)
    path = str(tmp_path / "export")
    log.select(*LOG_COLUMNS).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)
    log.createOrReplaceTempView("contact_log")
    want = Counter(rows_of(jobs.campaign_performance(spark, sf001)))
    assert Counter(rows_of(jobs.campaign_performance(spark, read_deployments_csv(spark, path)))) == want
    assert Counter(rows_of(jobs.campaign_performance(spark, read_deployments_catalog(spark, "contact_log")))) == want
    # Rows without an id are no deployments when ids are counted.
    by_rows = monthly_trends(log).agg(F.sum("deployments")).first()[0]
    by_ids = monthly_trends(log.withColumn("tactic_id", F.expr("IF(client_id < 'C001', NULL, tactic_id)")), count="ids").agg(F.sum("deployments")).first()[0]
    assert by_rows == log.count() and by_ids == log.where("tactic_id IS NOT NULL AND NOT coalesce(client_id < 'C001', false)").count()


def test_tables_are_scanned_in_small_tasks(spark, sf001):
    split = "spark.sql.files.maxPartitionBytes"
    session, own = spark.newSession(), spark.newSession()
    own.conf.set(split, "1m")
    for s in (session, own):
        assert read_table(s, sf001, "deployments").count() > 0
    assert int(session.conf.get(split).rstrip("b")) == 16 << 20
    assert own.conf.get(split) in ("1m", f"{1 << 20}b")


def test_shuffled_rows_are_fetched_in_small_tasks(spark, sf001):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session, own = spark.newSession(), spark.newSession()
    own.conf.set(size, "2m")
    for s in (session, own):
        assert read_table(s, sf001, "deployments").groupBy("client_id").count().count() > 0
    assert int(session.conf.get(size).rstrip("b")) == 8 << 20
    assert own.conf.get(size) in ("2m", f"{2 << 20}b")
