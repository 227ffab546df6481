"""Plan shape and laws that must hold whatever the data size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reachlytics.operators import campaigns as camp
from reachlytics.operators import frequency as fq
from reachlytics.operators import partitions as part
from reachlytics.operators.effects import creative_comparison
from reachlytics.operators.period import analysis_window
from reachlytics.plans import jobs
from reachlytics.sources.tables import read_deployments_table, read_table

from .oracle import rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def period(spark, sf001):
    return analysis_window(read_deployments_table(spark, sf001))


@pytest.mark.parametrize(
    "name",
    ["contact_frequency", "campaign_performance", "client_segments", "monthly_trends", "optimal_frequency",
     "partition_overlap", "daily_load_patterns", "last_touch_attribution", "deployment_quality_summary"],
)
def test_no_python_in_plans(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_period_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.campaign_performance(spark, sf001))
    assert "PushedFilters: [IsNotNull(deployment_date), GreaterThanOrEqual(deployment_date,2024-02-29)" in text


def test_read_partition_pushes_the_partition_filter(spark, sf001):
    text = plan_text(jobs.read_partition(spark, sf001))
    assert "EqualTo(effect_date,2025-08-20)" in text


def test_summary_scans_the_log_once(spark, sf001):
    text = plan_text(jobs.executive_summary(spark, sf001))
    assert text.count("FileScan parquet") == 1


def test_optimal_frequency_adds_no_join(spark, sf001):
    base = plan_text(jobs.contact_frequency(spark, sf001)).count("Join")
    assert plan_text(jobs.optimal_frequency(spark, sf001)).count("Join") <= base


def test_window_counts_are_nested_and_rows_kept(period):
    freq = fq.contact_frequency(period)
    assert freq.count() == period.count()
    bad = freq.where(
        (F.col("contacts_last_30d") > F.col("contacts_last_60d")) | (F.col("contacts_last_60d") > F.col("contacts_last_90d"))
    )
    assert bad.count() == 0


def test_totals_reconcile(period):
    perf = camp.campaign_performance(period).agg(F.sum("total_responses"), F.sum("total_conversions")).first()
    month = camp.monthly_trends(period).agg(F.sum("deployments")).first()[0]
    summary = camp.executive_summary(period, "t", "2025-08-31T00:00:00").first()
    assert month == summary.total_rows
    flags = period.agg(F.sum("response_flag"), F.sum("conversion_flag")).first()
    assert tuple(perf) == tuple(flags)


def test_results_do_not_depend_on_partitioning(period):
    a = rows_of(fq.contact_frequency(period))
    b = rows_of(fq.contact_frequency(period.repartition(7, "campaign_id")))
    assert Counter(a) == Counter(b)


def test_pieces_of_a_day_do_not_change_positions(period):
    plain = rows_of(fq.contact_frequency(period))
    split = rows_of(fq.contact_frequency(period, piece_rows=3))
    assert Counter(plain) == Counter(split)


def test_counts_only_plan_has_no_row_window(spark, sf001):
    text = plan_text(jobs.frequency_impact(spark, sf001))
    assert "row_number" not in text
    assert "GreaterThanOrEqual(deployment_date,2024-02-29)" in text and "PushedFilters" in text


@pytest.mark.parametrize("name", ["frequency_impact", "optimal_frequency"])
def test_outcomes_are_summed_before_any_join(spark, sf001, name):
    assert "Join" not in plan_text(getattr(jobs, name)(spark, sf001))


@pytest.mark.parametrize("analysis", [fq.frequency_impact, fq.optimal_frequency])
@pytest.mark.parametrize("count", ["rows", "ids"])
def test_summed_outcomes_equal_single_contacts(period, analysis, count):
    summed = analysis(fq.contact_outcomes(period, [30]), min_sample=0, count=count)
    single = analysis(fq.contact_counts(period), min_sample=0, count=count)
    assert rows_of(summed) == rows_of(single)


def test_equal_partitions_are_compared_by_checksums_alone(spark):
    keys = ["a", "b"]
    old = spark.range(2000).selectExpr("IF(id % 9 = 0, NULL, id % 700) AS a", "IF(id % 5 = 0, NULL, id) AS b")
    new = old.unionByName(old.limit(50))
    for changed in (new, new.where("a < 650 OR a IS NULL"), new.unionByName(spark.range(3).selectExpr("id AS a", "id + 9000 AS b")), old.limit(0)):
        sums = [part.key_checksums(side, keys, 64) for side in (old, changed)]
        found = part.overlap_by_checksums(old, changed, *sums, keys, 64)
        assert rows_of(found) == rows_of(part.partition_overlap(old, changed, keys))


def test_segment_analyses_join_no_single_contacts(spark, sf001):
    for job in (jobs.revenue_by_segment_month, jobs.segment_response_by_channel):
        before_join = plan_text(job(spark, sf001)).split("Join")
        assert all("FileScan" not in side or "HashAggregate" in side for side in before_join[1:])
