"""Partition diagnosis, feed parsing, quality checks and maintenance on small built tables."""

import datetime as dt

import pytest

from reachlytics.operators import partitions as part
from reachlytics.operators.campaigns import monthly_trends
from reachlytics.operators.period import analysis_window
from reachlytics.plans import jobs
from reachlytics.schema import deployment_schema
from reachlytics.sources.workspace import staged_copy

D = dt.date
SNAP = "clnt_id string, offr_id string, effect_date date"


def _sides(spark, old, new):
    return spark.createDataFrame(old, "clnt_id string, offr_id string"), spark.createDataFrame(new, "clnt_id string, offr_id string")


@pytest.mark.parametrize(
    "old,new,expected",
    [
        ([("a", "1"), ("b", "1")], [("a", "1"), ("c", "1")], ("snapshot", 1, 1, 1)),
        ([("a", "1")], [("b", "1")], ("append", 0, 1, 1)),
        ([("a", "1"), ("b", "1")], [("a", "1")], ("inconclusive", 1, 0, 1)),
        ([], [("a", "1")], ("append", 0, 1, 0)),
        ([(None, "1"), (None, "1")], [(None, "1"), ("a", None)], ("snapshot", 1, 1, 0)),
    ],
)
def test_partition_verdicts(spark, old, new, expected):
    o, n = _sides(spark, old, new)
    r = part.load_pattern(part.partition_overlap(o, n, ["clnt_id", "offr_id"])).first()
    assert (r.pattern, r.overlap, r.only_in_new, r.only_in_old) == expected
    assert (r.old_rows, r.new_rows) == (len(old), len(new))


def test_overlap_matches_intersect_and_subtract(spark, sf001):
    df = spark.read.parquet(f"{sf001}/offer_snapshots.parquet")
    o = df.where("effect_date = DATE'2025-08-19'").select("clnt_id", "offr_id")
    n = df.where("effect_date = DATE'2025-08-20'").select("clnt_id", "offr_id")
    r = part.partition_overlap(o, n, ["clnt_id", "offr_id"]).first()
    assert r.overlap == n.distinct().intersect(o.distinct()).count()
    assert r.only_in_new == n.distinct().subtract(o).count()
    assert r.only_in_old == o.distinct().subtract(n).count()
    swapped = part.partition_overlap(n, o, ["clnt_id", "offr_id"]).first()
    assert (swapped.only_in_new, swapped.only_in_old) == (r.only_in_old, r.only_in_new)


def test_daily_patterns_cover_empty_days(spark):
    rows = [("a", "1", D(2025, 8, 1)), ("a", "1", D(2025, 8, 2)), ("b", "1", D(2025, 8, 2)), ("a", "1", D(2025, 8, 4))]
    df = spark.createDataFrame(rows, SNAP)
    got = {r.new_date: (r.old_rows, r.new_rows, r.overlap, r.only_in_new, r.only_in_old, r.pattern) for r in part.daily_load_patterns(df).collect()}
    assert got == {
        D(2025, 8, 2): (1, 2, 1, 1, 0, "snapshot"),
        D(2025, 8, 3): (2, 0, 0, 0, 2, "append"),
        D(2025, 8, 4): (0, 1, 0, 1, 0, "append"),
    }
    counts = {r.effect_date: (r.rows, r.is_empty) for r in part.partition_row_counts(df).collect()}
    assert counts[D(2025, 8, 3)] == (0, True) and len(counts) == 4


def test_intervals_skip_empty_days(spark):
    rows = [("a", "1", D(2025, 8, 1)), ("a", "1", D(2025, 8, 3)), ("b", "1", D(2025, 8, 2)), ("a", "1", D(2025, 8, 5)),
            ("b", "1", D(2025, 8, 5)), ("x", "2", D(2025, 8, 5))]
    df = spark.createDataFrame(rows, SNAP)
    got = sorted((r.clnt_id, r.valid_from, r.valid_to, r.days_present) for r in part.offer_history_intervals(df).collect())
    assert got == [
        ("a", D(2025, 8, 1), D(2025, 8, 1), 1),
        ("a", D(2025, 8, 3), D(2025, 8, 5), 2),
        ("b", D(2025, 8, 2), D(2025, 8, 2), 1),
        ("b", D(2025, 8, 5), D(2025, 8, 5), 1),
        ("x", D(2025, 8, 5), D(2025, 8, 5), 1),
    ]
    churn = {r.effect_date: (r.previous_date, r.added, r.removed, r.kept) for r in part.offer_daily_churn(df).collect()}
    assert churn[D(2025, 8, 5)] == (D(2025, 8, 3), 2, 0, 1)


def test_latest_snapshot_skips_missing_days(spark):
    df = spark.createDataFrame([("a", "1", D(2025, 8, 1)), ("b", "1", D(2025, 8, 3))], SNAP)
    assert [r.clnt_id for r in part.latest_snapshot(df, "2025-08-02").collect()] == ["a"]
    assert part.latest_snapshot(df, "2025-07-01").count() == 0


def _lines(spark, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


GOOD = "T1,C1,K1,Name,2025-01-02,EMAIL,CR,S,CASHBACK,1,2025-01-03,0,,12.50"


def _dep(spark, rows):
    return spark.createDataFrame(rows, deployment_schema())


def _d(tactic, client, day, resp, loaded, revenue=0.0):
    # Made-up contact rows for the test.
    return (tactic, client, "K1", "N", day, "EMAIL", "CR", "S", "CASHBACK", resp, None, 0, None, revenue, loaded)


def test_rejected_lines_are_stored(spark, sf001, tmp_path):
    returned = jobs.deployment_feed_rejects(spark, sf001, str(tmp_path / "rejects"))
    assert returned.count() == spark.read.parquet(str(tmp_path / "rejects")).count() > 0


def test_all_sql_reports_run(spark, sf001):
    reports = {r.report for r in jobs.campaign_sql_reports(spark, sf001).collect()}
    assert {"executive_summary", "best_frequency"} <= reports


def test_failed_overwrite_keeps_the_new_content(spark, tmp_path):
    kept = []
    with pytest.raises(RuntimeError):
        with staged_copy(spark.range(5)) as staged:
            kept.append(staged)
            raise RuntimeError("made-up storage failure")
    assert kept[0].count() == 5
