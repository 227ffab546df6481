"""Known answers on a small hand-built contact log covering the edge semantics."""

import datetime as dt

import pytest
from reachlytics.functions.dates import to_date
from reachlytics.operators import campaigns as camp
from reachlytics.operators import clients as cli
from reachlytics.operators import frequency as fq
from reachlytics.operators import sketches
from reachlytics.operators.period import analysis_window
from reachlytics.schema import deployment_schema

D = dt.date
AS_OF = "2025-08-31"


def _row(tactic, client, day, resp, resp_day, conv, conv_day, revenue):
    # Made-up contacts for the test: one campaign, channel and offer.
    return (tactic, client, "K1", "Campaign 1", day, "EMAIL", "CR1", "S1", "CASHBACK", resp, resp_day, conv, conv_day,
            revenue, dt.datetime(2025, 9, 1))


ROWS = [
    _row("t1", "A", D(2025, 1, 1), 1, D(2025, 1, 3), 1, D(2025, 1, 6), 1200.0),
    _row("t2", "A", D(2025, 1, 1), 0, None, 0, None, 0.0),
    _row("t3", "A", D(2025, 1, 31), 1, D(2025, 2, 1), 0, None, 0.0),
    _row("t4", "A", D(2025, 2, 1), 0, None, 0, None, None),
    _row("t5", "B", D(2024, 2, 28), 1, D(2024, 2, 28), 1, D(2024, 2, 28), 50.0),
    _row("t6", "B", D(2024, 2, 29), 0, None, 0, None, None),
    _row("t7", "C", D(2025, 8, 31), 1, D(2025, 8, 31), 0, None, 0.0),
    _row("t7", "C", D(2025, 8, 31), None, None, 0, None, 0.0),
    _row(None, "D", D(2025, 6, 15), 0, None, 1, D(2025, 6, 25), 40.0),
    _row("t8", "E", None, 0, None, 0, None, 0.0),
    _row("t9", "E", D(2025, 9, 1), 0, None, 0, None, 0.0),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(ROWS, deployment_schema())


@pytest.fixture(scope="module")
def period(log):
    return analysis_window(log, AS_OF)


def test_period_bounds_clamp_to_month_end(period):
    tactics = sorted((r.tactic_id or "") for r in period.collect())
    assert tactics == ["", "t1", "t2", "t3", "t4", "t6", "t7", "t7"]


def test_analysis_window_in_days(log):
    kept = {r.tactic_id for r in analysis_window(log, AS_OF, days=548).collect()}
    assert "t6" not in kept and "t1" in kept


def test_contact_frequency_features(period):
    got = {
        (r.tactic_id, r.response_flag): (r.days_since_last_contact, r.contact_number, r.contacts_last_30d, r.contacts_last_60d, r.contacts_last_90d)
        for r in fq.contact_frequency(period).collect()
    }
    assert got[("t1", 1)] == (None, 1, 1, 1, 1)
    assert got[("t2", 0)] == (0, 2, 1, 1, 1)
    assert got[("t3", 1)] == (30, 3, 2, 2, 2)
    assert got[("t4", 0)] == (1, 4, 1, 3, 3)
    assert got[("t6", 0)] == (None, 1, 0, 0, 0)
    # The two same-day t7 rows differ only in a flag; either may come first.
    assert {got[("t7", 1)], got[("t7", None)]} == {(None, 1, 1, 1, 1), (0, 2, 1, 1, 1)}
    assert got[(None, 0)] == (None, 1, 0, 0, 0)


def test_contact_frequency_counting_ids(period):
    got = {r.client_id: r.contacts_last_30d for r in fq.contact_frequency(period, count="ids").collect() if r.client_id == "D"}
    assert got == {"D": -1}


def test_full_history_raises_counts(log):
    start, end = D(2024, 2, 29), D(2025, 8, 31)
    rows = {r.tactic_id: r for r in fq.contact_frequency(log, report_from=start, report_to=end).collect()}
    assert rows["t6"].contact_number == 2 and rows["t6"].days_since_last_contact == 1
    assert rows["t6"].contacts_last_30d == 1


def test_campaign_performance(period):
    r = camp.campaign_performance(period).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.total_deployments, r.unique_clients, r.total_responses, r.total_conversions) == (6, 4, 3, 2)
    assert r.total_revenue == 1240.0
    assert (r.response_rate, r.conversion_rate, r.response_to_conversion_rate) == (37.5, 25.0, 66.67)
    assert (r.avg_revenue_per_deployment, r.revenue_per_client) == (206.67, 310.0)
    assert (r.avg_days_to_response, r.avg_days_to_conversion) == (1.0, 7.5)


def test_campaign_performance_without_responses(spark):
    rows = [_row("x1", "A", D(2025, 1, 1), 0, None, 0, None, 0.0)]
    r = camp.campaign_performance(spark.createDataFrame(rows, deployment_schema())).first()
    assert r.response_to_conversion_rate is None and r.response_rate == 0.0


def test_executive_summary_skips_null_flags(period):
    r = camp.executive_summary(period, "t", dt.datetime(2025, 8, 31)).first()
    assert r.overall_response_rate == 42.86
    assert (r.total_deployments, r.unique_clients, r.total_campaigns, r.total_rows) == (6, 4, 1, 8)
    n = camp.executive_summary(period, "t", dt.datetime(2025, 8, 31), null_as_value=True).first()
    assert n.total_deployments == 7 and n.unique_clients == 4


def test_executive_summary_of_empty_input(period):
    r = camp.executive_summary(period.where("1 = 0"), "t", dt.datetime(2025, 8, 31)).collect()
    assert len(r) == 1 and r[0].total_rows == 0 and r[0].total_revenue is None and r[0].total_deployments == 0


def test_attach_outcomes_fans_out_repeated_ids(period):
    assert fq.attach_outcomes(fq.contact_frequency(period), period).count() == 9


def test_monthly_trends_growth(period):
    rows = {r.year_month: (r.deployments, r.deployment_growth_pct) for r in camp.monthly_trends(period).collect()}
    assert rows == {
        "2024-02": (1, None),
        "2025-01": (3, 200.0),
        "2025-02": (1, -66.67),
        "2025-06": (1, 0.0),
        "2025-08": (2, 100.0),
    }


def test_client_engagement_and_segments(period):
    rows = {r.client_id: r for r in cli.client_segments(cli.client_engagement(period, AS_OF)).collect()}
    a, b, c, d = rows["A"], rows["B"], rows["C"], rows["D"]
    assert (a.response_rate, a.conversion_rate, a.revenue_per_contact) == (50.0, 25.0, 300.0)
    assert (a.days_since_last_contact, a.customer_lifetime_days, a.engagement_score) == (211, 31, 47.5)
    assert a.client_segment == "High Value"
    assert b.revenue_per_contact is None and b.engagement_score is None and b.client_segment == "Low Engagement"
    assert (b.days_since_last_contact, b.customer_lifetime_days) == (549, 0)
    assert (c.engagement_score, c.client_segment) == (15.0, "Engaged Non-Converter")
    assert (d.engagement_score, d.client_segment) == (58.0, "Medium Value")


def test_linear_engagement_score(period):
    rows = {r.client_id: r.engagement_score for r in cli.client_engagement(period, AS_OF, score="linear").collect()}
    assert rows["A"] == pytest.approx(60.275)
    assert rows["B"] is None
    assert rows["C"] == pytest.approx(0.15)
    assert rows["D"] == pytest.approx(8.5)


def test_half_up_rounding_of_money(spark):
    # 765.15 over six contacts is 127.525, which rounds up to 127.53.
    rows = [_row(f"m{i}", "M", D(2025, 3, 1), 0, None, 0, None, 765.15 if i == 0 else 0.0) for i in range(6)]
    r = cli.client_engagement(spark.createDataFrame(rows, deployment_schema()), AS_OF).first()
    assert r.revenue_per_contact == 127.53


def test_optimal_frequency_lift_uses_lowest_kept_bucket(spark):
    rows = []
    # Made-up contacts: bucket 0 has 50 rows (dropped), bucket 1 and 2 have 100 each.
    for i in range(50):
        rows.append((f"z{i}", "EMAIL", 0, 0, 1, 10.0))
    for i in range(100):
        rows.append((f"a{i}", "EMAIL", 1, 0, 1 if i < 10 else 0, 5.0))
        rows.append((f"b{i}", "EMAIL", 2, 0, 1 if i < 15 else 0, 5.0))
    df = spark.createDataFrame(rows, "client_id string, channel string, contacts_last_30d bigint, response_flag int, conversion_flag int, revenue double")
    out = {r.contacts_last_30d: r for r in fq.optimal_frequency(df).collect()}
    assert sorted(out) == [1, 2]
    assert out[1].conversion_lift_pct == 0.0 and out[2].conversion_lift_pct == 50.0
    assert out[1].revenue_rank == 1 and out[2].revenue_rank == 1
    best = fq.best_frequency(fq.optimal_frequency(df)).collect()
    assert len(best) == 2


def test_frequency_impact_sample_floor_and_labels(spark):
    rows = [(f"c{i % 7}", 0, 0, 0, 1.0) for i in range(100)] + [(f"c{i}", 1, 0, 0, 1.0) for i in range(29)]
    df = spark.createDataFrame(rows, "client_id string, contacts_last_30d bigint, response_flag int, conversion_flag int, revenue double")
    out = fq.frequency_impact(df).collect()
    assert [(r.contacts_last_30d, r.confidence_level, r.revenue_stddev) for r in out] == [(0, "Medium", 0.0)]
    assert len(fq.frequency_impact(df, min_sample=0).collect()) == 2


def test_no_contacts_give_no_rfm_scores(period):
    assert cli.rfm_scores(period.limit(0)).count() == 0


def test_an_empty_client_id_counts_as_a_client(spark):
    log = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "client_id string")
    assert sketches.approx_unique_clients(log, []).first().approx_clients == 3


def test_today_follows_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        days = set()
        for other in ("Pacific/Kiritimati", "Pacific/Pago_Pago"):
            spark.conf.set("spark.sql.session.timeZone", other)
            days.add(to_date(None))
        assert len(days) == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
