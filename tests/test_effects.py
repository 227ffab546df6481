"""Analyses whose figures SQL cannot state, against plain Python, and what their stored tables do on a rerun."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reachlytics.operators import frequency as fq
from reachlytics.operators.effects import frequency_lift_test, response_delay_curve
from reachlytics.plans import jobs


def _brute_lift_test(contacts, optimal):
    values = defaultdict(lambda: defaultdict(list))
    for r in contacts:
        if r.client_id is not None and r.conversion_flag in (0, 1):
            values[r.channel, r.contacts_last_30d][r.client_id].append(r.conversion_flag)
    cells = {cell: [sum(v) / len(v) for v in clients.values()] for cell, clients in values.items()}
    tests = {}
    for channel in {r.channel for r in optimal}:
        buckets = sorted(r.contacts_last_30d for r in optimal if r.channel == channel)
        base = cells.get((channel, buckets[0]), [])
        for bucket in buckets[1:]:
            own = cells.get((channel, bucket), [])
            both = own + base
            p = 1.0
            if own and base and len(set(both)) > 1:
                mean = sum(both) / len(both)
                variance = sum((v - mean) ** 2 for v in both) / len(both)
                z = (sum(own) / len(own) - sum(base) / len(base)) / math.sqrt(variance * (1 / len(own) + 1 / len(base)))
                p = math.erfc(abs(z) / math.sqrt(2))
            tests[channel, bucket] = p
    ranked = sorted(tests.values())
    adjusted = {p: min([1.0, *(q * len(ranked) / (i + 1) for i, q in enumerate(ranked) if q >= p)]) for p in ranked}
    return {cell: (p, adjusted[p]) for cell, p in tests.items()}


def test_lift_test_matches_brute_force(spark, sf01):
    contacts = jobs.contact_frequency(spark, sf01).select("client_id", "channel", "conversion_flag", "contacts_last_30d").collect()
    optimal = jobs.optimal_frequency(spark, sf01).collect()
    found = {(r.channel, r.contacts_last_30d): r for r in jobs.frequency_lift_test(spark, sf01).collect()}
    expected = _brute_lift_test(contacts, optimal)
    assert found.keys() == expected.keys() and len(found) > 5
    for cell, (p, adjusted) in expected.items():
        assert found[cell].p_value == pytest.approx(p, abs=1e-6) and found[cell].adjusted_p_value == pytest.approx(adjusted, abs=1e-6)
        assert found[cell].significant == (adjusted <= 0.05)


def test_conversions_at_random_are_not_reported(spark):
    # Made-up contacts of 40 channels, whose conversions have nothing to do with how often a client is contacted.
    def draw(salt, n):
        return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n))

    log = spark.range(400_000).select(
        F.lit("T").alias("tactic_id"), draw("client", 60_000).cast("string").alias("client_id"),
        F.date_add(F.lit(dt.date(2025, 1, 1)), draw("day", 97).cast("int")).alias("deployment_date"), draw("channel", 40).cast("string").alias("channel"),
        F.lit(0).alias("response_flag"), (draw("converted", 10) == 0).cast("int").alias("conversion_flag"), F.lit(1.0).alias("revenue"),
    )
    outcomes = fq.contact_outcomes(log, [30]).persist()
    tested = frequency_lift_test(outcomes, fq.optimal_frequency(outcomes)).collect()
    outcomes.unpersist()
    assert len(tested) > 150
    assert sum(r.p_value <= 0.05 for r in tested) / len(tested) < 0.1
    assert sum(r.significant for r in tested) / len(tested) < 0.02


def test_delay_curve_is_the_plain_share_when_all_contacts_are_old(spark):
    day = dt.date(2024, 1, 1)
    rows = [("C1", day, int(i < 6), day + dt.timedelta(days=i % 3) if i < 6 else None) for i in range(10)]
    log = spark.createDataFrame(rows, "campaign_id string, deployment_date date, response_flag int, response_date date")
    curve = {r.days: r.answered_share for r in response_delay_curve(log, "2025-08-31").collect()}
    assert curve == pytest.approx({0: 0.2, 1: 0.4, 2: 0.6})
