"""Approximate answers within their bounds, and models checked on held-out rows or by their laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachlytics.plans import jobs


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum = sum(ranks[k] for k, (_, y) in enumerate(pairs) if y == 1)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_response_model_beats_the_base_rate(spark, sf01):
    scored = jobs.response_propensity_model(spark, sf01)
    freq = jobs.contact_frequency(spark, sf01)
    labelled = scored.join(freq.select("tactic_id", "client_id", "deployment_date", "response_flag").dropDuplicates(
        ["tactic_id", "client_id", "deployment_date"]), ["tactic_id", "client_id", "deployment_date"])
    rows = [(r.response_flag, r.response_probability) for r in labelled.where(F.col("response_flag").isin(0, 1)).collect()]
    y = np.array([a for a, _ in rows])
    p = np.clip(np.array([b for _, b in rows]), 1e-9, 1 - 1e-9)
    train_rate = freq.where((F.col("deployment_date") <= "2025-05-31") & F.col("response_flag").isin(0, 1)).agg(F.avg("response_flag")).first()[0]
    base = -np.mean(y * math.log(train_rate) + (1 - y) * math.log(1 - train_rate))
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert _auc(list(y), list(p)) >= 0.55
    assert loss <= base
    assert all(0.0 <= q <= 1.0 for q in p)


def test_conversion_propensity_ranks_converters(spark, sf01):
    rows = [(r.label, r.probability) for r in jobs.client_conversion_propensity(spark, sf01).collect()]
    assert _auc([a for a, _ in rows], [b for _, b in rows]) >= 0.55


def test_kmeans_is_a_fixed_point(spark, sf001):
    out = jobs.client_kmeans_segments(spark, sf001)
    cols = ["response_rate", "conversion_rate", "revenue_per_contact"]
    eng = jobs.client_engagement(spark, sf001).where(F.col("client_id").isNotNull())
    pdf = eng.select("client_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols]).toPandas().merge(out.toPandas(), on="client_id")
    assert len(pdf) == eng.count() and pdf.cluster.nunique() == 5
    x = pdf[cols].to_numpy(float)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - x.mean(axis=0)) / sd
    centres = np.array([z[pdf.cluster == i].mean(axis=0) for i in range(5)])
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(z)), pdf.cluster.to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()
    assert np.allclose(np.sqrt(own), pdf.distance.to_numpy())


def test_fatigue_curve_laws(spark, sf001):
    rows = jobs.frequency_response_curve(spark, sf001).collect()
    by_channel = {}
    for r in rows:
        by_channel.setdefault(r.channel, []).append(r)
    for cells in by_channel.values():
        cells.sort(key=lambda r: r.contacts_last_30d)
        fitted = [r.fitted_rate for r in cells]
        assert all(a >= b - 1e-12 for a, b in zip(fitted, fitted[1:]))
        n = sum(r.rows for r in cells)
        assert sum(r.rows * r.fitted_rate for r in cells) / n == pytest.approx(sum(r.rows * r.observed_rate for r in cells) / n)


def test_sketch_distinct_counts_within_bounds(spark, sf01):
    approx = jobs.approx_unique_clients_by_campaign_month(spark, sf01)
    period = jobs.analysis_window(spark, sf01)
    exact = period.groupBy("campaign_id", F.date_format("deployment_date", "yyyy-MM").alias("year_month")).agg(
        F.count_distinct("client_id").alias("x")
    )
    j = approx.join(exact, [approx.campaign_id.eqNullSafe(exact.campaign_id), approx.year_month == exact.year_month]).collect()
    assert all(abs(r.approx_clients - r.x) <= 0.15 * r.x for r in j)
    assert all(r.approx_clients == r.x for r in j if r.x <= 100)
    within = sum(1 for r in j if abs(r.approx_clients - r.x) <= 0.05 * r.x)
    assert within >= 0.95 * len(j)


def test_quantiles_are_observed_and_ranked(spark, sf01):
    period = jobs.analysis_window(spark, sf01)
    days = period.where((F.col("response_flag") == 1) & F.col("response_date").isNotNull()).select(
        "channel", F.datediff("response_date", "deployment_date").alias("d")
    )
    values = {}
    for r in days.collect():
        values.setdefault(r.channel, []).append(r.d)
    for r in jobs.approx_response_days_quantiles(spark, sf01).collect():
        v = values[r.channel]
        n = len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in v
            assert sum(1 for a in v if a <= x) >= (q - 0.01) * n
            assert sum(1 for a in v if a >= x) >= (1 - q - 0.01) * n


def test_heavy_clients_and_overlap_estimates(spark, sf01):
    heavy = {r.client_id: r.approx_contacts for r in jobs.approx_heavy_contact_clients(spark, sf01).collect()}
    assert "C000000000042" in heavy
    exact = jobs.partition_overlap(spark, sf01).first()
    approx = jobs.approx_partition_overlap(spark, sf01).first()
    assert (approx.overlap, approx.only_in_new, approx.only_in_old) == (exact.overlap, exact.only_in_new, exact.only_in_old)
    treat = jobs.approx_partition_overlap(spark, sf01, table="offer_treatments", keys=["trtmnt_id"]).first()
    assert treat.overlap == 0 and treat.pattern == "append"


def test_bootstrap_intervals_bracket_the_estimate(spark, sf001):
    rows = jobs.optimal_frequency_bootstrap(spark, sf001, replicates=50).collect()
    assert rows
    for r in rows:
        assert r.conversion_rate_low <= r.conversion_rate + 1e-9 <= r.conversion_rate_high + 2e-9
        assert 0.0 <= r.best_share <= 1.0


def test_kmeans_fills_every_cluster_with_five_distinct_points(spark):
    from reachlytics.operators.models import client_kmeans_segments

    # Made-up clients for the test: five distinct feature vectors, one of them shared by most clients.
    points = [(0.0, 0.0, 0.0)] * 40 + [(100.0, 0.0, 0.0), (0.0, 100.0, 0.0), (0.0, 0.0, 100.0), (50.0, 50.0, 50.0)]
    rows = [(f"c{i}", *p) for i, p in enumerate(points)]
    eng = spark.createDataFrame(rows, "client_id string, response_rate double, conversion_rate double, revenue_per_contact double")
    out = client_kmeans_segments(eng)
    assert out.select("cluster").distinct().count() == 5
    assert out.count() == len(points)


def test_bootstrap_width_follows_the_known_spread(spark):
    from reachlytics.operators.models import optimal_frequency_bootstrap

    # Made-up outcomes for the test: 10,000 contacts, a fifth convert, revenue alternates between 0 and 100.
    freq = spark.range(10000).selectExpr(
        "CAST(id AS STRING) AS client_id", "DATE'2025-01-01' AS deployment_date", "'EMAIL' AS channel", "0L AS contacts_last_30d", "1L AS contacts",
        "1L AS conversion_flags", "CAST(id % 5 = 0 AS INT) AS conversions", "1L AS revenue_values", "CAST(id % 2 * 100 AS DECIMAL(24, 8)) AS revenue_total",
    )
    r = optimal_frequency_bootstrap(freq, replicates=400).first()
    # Standard errors: 100 sqrt(0.2 x 0.8 / n) = 0.4 and 50 / sqrt(n) = 0.5; an interval spans 2 x 1.96 of them.
    assert r.conversion_rate_high - r.conversion_rate_low == pytest.approx(2 * 1.96 * 0.4, rel=0.25)
    assert r.avg_revenue_high - r.avg_revenue_low == pytest.approx(2 * 1.96 * 0.5, rel=0.25)


def test_models_say_when_there_is_nothing_to_learn_from(spark, sf001):
    with pytest.raises(ValueError, match="to learn from"):
        jobs.response_propensity_model(spark, sf001, cutoff="1990-01-01")
    with pytest.raises(ValueError, match="to learn from"):
        jobs.client_conversion_propensity(spark, jobs.analysis_window(spark, sf001).limit(0))
