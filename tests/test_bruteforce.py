"""Spark results against plain-Python brute force on small random logs with repeats and NULLs."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from reachlytics.operators import attribution as attr
from reachlytics.operators import clients as cli
from reachlytics.operators import frequency as fq
from reachlytics.operators import partitions as part
from reachlytics.schema import DEPLOYMENT_COLUMNS, deployment_schema

D0 = dt.date(2025, 1, 1)


def _random_log(seed: int, n: int = 400):
    # Made-up contacts for the test: few clients and ids, so same-day repeats and reused ids are common.
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        day = D0 + dt.timedelta(days=rnd.randrange(0, 90))
        conv = rnd.choice([0, 0, 0, 1])
        rows.append((
            rnd.choice(["t1", "t2", "t3", "t4", None]),
            rnd.choice(["A", "B", "C", None]),
            rnd.choice(["K1", "K2", None]),
            "N",
            day,
            rnd.choice(["EMAIL", "SMS", None]),
            "CR",
            "S",
            "POINTS",
            rnd.choice([0, 1, None]),
            None,
            conv,
            day + dt.timedelta(days=rnd.randrange(0, 20)) if conv else None,
            rnd.choice([None, 0.0, 12.5, 7.25]),
            dt.datetime(2025, 6, 1),
        ))
    # Exact repeats.
    rows += rows[:25]
    return rows


def _sort_key(r):
    idx = {c: i for i, c in enumerate(DEPLOYMENT_COLUMNS)}
    rest = [c for c in DEPLOYMENT_COLUMNS if c not in ("deployment_date", "tactic_id")]
    key = [r[idx["deployment_date"]], r[idx["tactic_id"]] is None, r[idx["tactic_id"]] or ""]
    for c in rest:
        v = r[idx[c]]
        key += [v is not None, v if v is not None else 0]
    return key


def _brute_frequency(rows):
    idx = {c: i for i, c in enumerate(DEPLOYMENT_COLUMNS)}
    by_client = defaultdict(list)
    for r in rows:
        by_client[r[idx["client_id"]]].append(r)
    out = []
    for timeline in by_client.values():
        timeline.sort(key=_sort_key)
        for i, r in enumerate(timeline):
            d = r[idx["deployment_date"]]
            gap = None if i == 0 else (d - timeline[i - 1][idx["deployment_date"]]).days
            counts = [sum(1 for x in timeline if 0 <= (d - x[idx["deployment_date"]]).days <= n) - 1 for n in (30, 60, 90)]
            out.append(tuple(r) + (gap, i + 1, *counts))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("piece_rows", [2, 8, 1000])
def test_contact_frequency_matches_brute_force(spark, seed, piece_rows):
    rows = _random_log(seed)
    df = spark.createDataFrame(rows, deployment_schema())
    got = Counter(tuple(r) for r in fq.contact_frequency(df, piece_rows=piece_rows).collect())
    assert got == Counter(_brute_frequency(rows))


def _brute_attribution(rows, linear_days=None):
    idx = {c: i for i, c in enumerate(DEPLOYMENT_COLUMNS)}
    touches = [r for r in rows if r[idx["client_id"]] is not None]
    credit = defaultdict(lambda: [0.0, 0.0])
    for e in rows:
        if e[idx["conversion_flag"]] != 1 or e[idx["conversion_date"]] is None or e[idx["client_id"]] is None:
            continue
        cd, value = e[idx["conversion_date"]], e[idx["revenue"]] or 0.0
        mine = [t for t in touches if t[idx["client_id"]] == e[idx["client_id"]] and t[idx["deployment_date"]] <= cd]
        if linear_days is None:
            if not mine:
                continue
            last = max(t[idx["deployment_date"]] for t in mine)
            chosen = [t for t in mine if t[idx["deployment_date"]] == last]
        else:
            chosen = [t for t in mine if (cd - t[idx["deployment_date"]]).days <= linear_days]
            if not chosen:
                continue
        for t in chosen:
            credit[t[idx["campaign_id"]]][0] += 1 / len(chosen)
            credit[t[idx["campaign_id"]]][1] += value / len(chosen)
    return credit


@pytest.mark.parametrize("linear", [None, 30])
def test_attribution_matches_brute_force(spark, linear):
    rows = _random_log(3)
    df = spark.createDataFrame(rows, deployment_schema())
    out = attr.last_touch_attribution(df) if linear is None else attr.linear_touch_attribution(df, linear)
    got = {r.campaign_id: (r.credited_conversions, r.credited_revenue) for r in out.collect()}
    want = _brute_attribution(rows, linear)
    assert set(got) == set(want)
    for k, (c, v) in want.items():
        assert got[k][0] == pytest.approx(c) and got[k][1] == pytest.approx(v)


def test_rfm_matches_brute_force(spark):
    rows = _random_log(4, 600)
    df = spark.createDataFrame(rows, deployment_schema())
    got = {r.client_id: (r.r_score, r.f_score, r.m_score) for r in cli.rfm_scores(df, "2025-03-31").collect()}
    idx = {c: i for i, c in enumerate(DEPLOYMENT_COLUMNS)}
    per = defaultdict(list)
    for r in rows:
        if r[idx["client_id"]] is not None:
            per[r[idx["client_id"]]].append(r)
    vals = {
        c: ((dt.date(2025, 3, 31) - max(x[idx["deployment_date"]] for x in rs)).days, len(rs),
            sum(x[idx["revenue"]] for x in rs if x[idx["revenue"]] is not None))
        for c, rs in per.items()
    }
    n = len(vals)

    def q(c, i):
        return 1 + (5 * sum(1 for o in vals.values() if o[i] < vals[c][i])) // n

    assert got == {c: (6 - q(c, 0), q(c, 1), q(c, 2)) for c in vals}


def test_daily_patterns_match_brute_force(spark):
    rnd = random.Random(5)
    # Made-up daily loads for the test, with a missing day and NULL key parts.
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.choice(["1", "2", None]), D0 + dt.timedelta(days=rnd.choice([0, 1, 2, 4, 5])))
            for _ in range(60)]
    df = spark.createDataFrame(rows, "clnt_id string, offr_id string, effect_date date")
    got = {r.new_date: (r.old_rows, r.new_rows, r.overlap, r.only_in_new, r.only_in_old) for r in part.daily_load_patterns(df).collect()}
    days = sorted({r[2] for r in rows})
    want = {}
    d = days[0] + dt.timedelta(days=1)
    while d <= days[-1]:
        old = [r for r in rows if r[2] == d - dt.timedelta(days=1)]
        new = [r for r in rows if r[2] == d]
        ko, kn = {r[:2] for r in old}, {r[:2] for r in new}
        want[d] = (len(old), len(new), len(ko & kn), len(kn - ko), len(ko - kn))
        d += dt.timedelta(days=1)
    assert got == want


def test_contact_counts_equal_the_full_features(spark):
    rows = _random_log(6)
    df = spark.createDataFrame(rows, deployment_schema())
    full = fq.contact_frequency(df).drop("days_since_last_contact", "contact_number")
    assert Counter(tuple(r) for r in fq.contact_counts(df).collect()) == Counter(tuple(r) for r in full.collect())
