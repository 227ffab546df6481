"""Pressure and audience analyses against plain-Python brute force on small random logs."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from reachlytics.operators import audience as aud
from reachlytics.operators import pressure as pr
from reachlytics.operators.frequency import contact_frequency
from reachlytics.schema import DEPLOYMENT_COLUMNS, deployment_schema

from .test_bruteforce import _random_log, _sort_key

CLIENT, CAMPAIGN, DAY, CHANNEL, RESPONSE, RESPONDED_ON, CONVERTED = map(
    DEPLOYMENT_COLUMNS.index,
    ("client_id", "campaign_id", "deployment_date", "channel", "response_flag", "response_date", "conversion_flag"),
)


@pytest.fixture(scope="module", params=[11, 12])
def rows(request):
    # Made-up contacts for the test: a few busy clients, many rare ones, and some without an id.
    rnd = random.Random(request.param)
    out = []
    for r in map(list, _random_log(request.param)):
        r[CLIENT] = rnd.choice(["A", "B", None, *(f"c{i}" for i in range(25))])
        r[RESPONDED_ON] = r[DAY] + dt.timedelta(days=rnd.randrange(30)) if r[RESPONSE] == 1 and rnd.random() < 0.9 else None
        out.append(tuple(r))
    return out + out[:40]


@pytest.fixture(scope="module")
def log(spark, rows):
    return spark.createDataFrame(rows, deployment_schema())


def _days(n):
    return dt.timedelta(days=n)


def _percent(part, whole):
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)) if whole else None


def _rate(group):
    known = [r[RESPONSE] for r in group if r[RESPONSE] is not None]
    return _percent(sum(known), len(known))


def _groups(rows, *columns, named=True):
    found = defaultdict(list)
    for r in rows:
        if not named or r[CLIENT] is not None:
            found[tuple(r[c] for c in columns)].append(r)
    return found


def _same(got, want):
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


def test_over_contacted_clients(log, rows):
    want = []
    for (client,), mine in _groups(rows, CLIENT).items():
        load = {d: sum(d - _days(30) <= r[DAY] <= d for r in mine) for d in {r[DAY] for r in mine}}
        peak = max(load.values())
        if peak >= 8:
            want.append((client, peak, min(d for d in load if load[d] == peak), len(mine)))
    assert want
    _same(pr.over_contacted_clients(log), want)


def test_frequency_cap_breaches(log, rows):
    loads = defaultdict(list)
    for (client, channel), mine in _groups(rows, CLIENT, CHANNEL).items():
        for d in {r[DAY] for r in mine}:
            loads[channel].append((sum(d - _days(6) <= r[DAY] <= d for r in mine), client))
    want = []
    for channel, found in loads.items():
        over = [client for n, client in found if n > 2]
        if over:
            want.append((channel, len(over), len(set(over)), max(n for n, _ in found)))
    assert want
    _same(pr.frequency_cap_breaches(log, cap=2), want)


def test_client_contact_bursts(log, rows):
    want = []
    for (client,), mine in _groups(rows, CLIENT).items():
        bursts = []
        for r in sorted(mine, key=lambda r: r[DAY]):
            if not bursts or (r[DAY] - bursts[-1][-1][DAY]).days > 7:
                bursts.append([])
            bursts[-1].append(r)
        for b in bursts:
            known = [r[RESPONSE] for r in b if r[RESPONSE] is not None]
            want.append((client, b[0][DAY], b[-1][DAY], len(b), sum(known) if known else None))
    _same(pr.client_contact_bursts(log), want)


def test_gaps_and_channel_switches(log, rows):
    gaps, switches = defaultdict(list), defaultdict(list)
    for (client,), mine in _groups(rows, CLIENT, named=False).items():
        last = None
        for r in sorted(mine, key=_sort_key):
            days = None if last is None else (r[DAY] - last[DAY]).days
            band = "first" if last is None else next(b for top, b in ((0, "0"), (7, "1-7"), (30, "8-30"), (90, "31-90"), (999, "91+")) if days <= top)
            gaps[r[CHANNEL], band].append(r)
            if client is not None:
                before = "first" if last is None else "same" if last[CHANNEL] == r[CHANNEL] else "switched"
                switches[r[CHANNEL], before].append(r)
            last = r
    _same(pr.contact_gap_distribution(log), [(*k, len(g), _rate(g)) for k, g in gaps.items()])
    _same(pr.channel_switch_effect(contact_frequency(log)), [(*k, len(g), _rate(g)) for k, g in switches.items()])


def test_campaign_saturation(log, rows):
    found = defaultdict(list)
    for (client, campaign), mine in _groups(rows, CLIENT, CAMPAIGN).items():
        for r in mine:
            found[campaign, f"{r[DAY]:%Y-%m}"].append(any(1 <= (r[DAY] - x[DAY]).days <= 30 for x in mine))
    _same(pr.campaign_saturation(log), [(*k, len(again), sum(again), _percent(sum(again), len(again))) for k, again in found.items()])


def test_campaign_overlap(log, rows):
    reached = {c: {r[CLIENT] for r in g} for (c,), g in _groups(rows, CAMPAIGN).items() if c is not None}
    want = [(a, b, len(reached[a] & reached[b]), len(reached[a]), len(reached[b])) for a, b in combinations(sorted(reached), 2)]
    _same(aud.campaign_overlap(log), [w for w in want if w[2]])


def test_channel_mix_per_client(log, rows):
    found = defaultdict(list)
    for mine in _groups(rows, CLIENT).values():
        found["+".join(sorted({r[CHANNEL] for r in mine} - {None}))].append(mine)
    _same(aud.channel_mix_per_client(log), [
        (mix, len(clients), sum(map(len, clients)), sum(r[CONVERTED] for mine in clients for r in mine)) for mix, clients in found.items()])


def test_cohorts_by_first_month(log, rows):
    sizes, active, responding = Counter(), Counter(), Counter()
    for mine in _groups(rows, CLIENT).values():
        first = min(r[DAY] for r in mine)
        cohort = f"{first:%Y-%m}"
        sizes[cohort] += 1
        for month in {r[DAY].month for r in mine}:
            active[cohort, month - first.month] += 1
            responding[cohort, month - first.month] += any(r[RESPONSE] == 1 for r in mine if r[DAY].month == month)
    _same(aud.cohort_response_by_first_month(log), [(c, k, sizes[c], n, responding[c, k]) for (c, k), n in active.items()])


def test_treatment_window_outcomes(spark, log, rows):
    # Made-up treatments for the test; a later load of the same treatment names another channel.
    rnd = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    first = [(f"t{i}", rnd.choice(["A", "B", "c1", "c2", "nobody", None]), rnd.choice(["EMAIL", None]), start + _days(rnd.randrange(100)))
             for i in range(60)]
    loaded = [(*t, dt.date(2025, 6, 1)) for t in first] + [(t[0], t[1], "LATER", t[3], dt.date(2025, 6, 2)) for t in first[::2]]
    table = spark.createDataFrame(loaded, "trtmnt_id string, clnt_id string, chnl string, trtmnt_ts timestamp_ntz, effect_date date")
    found = defaultdict(list)
    for _, client, channel, at in first:
        if client is not None:
            answers = [r[RESPONDED_ON] for r in rows if r[CLIENT] == client and r[RESPONSE] == 1 and r[RESPONDED_ON]]
            found[channel].append((client, any(0 <= (day - at.date()).days <= 14 for day in answers)))
    want = [(c, len(g), len({client for client, _ in g}), sum(f for _, f in g), _percent(sum(f for _, f in g), len(g))) for c, g in found.items()]
    _same(aud.treatment_window_outcomes(table, log), want)
