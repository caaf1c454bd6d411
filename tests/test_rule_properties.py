"""Tracker and bid reports on random rows against a brute-force Python statement of the rules."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adtally.operators.reports import hourly_report, tracker_report

T0 = 1772380800000  # 2026-03-02 00:00 in Shanghai
HOUR = 3_600_000


def _narrow(x):
    x &= 0xFFFFFFFF
    return x - (1 << 32) if x >= 1 << 31 else x


def _local(t):
    import datetime as dt

    local = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t + 8 * HOUR)
    return local.strftime("%Y-%m-%d"), local.hour


_ids = st.sampled_from([1, 2, 4294967297, 2147483648, None])
_money = st.one_of(st.none(), st.sampled_from([0, 5, -3, 2147483647, -2147483648]))
# Made-up tracker rows: time, media, adspace, policy, dsp, invalid, income, cost.
_tracker_row = st.tuples(
    st.one_of(st.none(), st.integers(0, 6).map(lambda h: T0 + h * HOUR + 17)),
    _ids, _ids, st.just(7), st.just(9),
    st.one_of(st.none(), st.sampled_from([-2, -1, 0, 1, 3])),
    _money, _money,
)

_SCHEMA = (
    "time long, mediaid long, adspaceid long, policyid long, dspid long, invalid int, income int, cost int"
)


def _expected(imps, clks):
    out = defaultdict(lambda: [0] * 6)
    for rows, click in ((imps, False), (clks, True)):
        for t, m, a, p, d, inv, inc, cost in rows:
            if None in (t, m, a, p, d, inv, inc, cost):
                continue
            key = (_narrow(m), _narrow(a), p, d) + _local(t)
            acc = out[key]
            k = 1000 if click else 1
            count, valid = int(inv >= 0), int(inv == 0)
            acc[1 if click else 0] += count
            acc[3 if click else 2] += valid
            acc[4] += inc * k if inv == 0 else 0
            acc[5] += cost * k if inv == 0 else 0
    return sorted(k + tuple(v) for k, v in out.items())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_tracker_row, max_size=30), st.lists(_tracker_row, max_size=30))
def test_tracker_report_matches_brute_force(spark, imps, clks):
    i = spark.createDataFrame(imps, _SCHEMA)
    c = spark.createDataFrame(clks, _SCHEMA)
    got = sorted(tuple(r) for r in tracker_report(i, c).collect())
    assert got == _expected(imps, clks)


_dsp_row = st.tuples(
    st.integers(0, 3).map(lambda h: T0 + h * HOUR),
    st.sampled_from([3, 4294967299]),
    st.just(101),
    st.one_of(st.none(), st.sampled_from([200, 204, 302, 400, 408, 500, 503])),
    st.one_of(st.none(), st.sampled_from([-1, 0, 1, 2])),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_dsp_row, max_size=40))
def test_dsp_report_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "time long, policyid long, dspid long, status int, winner int")
    out = defaultdict(lambda: [0] * 5)
    for t, p, d, s, w in rows:
        if s is None or w is None:
            continue
        acc = out[(_narrow(p), d) + _local(t)]
        acc[0] += 1
        acc[1] += s == 200
        acc[2] += s == 200 and w > 0
        acc[3] += s == 408
        acc[4] += s in (400, 500)
    expected = sorted(k + tuple(int(x) for x in v) for k, v in out.items())
    assert sorted(tuple(r) for r in hourly_report(df, "DSPBID").collect()) == expected
