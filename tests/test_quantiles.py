"""Approximate quantile jobs, checked against exact ranks computed by brute force."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from pyspark.sql import functions as F

from adtally.functions.ids import narrow_id
from adtally.functions.time import date_text, epoch_millis, local_time
from adtally.plans import audits, kpis
from adtally.schemas import LogType
from adtally.sources.tables import read_log


def _rank_ok(values, q, got):
    """Whether ``got`` sits at a rank within 1% of len(values) of ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    lo = bisect.bisect_left(values, got) + 1
    hi = bisect.bisect_right(values, got)
    slack = 0.01 * n
    return lo <= hi and lo - slack <= target <= hi + slack


def test_dsp_latency_quantiles_ranks(spark, sf001):
    df = read_log(spark, sf001, LogType.DSPBID).where(
        F.col("time").isNotNull() & F.col("dspid").isNotNull() & F.col("executetime").isNotNull()
    )
    groups = defaultdict(list)
    keyed = df.select(narrow_id("dspid").alias("d"), date_text(local_time("time")).alias("t"), "executetime")
    for r in keyed.collect():
        groups[(r.d, r.t)].append(r.executetime)
    out = kpis.dsp_latency_quantiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r.dsp_id, r.date)])
        assert r.calls == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, got), (r, q)


def test_arrival_delay_quantiles_ranks(spark, sf001):
    groups = defaultdict(list)
    for lt in (LogType.MEDIABID, LogType.DSPBID, LogType.IMPRESSION, LogType.CLICK, LogType.WINNOTICE):
        df = read_log(spark, sf001, lt).where(F.col("time").isNotNull())
        lt_ = local_time("time")
        rows = df.select(
            date_text(lt_).alias("d"), F.hour(lt_).alias("h"), (epoch_millis("recv_time") - F.col("time")).alias("x")
        ).collect()
        for r in rows:
            groups[(lt.table, r.d, r.h)].append(r.x)
    out = audits.arrival_delay_quantiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r.log, r.date, r.hour)])
        assert r.rows == len(vals) and r.max_ms == vals[-1]
        assert _rank_ok(vals, 0.5, r.p50_ms) and _rank_ok(vals, 0.99, r.p99_ms), r
