"""Reports over a few rows made up for the test, with the expected output written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally.functions.time import local_date
from adtally.operators.reports import hourly_report, undatable_rows
from adtally.plans import audits, hourly, kpis
from adtally.schemas import LogType
from adtally.sources.tables import read_log

T0 = 1_772_380_800_000  # 2026-03-02 00:00 in Shanghai
HOUR = 3_600_000
SEEN = dt.datetime(2026, 3, 1, 16, 0, 1)


def tables(spark, root, like, **rows):
    """Write the given log tables; columns a row does not name are null."""
    for name, given in rows.items():
        schema = read_log(spark, like, next(lt for lt in LogType if lt.table == name)).schema

        def full(values, kind):
            return tuple(full(values.get(f.name, {}), f.dataType) if isinstance(values.get(f.name), dict) else values.get(f.name) for f in kind.fields)

        spark.createDataFrame([full(row, schema) for row in given], schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def track(**values):
    return dict(time=T0, mediaid=1, adspaceid=2, policyid=3, dspid=4, invalid=0, income=5, cost=3, impid="i", recv_time=SEEN) | values


def call(**values):
    return dict(time=T0, policyid=3, dspid=4, status=200, winner=0, recv_time=SEEN, request={"impid": "i"}) | values


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_redelivered_trackers_count_once(spark, sf001, tmp_path):
    late = SEEN + dt.timedelta(seconds=5)
    root = tables(
        spark, tmp_path, sf001,
        impression_tracks=[track(), track(recv_time=late, income=9), track(impid="I"), track(impid="n", income=None)],
        click_tracks=[track(), track()],
    )
    assert rows(hourly.tracker_hourly_deduplicated(spark, root)) == [(1, 2, 3, 4, "2026-03-02", 0, 2, 1, 2, 1, 5010, 3006)]


def test_redelivered_calls_count_once_per_platform(spark, sf001, tmp_path):
    late = SEEN + dt.timedelta(seconds=5)
    root = tables(
        spark, tmp_path, sf001,
        dsp_bids=[call(winner=1), call(recv_time=late, status=408), call(dspid=5), call(request={"impid": None}), call(request={"impid": None})],
    )
    assert rows(hourly.dsp_hourly_deduplicated(spark, root)) == [(3, 4, "2026-03-02", 0, 3, 3, 1, 0, 0), (3, 5, "2026-03-02", 0, 1, 1, 0, 0, 0)]


@pytest.mark.parametrize("time", [2**62, -(2**62), 10**17])
def test_extreme_times_stop_no_report_and_are_listed(spark, sf001, tmp_path, time):
    root = tables(spark, tmp_path, sf001, impression_tracks=[track(), track(time=time, impid="far")])
    log = read_log(spark, root, LogType.IMPRESSION)
    assert rows(hourly_report(log, LogType.IMPRESSION)) == [(1, 2, 3, 4, "2026-03-02", 0, 1, 0, 1, 0, 5, 3)]
    assert rows(undatable_rows(log, LogType.IMPRESSION)) == [("impression_tracks", "far", time)]
    assert [r[0] for r in log.orderBy("impid").select(local_date("time")).collect()] == [None, "2026-03-02"]


BY_TIME = [
    (audits.late_rows_hourly, 5), (audits.arrival_delay_quantiles, 5), (kpis.dsp_latency_hourly, 1), (kpis.dsp_latency_quantiles, 1),
    (kpis.invalid_traffic_share, 1), (kpis.win_notice_reconcile, 1), (kpis.adspace_unique_requests_hourly, 1), (kpis.policy_daily_funnel, 1),
    (kpis.zero_measure_keys, 0), (kpis.media_margin_daily, 1), (kpis.dsp_revenue_hourly, 1), (kpis.media_fill_rate_daily, 1),
    (hourly.media_hourly_deduplicated, 1), (hourly.tracker_hourly_deduplicated, 1), (hourly.dsp_hourly_deduplicated, 1),
    (hourly.media_daily, 1), (hourly.tracker_daily, 1), (hourly.report_time_rejects, 8), (hourly.report_input_rejects, 0),
]


def test_jobs_by_time_leave_out_rows_that_no_date_can_show(spark, sf001, tmp_path):
    times = [T0, 2**63 - 1, -(2**63)]
    request = {"mediaid": 1, "adspaceid": 2}
    root = tables(
        spark, tmp_path, sf001,
        media_bids=[dict(time=t, status=200, impid=str(t), recv_time=SEEN, request=request) for t in times],
        dsp_bids=[call(time=t, executetime=5, request={"impid": str(t)}) for t in times],
        impression_tracks=[track(time=t, impid=str(t)) for t in times], click_tracks=[track(time=t, impid=str(t)) for t in times],
        win_notices=[dict(time=t, dspid=4, impid=str(t), recv_time=SEEN) for t in times],
    )
    for job, expected in BY_TIME:
        found = job(spark, root).collect()
        assert len(found) == expected, job.__name__
        assert all(r["date"] == "2026-03-02" for r in found if "date" in r), job.__name__


def test_timeout_rate_and_latency(spark, sf001, tmp_path):
    root = tables(
        spark, tmp_path, sf001,
        dsp_bids=[call(executetime=10), call(status=408, executetime=30), call(time=T0 + HOUR, status=204, executetime=20)],
    )
    rate = kpis.dsp_timeout_rate_daily(spark, root).first().asDict()
    assert rate["dsp_id"] == 4 and rate["date"] == "2026-03-02" and 1 / 3 in rate.values()


def test_copies_are_compared_by_value(spark):
    frame = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2, 0, 0, 0, 1), (0.0,)), (2, dt.datetime(2026, 3, 2, 0, 0, 0, 2), (0.0,)), (3, dt.datetime(2026, 3, 2, 0, 0, 0, 1), (-0.0,))],
        "id int, at timestamp_ntz, geo struct<lat: float>",
    )
    prints = {r.id: r.print for r in frame.select("id", audits.row_fingerprint(frame.drop("id")).alias("print")).collect()}
    assert prints[1] == prints[3] != prints[2]
    assert frame.where(F.col("geo.lat") == 0).count() == 3
