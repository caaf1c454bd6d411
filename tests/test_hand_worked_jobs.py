"""Jobs over one small set of logs made up for the test, with every expected row written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from adtally.plans import audits, deltas, hourly, kpis
from tests.test_hand_worked import HOUR, SEEN, T0, call, rows, tables, track

DAY = "2026-03-02"
WIDE = 2**32 + 2  # narrows to ad space 2
DELTA_SCHEMA = (
    "stream_id string, batch_id long, media_id int, adspace_id int, policy_id int, dsp_id int, date string, hour int, "
    "imps long, clks long, vimps long, vclks long, income long, cost long"
)


def request(impid, status=200, media=1, **values):
    return dict(time=T0, impid=impid, status=status, recv_time=SEEN, request={"mediaid": media, "adspaceid": 2}) | values


def notice(dsp, millis=1000, **values):
    return dict(time=T0, dspid=dsp, impid="i", recv_time=SEEN + dt.timedelta(milliseconds=millis - 1000)) | values


@pytest.fixture(scope="module")
def logs(spark, sf001, tmp_path_factory):
    root = tables(
        spark, tmp_path_factory.mktemp("logs"), sf001,
        media_bids=[
            request("a"), request("a", 500, recv_time=SEEN + dt.timedelta(seconds=5)), request("b", 204), request("c", time=T0 + HOUR),
            request(None, 400), request("d", None), request("e", media=None),
        ],
        dsp_bids=[
            call(winner=1, executetime=10), call(status=408, executetime=30), call(time=T0 + HOUR, winner=-1, executetime=50),
            call(dspid=5, status=500), call(winner=None, executetime=20, request={"impid": "w"}),
        ],
        impression_tracks=[
            track(), track(invalid=7), track(adspaceid=WIDE, income=10, cost=-1), track(dspid=9, invalid=-1), track(impid="m", income=None),
        ],
        click_tracks=[track(), track(mediaid=8, time=T0 + HOUR, invalid=2)],
        win_notices=[notice(4, 600_000), notice(4, 600_001), notice(6, time=T0 + HOUR), notice(None)],
    )
    written = ("imp-1", 0, 1, 2, 3, 4, DAY, 0, 2, 0, 1, 0, 5, 3)
    clicked = ("clk-1", 0, 1, 2, 3, 4, DAY, 0, 0, 1, 0, 1, 1000, 0)
    spark.createDataFrame([written, written, clicked], DELTA_SCHEMA).write.parquet(f"{root}/tracker_deltas.parquet")
    return root


EXPECTED = {
    hourly.media_hourly_deduplicated: [(1, 2, DAY, 0, 3, 1, 1), (1, 2, DAY, 1, 1, 1, 0)],
    hourly.report_input_rejects: [
        ("dsp_bids", "w", "winner"), ("impression_tracks", "m", "income"), ("media_bids", "d", "status"), ("media_bids", "e", "request.mediaid"),
    ],
    hourly.tracker_hourly_wide_ids: [
        (1, 2, 3, 4, DAY, 0, 2, 1, 1, 1, 5005, 3003), (1, 2, 3, 9, DAY, 0, 0, 0, 0, 0, 0, 0),
        (1, WIDE, 3, 4, DAY, 0, 1, 0, 1, 0, 10, -1), (8, 2, 3, 4, DAY, 1, 0, 1, 0, 0, 0, 0),
    ],
    kpis.media_fill_rate_daily: [(1, 2, DAY, 5, 2, 0.4)],
    kpis.dsp_timeout_rate_daily: [(4, DAY, 3, 1, 0, 1 / 3, 0.0), (5, DAY, 1, 0, 1, 0.0, 1.0)],
    kpis.dsp_latency_hourly: [(4, DAY, 0, 3, 20.0, 30, 1), (4, DAY, 1, 1, 50.0, 50, 0)],
    kpis.media_margin_daily: [(1, DAY, 5015, 3002, 2013), (8, DAY, 0, 0, 0)],
    kpis.invalid_traffic_share: [(2, DAY, 4, 1, 0.25)],
    kpis.policy_daily_funnel: [(3, 4, DAY, 3, 2, 1, 2, 1, 5015), (3, 5, DAY, 1, 0, 0, 0, 0, 0), (3, 9, DAY, 0, 0, 0, 0, 0, 0)],
    kpis.win_notice_reconcile: [(4, DAY, 0, 1, 2, 1), (4, DAY, 1, 0, 0, 0), (5, DAY, 0, 0, 0, 0), (6, DAY, 1, 0, 1, 1)],
    kpis.auction_journeys: [
        ("a", 2, 0, 0, 0, 0, 0, 0, 0), ("b", 1, 0, 0, 0, 0, 0, 0, 0), ("c", 1, 0, 0, 0, 0, 0, 0, 0), ("d", 1, 0, 0, 0, 0, 0, 0, 0),
        ("e", 1, 0, 0, 0, 0, 0, 0, 0), ("i", 0, 4, 1, 4, 2, 1, 5015, 3002), ("w", 0, 1, 0, 0, 0, 0, 0, 0),
    ],
    kpis.dsp_revenue_hourly: [(4, DAY, 0, 3, 1, 2, 1, 5015, 3002), (4, DAY, 1, 0, 1, 0, 0, 0, 0), (9, DAY, 0, 0, 0, 0, 0, 0, 0)],
    kpis.zero_measure_keys: [(1, 2, 3, 9, DAY, 0, 1)],
    audits.narrowed_id_collisions: [("adspace", 2, [2, WIDE], 2)],
    audits.late_rows_hourly: [
        ("click_tracks", DAY, 0, 1, 0, 0.0), ("click_tracks", DAY, 1, 1, 0, 0.0), ("dsp_bids", DAY, 0, 4, 0, 0.0), ("dsp_bids", DAY, 1, 1, 0, 0.0),
        ("impression_tracks", DAY, 0, 5, 0, 0.0), ("media_bids", DAY, 0, 6, 0, 0.0), ("media_bids", DAY, 1, 1, 0, 0.0),
        ("win_notices", DAY, 0, 3, 1, 1 / 3), ("win_notices", DAY, 1, 1, 0, 0.0),
    ],
    deltas.tracker_totals_from_deltas: [(1, 2, 3, 4, DAY, 0, 4, 1, 2, 1, 1010, 6)],
    deltas.tracker_report_corrections: [(1, 2, 3, 4, DAY, 0, -1, 0, 0, 0, 4005, 2996), (8, 2, 3, 4, DAY, 1, 0, 1, 0, 0, 0, 0)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_gives_the_rows_worked_out_by_hand(spark, logs, job):
    assert rows(job(spark, logs)) == EXPECTED[job]


def test_corrections_leave_the_next_run_nothing_to_correct(spark, sf001, tmp_path):
    root = tables(spark, tmp_path, sf001, impression_tracks=[track(), track(invalid=-1, dspid=9)], click_tracks=[track(mediaid=8)])
    doubled = ("imp-1", 0, 1, 2, 3, 4, DAY, 0, 2, 0, 2, 0, 10, 6)
    lost_key = ("imp-1", 0, 7, 7, 7, 7, DAY, 5, 1, 0, 0, 0, 0, 0)
    path = f"{root}/tracker_deltas.parquet"
    spark.createDataFrame([doubled, lost_key], DELTA_SCHEMA).write.parquet(path)
    assert rows(deltas.tracker_report_corrections(spark, root, path)) == [
        (1, 2, 3, 4, DAY, 0, -1, 0, -1, 0, -5, -3), (7, 7, 7, 7, DAY, 5, -1, 0, 0, 0, 0, 0), (8, 2, 3, 4, DAY, 0, 0, 1, 0, 1, 5000, 3000),
    ]
    assert rows(deltas.tracker_report_corrections(spark, root, path)) == []
    assert spark.read.parquet(path).select("stream_id").distinct().count() == 2
