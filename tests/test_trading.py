"""Outages and forecasts over rows made up for the test or judged by what they are for."""

from __future__ import annotations

from collections import defaultdict

import pytest

from adtally.plans import hourly, trading
from tests.test_hand_worked import HOUR, T0, call, rows, tables


def calls(*spans):
    return [call(time=T0 + at, status=status, dspid=dsp) for at, status, dsp in spans]


@pytest.mark.parametrize("bucket_ms", [1, 10, HOUR, 100 * HOUR])
def test_outages_go_on_over_hours_and_end_with_the_next_good_call(spark, sf001, tmp_path, bucket_ms):
    made = calls(
        (0, 408, 1), (1, 500, 1), (1, 400, 1), (5, 200, 1),  # from the first call on
        (HOUR - 1, 408, 1), (3 * HOUR, 408, 1), (3 * HOUR + 1, 408, 1), (3 * HOUR + 1, 204, 1),  # two failures, then a mixed moment
        (4 * HOUR, 400, 1), (6 * HOUR, 400, 1), (6 * HOUR, 400, 1), (9 * HOUR, 200, 1),  # over hours without a good call
        (0, 408, 2), (2 * HOUR, 408, 2), (5 * HOUR, 500, 2), (7, 404, 3),
    )
    root = tables(spark, tmp_path, sf001, dsp_bids=made)
    assert rows(trading.dsp_outages(spark, root, bucket_ms=bucket_ms)) == [
        (1, T0, T0 + 1, T0 + 5, 3, 1, 2), (1, T0 + 4 * HOUR, T0 + 6 * HOUR, T0 + 9 * HOUR, 3, 0, 3), (2, T0, T0 + 5 * HOUR, None, 3, 2, 1),
    ]
    assert len(rows(trading.dsp_outages(spark, root, min_calls=2, bucket_ms=bucket_ms))) == 4


def test_forecasts_beat_repeating_the_day_before(spark, sf001):
    known, totals = defaultdict(int), defaultdict(int)
    for r in hourly.media_hourly(spark, sf001).collect():
        known[r.adspace_id, r.date, r.hour] += r.reqs
        totals[r.date] += r.reqs
    found = trading.adspace_traffic_forecast(spark, sf001).collect()
    spaces = {space for space, date, _ in known if date < "2026-03-08"}
    assert {(r.adspace_id, r.hour) for r in found} == {(space, hour) for space in spaces for hour in range(24)} and len(found) == 24 * len(spaces)
    error = lambda guess: sum((guess(r) - known[r.adspace_id, r.date, r.hour]) ** 2 for r in found)
    assert error(lambda r: r.forecast) <= 0.75 * error(lambda r: known[r.adspace_id, "2026-03-07", r.hour])
    days = [totals[f"2026-03-0{day}"] for day in range(2, 8)]
    assert min(days) <= sum(r.forecast for r in found) <= max(days)
