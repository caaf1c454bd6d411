"""Physical plans of the main jobs: shuffles, pruning, pushdown, no joins or broadcasts."""

from __future__ import annotations

import re

import pytest

from adtally.plans import audits, deltas, hourly, kpis


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin|SinglePartition)", plan))


@pytest.mark.parametrize(
    "job,shuffles",
    [
        (hourly.media_hourly, 1),
        (hourly.dsp_hourly, 1),
        (hourly.tracker_hourly, 1),
        (hourly.tracker_daily, 1),
        (kpis.policy_daily_funnel, 1),
        (kpis.win_notice_reconcile, 1),
        (kpis.dsp_latency_quantiles, 1),
        (kpis.adspace_unique_requests_hourly, 2),
        (audits.narrowed_ids, 1),
        (deltas.tracker_totals_replay_safe, 2),
    ],
)
def test_shuffle_count_and_no_joins(spark, sf001, capsys, job, shuffles):
    plan = _plan(job(spark, sf001), capsys)
    assert _exchanges(plan) == shuffles, plan
    assert "Join" not in plan and "BroadcastExchange" not in plan, plan
    assert "HashAggregate" in plan, plan


def test_report_scan_is_pruned_and_filtered(spark, sf001, capsys):
    plan = _plan(hourly.media_hourly(spark, sf001), capsys)
    schema = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert schema == "struct<time:bigint,status:int,request:struct<mediaid:bigint,adspaceid:bigint>>"
    assert "PushedFilters: [IsNotNull(time), IsNotNull(status), IsNotNull(request.mediaid)" in plan
    assert "partial_sum" in plan


def test_report_shuffles_on_a_date_value(spark, sf001, capsys):
    df = hourly.impression_hourly(spark, sf001)
    assert dict(df.dtypes)["date"] == "string"
    plan = _plan(df, capsys)
    keys = re.search(r"Exchange hashpartitioning\(([^)]*)\)", plan).group(1)
    assert "date" in keys and "cast" not in keys
