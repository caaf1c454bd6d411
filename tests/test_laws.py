"""Laws that tie the reports to each other, checked on whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtally.functions.ids import narrow_id
from adtally.operators.reports import hourly_report
from adtally.plans import hourly as H
from adtally.plans import kpis as K
from adtally.schemas import LogType
from adtally.sources.tables import read_log


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _sum_over(df, keys, measures):
    return df.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def test_daily_is_hourly_summed_over_hours(spark, sf001):
    m = ["reqs", "bids", "errs"]
    assert _rows(H.media_daily(spark, sf001)) == _rows(
        _sum_over(H.media_hourly(spark, sf001), ["media_id", "adspace_id", "date"], m)
    )
    t = ["imps", "clks", "vimps", "vclks", "income", "cost"]
    keys = ["media_id", "adspace_id", "policy_id", "dsp_id", "date"]
    assert _rows(H.tracker_daily(spark, sf001)) == _rows(_sum_over(H.tracker_hourly(spark, sf001), keys, t))


def test_narrowing_wide_ids_and_summing_gives_the_narrow_report(spark, odd):
    wide = H.media_hourly_wide_ids(spark, odd).select(
        narrow_id("media_id").alias("media_id"), narrow_id("adspace_id").alias("adspace_id"),
        "date", "hour", "reqs", "bids", "errs",
    )
    narrowed = _sum_over(wide, ["media_id", "adspace_id", "date", "hour"], ["reqs", "bids", "errs"])
    assert _rows(narrowed) == _rows(H.media_hourly(spark, odd))
    assert H.media_hourly_wide_ids(spark, odd).count() >= H.media_hourly(spark, odd).count()


def test_test_flag_split_sums_back(spark, sf001):
    split = _sum_over(
        H.media_hourly_by_test_flag(spark, sf001), ["media_id", "adspace_id", "date", "hour"], ["reqs", "bids", "errs"]
    )
    df = read_log(spark, sf001, LogType.MEDIABID).where(F.col("request.test").isNotNull())
    assert _rows(split) == _rows(hourly_report(df, LogType.MEDIABID))


def test_counter_inequalities(spark, sf001):
    dsp = H.dsp_hourly(spark, sf001)
    too_many = F.col("bids") + F.col("timeouts") + F.col("errs") > F.col("reqs")
    assert dsp.where((F.col("wins") > F.col("bids")) | too_many).count() == 0
    media = H.media_hourly(spark, sf001)
    assert media.where(F.col("bids") + F.col("errs") > F.col("reqs")).count() == 0
    tr = H.tracker_hourly(spark, sf001)
    assert tr.where((F.col("vimps") > F.col("imps")) | (F.col("vclks") > F.col("clks"))).count() == 0


def test_totals_ignore_order_and_partitioning(spark, sf001):
    df = read_log(spark, sf001, LogType.DSPBID)
    base = _rows(hourly_report(df, LogType.DSPBID))
    assert _rows(hourly_report(df.repartition(7), LogType.DSPBID)) == base
    assert _rows(hourly_report(df.orderBy(F.rand(3)), LogType.DSPBID)) == base
    doubled = hourly_report(df.unionByName(df), LogType.DSPBID)
    assert _rows(doubled.select("policy_id", "dsp_id", "date", "hour", (F.col("reqs") / 2).cast("long"))) == [
        r[:5] for r in base
    ]


def test_rates_are_null_only_without_a_denominator(spark, sf001):
    win = K.dsp_win_rate_hourly(spark, sf001)
    assert win.where(F.col("win_rate").isNull() != (F.col("bids") == 0)).count() == 0
    ctr = K.tracker_ctr_daily(spark, sf001)
    assert ctr.where(F.col("ctr").isNull() != (F.col("vimps") == 0)).count() == 0


def test_top_adspaces_are_the_top_of_the_daily_totals(spark, sf001):
    top = K.top_adspaces_by_income(spark, sf001).collect()
    by_date = {}
    for r in top:
        by_date.setdefault(r.date, []).append(r)
    for date, rows in by_date.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all((a.income, -a.adspace_id) >= (b.income, -b.adspace_id) for a, b in zip(rows, rows[1:]))


def test_duplicate_audit_fingerprint_equals_content_comparison(spark, odd):
    from adtally.plans import audits

    fp = _rows(audits.duplicate_delivery_audit(spark, odd))
    assert fp == _rows(audits.duplicate_delivery_audit(spark, odd, compare="content"))
    assert any(r[3] > 0 for r in fp)


def test_fingerprint_tells_null_positions_apart(spark):
    from adtally.plans.audits import row_fingerprint

    # Made-up rows equal except for where the null sits.
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    fps = [r[0] for r in df.select(row_fingerprint(df)).collect()]
    assert fps[0] == fps[2] and fps[0] != fps[1]


def test_date_range_reports_equal_filtered_reports_and_push_the_range(spark, sf001, capsys):
    for job in (H.media_hourly, H.tracker_hourly, H.media_daily):
        ranged = job(spark, sf001, "2026-03-03", "2026-03-04")
        full = job(spark, sf001).where(F.col("date").between("2026-03-03", "2026-03-04"))
        assert _rows(ranged) == _rows(full) and ranged.count() > 0
    capsys.readouterr()
    H.media_hourly(spark, sf001, "2026-03-03", "2026-03-04").explain()
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(time,1772467200000)" in plan and "LessThan(time,1772640000000)" in plan


def test_local_day_bounds_follow_historic_rules(spark):
    from adtally.functions.time import local_day_bounds

    # 1990-07-01 began at 00:00 summer time (UTC+9) in Shanghai; 2024-01-02 at UTC+8.
    assert local_day_bounds(spark, "1990-07-01", "1990-07-01")[0] == 646758000000
    assert local_day_bounds(spark, "2024-01-02", None) == (1704124800000, None)
    assert local_day_bounds(spark, None, "2024-01-01") == (None, 1704124800000)


def test_report_for_log_type_runs_each_report_and_refuses_others(spark, sf001):
    import pytest

    assert _rows(H.report_for_log_type(spark, sf001, "CLICK")) == _rows(H.click_hourly(spark, sf001))
    assert _rows(H.report_for_log_type(spark, sf001, "DSPBID", "2026-03-04", "2026-03-04")) == _rows(
        H.dsp_hourly(spark, sf001).where(F.col("date") == "2026-03-04")
    )
    for name in ("WINNOTICE", "click", "TRACKER"):
        with pytest.raises(ValueError):
            H.report_for_log_type(spark, sf001, name)


def test_sketched_distinct_requests_stay_within_two_percent(spark, sf001, capsys):
    exact = {tuple(r[:3]): r.unique_impids for r in K.adspace_unique_requests_hourly(spark, sf001).collect()}
    approx_df = K.adspace_unique_requests_hourly(spark, sf001, rsd=0.005)
    approx = {tuple(r[:3]): r.unique_impids for r in approx_df.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.02 * v for k, v in exact.items())
    capsys.readouterr()
    K.adspace_unique_requests_hourly(spark, sf001, rsd=0.005).explain()
    plan = capsys.readouterr().out
    assert "partial_approx_count_distinct" in plan and plan.count("Exchange hashpartitioning") == 1
