"""Counting rules, local hours and id narrowing on hand-worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtally.functions.ids import narrow_id
from adtally.functions.time import epoch_millis, local_date, local_hour
from adtally.operators.reports import report_rows


def test_local_hour_edges_ignore_session_zone(spark):
    cases = [
        (1704124799999, "2024-01-01", 23),  # last millisecond of a local day
        (1704124800000, "2024-01-02", 0),  # local midnight
        (0, "1970-01-01", 8),
        (-1, "1970-01-01", 7),
        (646761600000, "1990-07-01", 1),  # historic summer time: a fixed +8 is wrong
        (1710009000000, "2024-03-10", 2),
        (1772936058982, "2026-03-08", 10),  # UTC wall time inside New York's DST gap
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "time long")
    got = df.select("time", local_date("time").alias("d"), local_hour("time").alias("h")).collect()
    assert sorted((r.time, r.d, r.h) for r in got) == sorted(cases)


def test_epoch_millis_is_zone_free(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2026-03-08 02:14:18.982' AS t UNION ALL SELECT TIMESTAMP_NTZ '1969-12-31 23:59:59.9995'"
    )
    got = sorted(r[0] for r in df.select(epoch_millis("t")).collect())
    assert got == [-1, 1772936058982]


def test_narrowing(spark):
    df = spark.createDataFrame([(4294967297,), (2147483648,), (9223372036854775807,), (-1,), (5,)], "id long")
    got = {r.id: r.n for r in df.select("id", narrow_id("id").alias("n")).collect()}
    assert got == {4294967297: 1, 2147483648: -2147483648, 9223372036854775807: -1, -1: -1, 5: 5}


def _media(spark, statuses):
    # Made-up media-bid rows: one per status.
    rows = [(1704124800000, s, (1, 10)) for s in statuses]
    return spark.createDataFrame(rows, "time long, status int, request struct<mediaid:long, adspaceid:long>")


def test_media_outcomes(spark):
    df = _media(spark, [200, 204, 400, 500, 408, 503])
    got = [tuple(r) for r in report_rows(df, "MEDIABID").select("reqs", "bids", "errs").collect()]
    assert got == [(1, 1, 0), (1, 0, 0), (1, 0, 1), (1, 0, 1), (1, 0, 0), (1, 0, 0)]


def test_dsp_outcomes(spark):
    cases = [
        (200, 2, (1, 1, 1, 0, 0)),
        (200, 0, (1, 1, 0, 0, 0)),
        (200, -1, (1, 1, 0, 0, 0)),
        (204, 1, (1, 0, 0, 0, 0)),
        (400, 1, (1, 0, 0, 0, 1)),
        (500, 0, (1, 0, 0, 0, 1)),
        (408, 1, (1, 0, 0, 1, 0)),
        (503, 1, (1, 0, 0, 0, 0)),
    ]
    # Made-up calls, one per case.
    df = spark.createDataFrame(
        [(i, 1704124800000, 2, 101, s, w) for i, (s, w, _) in enumerate(cases)],
        "i int, time long, policyid long, dspid long, status int, winner int",
    )
    rows = report_rows(df.orderBy("i"), "DSPBID").select("reqs", "bids", "wins", "timeouts", "errs").collect()
    assert [tuple(r) for r in rows] == [c[2] for c in cases]


def _trackers(spark):
    # Made-up tracker rows; status is 200 everywhere so that reading the wrong field would show.
    rows = [
        (0, 1704124800000, 200, 1, 10, 2, 101, 0, 5, 3),
        (1, 1704124800000, 200, 1, 10, 2, 101, 2, 5, 3),
        (2, 1704124800000, 200, 1, 10, 2, 101, -1, 5, 3),
        (3, 1704124800000, 200, 1, 10, 2, 101, 0, 2147483647, -3),
    ]
    return spark.createDataFrame(
        rows,
        "i int, time long, status int, mediaid long, adspaceid long, policyid long, dspid long, "
        "invalid int, income int, cost int",
    ).orderBy("i")


def test_impression_and_click_outcomes(spark):
    m = ["imps", "clks", "vimps", "vclks", "income", "cost"]
    imp = [tuple(r) for r in report_rows(_trackers(spark), "IMPRESSION").select(*m).collect()]
    clk = [tuple(r) for r in report_rows(_trackers(spark), "CLICK").select(*m).collect()]
    assert imp == [(1, 0, 1, 0, 5, 3), (1, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0), (1, 0, 1, 0, 2147483647, -3)]
    assert clk == [
        (0, 1, 0, 1, 5000, 3000),
        (0, 1, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0),
        (0, 1, 0, 1, 2147483647000, -3000),
    ]


def test_rows_with_nulls_in_read_fields_are_left_out(spark):
    # Made-up rows, each missing one field the report reads, and one complete row.
    df = spark.createDataFrame(
        [
            (None, 200, (1, 10)),
            (1704124800000, None, (1, 10)),
            (1704124800000, 200, (None, 10)),
            (1704124800000, 200, (1, 10)),
        ],
        "time long, status int, request struct<mediaid:long, adspaceid:long>",
    )
    assert report_rows(df, "MEDIABID").count() == 1
    assert report_rows(df, "MEDIABID").where(F.col("reqs") != 1).count() == 0


def test_win_notices_have_no_report():
    import pytest

    from adtally.operators.reports import spec_for

    with pytest.raises(ValueError):
        spec_for("WINNOTICE")
    with pytest.raises(ValueError):
        spec_for("mediabid")


def test_zoned_instants_become_utc_wall_times(spark):
    from adtally.functions.time import instant_to_utc_wall

    df = spark.sql("SELECT timestamp_micros(1772936058982000) AS ts")
    row = df.select(instant_to_utc_wall("ts").alias("w")).select("w", epoch_millis("w").alias("ms")).first()
    assert str(row.w) == "2026-03-08 02:14:18.982000" and row.ms == 1772936058982
