"""Laws of the delta-table jobs: replays, upserts and invariant checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtally.operators import deltas as D
from adtally.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_safe_totals_ignore_a_batch_written_again(spark, sf001):
    deltas = read_table(spark, sf001, "tracker_deltas")
    one = deltas.select("stream_id", "batch_id").distinct().orderBy("stream_id", "batch_id").first()
    again = deltas.where((F.col("stream_id") == one[0]) & (F.col("batch_id") == one[1]))
    assert _rows(D.replay_safe_totals(deltas)) == _rows(D.replay_safe_totals(deltas.unionByName(again)))
    assert _rows(D.sum_deltas(deltas)) != _rows(D.sum_deltas(deltas.unionByName(again)))


def test_upsert_is_idempotent_and_merges_new_batches(spark, sf001, tmp_path):
    deltas = read_table(spark, sf001, "tracker_deltas")
    path = str(tmp_path / "totals")
    first_dates = [r[0] for r in deltas.select("date").distinct().orderBy("date").limit(2).collect()]
    older = deltas.where(F.col("date").isin(first_dates))
    D.upsert_totals(older, path)
    D.upsert_totals(older, path)
    assert _rows(D.read_totals(spark, path)) == _rows(D.replay_safe_totals(older))
    D.upsert_totals(deltas, path)
    totals = D.read_totals(spark, path)
    assert _rows(totals) == _rows(D.replay_safe_totals(deltas))
    keys = D.TRACKER_HOUR_KEYS
    assert totals.groupBy(*keys).count().where("count > 1").count() == 0


def test_each_rule_is_named_first_broken(spark):
    # Made-up delta rows, one per rule, plus one clean row.
    rows = [
        ("imp-a", 0, 1, 1, 1, 1, "2026-03-02", 1, -1, 0, 0, 0, 0, 0),
        ("imp-a", 0, 1, 1, 1, 2, "2026-03-02", 1, 1, 0, 2, 0, 0, 0),
        ("clk-a", 0, 1, 1, 1, 3, "2026-03-02", 1, 0, 1, 0, 2, 0, 0),
        ("clk-a", 1, 1, 1, 1, 4, "2026-03-02", 24, 0, 1, 0, 1, 0, 0),
        ("clk-a", 1, 1, 1, 1, 5, "2026-02-30", 3, 0, 1, 0, 1, 0, 0),
        ("clk-a", 1, 1, 1, 1, 6, "2026-3-02", 3, 0, 1, 0, 1, 0, 0),
        ("clk-a", 1, 1, 1, 1, 7, "2026-03-02", 3, 0, 1, 0, 1, 0, 0),
    ]
    df = spark.createDataFrame(
        rows,
        "stream_id string, batch_id long, media_id int, adspace_id int, policy_id int, dsp_id int, date string, "
        "hour int, imps long, clks long, vimps long, vclks long, income long, cost long",
    )
    got = {r.dsp_id: r.rule for r in D.delta_rule_breaks(df).collect()}
    assert got == {
        1: "negative_count",
        2: "vimps_gt_imps",
        3: "vclks_gt_clks",
        4: "hour_range",
        5: "bad_date",
        6: "bad_date",
    }


def test_replayed_batches_found(spark, sf001):
    found = D.replayed_batches(read_table(spark, sf001, "tracker_deltas"))
    assert found.count() > 0
    assert found.where(F.col("rows") <= F.col("keys")).count() == 0


def test_merge_new_batches_is_incremental(spark, sf001, tmp_path):
    deltas = read_table(spark, sf001, "tracker_deltas")
    path = str(tmp_path / "totals")
    last = deltas.agg(F.max("batch_id")).first()[0]
    older = deltas.where(F.col("batch_id") < last)
    first_dates = D.merge_new_batches(older, path)
    assert first_dates and _rows(D.read_totals(spark, path)) == _rows(D.replay_safe_totals(older))
    assert D.merge_new_batches(older, path) == []  # a rerun rewrites nothing
    newest = deltas.where(F.col("batch_id") == last)
    touched = sorted(r[0] for r in newest.select("date").distinct().collect())
    assert D.merge_new_batches(deltas, path) == touched
    totals = D.read_totals(spark, path)
    assert _rows(totals) == _rows(D.replay_safe_totals(deltas))
    assert totals.groupBy(*D.TRACKER_HOUR_KEYS).count().where("count > 1").count() == 0


def test_stream_kinds_split_on_the_first_dash(spark):
    # Made-up delta rows from streams named with and without a dash.
    rows = [
        ("imp-a1", 0, 1, 1, 1, 1, "2026-03-02", 1, 2, 0, 1, 0, 5, 3),
        ("imp-a1", 0, 1, 1, 1, 1, "2026-03-02", 1, 2, 0, 1, 0, 5, 3),
        ("clk-b-2", 0, 1, 1, 1, 1, "2026-03-02", 1, 0, 1, 0, 1, 5000, 3000),
        ("backfill", 3, 1, 1, 1, 1, "2026-03-02", 1, 1, 0, 0, 0, 0, 0),
    ]
    df = spark.createDataFrame(
        rows,
        "stream_id string, batch_id long, media_id int, adspace_id int, policy_id int, dsp_id int, date string, "
        "hour int, imps long, clks long, vimps long, vclks long, income long, cost long",
    )
    got = {r.kind: (r.imps, r.clks, r.income) for r in D.totals_by_stream_kind(df).collect()}
    assert got == {"imp": (2, 0, 5), "clk": (0, 1, 5000), "backfill": (1, 0, 0)}


def test_a_batch_completed_after_a_crash_is_merged_again(spark, sf001, tmp_path):
    deltas = read_table(spark, sf001, "tracker_deltas")
    path = str(tmp_path / "totals")
    half = deltas.where(F.pmod(F.xxhash64("adspace_id"), F.lit(2)) == 0)  # every batch as a crash could leave it
    D.merge_new_batches(half, path)
    D.merge_new_batches(deltas, path)
    assert _rows(D.read_totals(spark, path)) == _rows(D.replay_safe_totals(deltas))
