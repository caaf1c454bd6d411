"""Decode, quarantine and encode jobs over the archived message log and tables."""

from __future__ import annotations

import json
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.plans import messages as M
from adtally.schemas import LogType
from adtally.sources.decode import decode_log
from adtally.sources.tables import read_log, read_messages
from adtally.sources.wire import make_encoder
from tests.test_wire import VECTORS

ID = ["topic", "kafka_partition", "kafka_offset"]


def _decoded_ids(spark, root):
    parts = []
    for lt in LogType:
        rows = M.decode_topic(spark, root, lt).select(F.lit(lt.topic).alias("topic"), "kafka_partition", "kafka_offset")
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts)


def test_every_message_lands_in_exactly_one_output(spark, sf001):
    decoded = _decoded_ids(spark, sf001)
    rejected = M.malformed_payloads(spark, sf001).select(*ID)
    everything = read_messages(spark, sf001).select(*ID)
    assert decoded.count() + rejected.count() == everything.count()
    assert decoded.unionByName(rejected).exceptAll(everything).count() == 0
    assert decoded.join(rejected, ID).count() == 0


def test_quarantine_keeps_bytes_and_lengths(spark, sf001):
    q = M.malformed_payloads(spark, sf001)
    assert q.where(F.col("value").isNull() != F.col("value_bytes").isNull()).count() == 0
    assert q.where(F.length("value") != F.col("value_bytes")).count() == 0
    assert q.where(F.col("value_bytes") == 0).count() > 0


def test_intake_counts_agree_with_quarantine(spark, sf001):
    intake = M.topic_intake_hourly(spark, sf001).agg(F.sum("messages"), F.sum("unreadable"), F.sum("bytes")).first()
    msgs = read_messages(spark, sf001)
    assert intake[0] == msgs.count()
    assert intake[1] == M.malformed_payloads(spark, sf001).count()
    assert intake[2] == msgs.agg(F.sum(F.coalesce(F.length("value"), F.lit(0)))).first()[0]


def test_vectors_through_spark(spark):
    good = bytes.fromhex(VECTORS["IMPRESSION"])
    rows = [("adx.log.impression", 0, i, good + extra) for i, extra in enumerate([b"", b"\x01\x02"])]
    rows += [("adx.log.impression", 0, 2, good[:-1]), ("adx.log.impression", 0, 3, None)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value binary")
    out = decode_log(df, LogType.IMPRESSION, ["time", "invalid", "dspid"]).orderBy("kafka_offset").collect()
    assert [r.readable for r in out] == [True, True, False, False]
    assert (out[0].time, out[0].invalid, out[0].dspid) == (1704124800000, -1, 101)


def test_encode_then_decode_gives_the_rows_back(spark, sf001):
    for lt in (LogType.IMPRESSION, LogType.CLICK, LogType.WINNOTICE, LogType.MEDIABID, LogType.DSPBID):
        table = read_log(spark, sf001, lt)
        impid = F.col("request.impid") if lt is LogType.DSPBID else F.col("impid")
        src = table.select(impid.alias("k"), *lt.record.names)
        enc = M.encode_log(src, lt, keep=["k"]).where(F.col("missing").isNull())
        msgs = enc.select(F.lit(lt.topic).alias("topic"), F.lit(0).alias("kafka_partition"),
                          F.monotonically_increasing_id().alias("kafka_offset"), "value")
        back = decode_log(msgs, lt).where("readable").select(*lt.record.names)
        complete = src.join(enc.select("k").distinct(), "k", "left_semi").select(*lt.record.names)
        encodable = complete.count()
        assert back.count() == enc.count() == encodable, lt
        assert back.exceptAll(complete).count() == 0, lt


def test_encode_archive_leaves_out_rows_with_null_required_fields(spark, sf001):
    total = sum(read_log(spark, sf001, lt).count() for lt in LogType)
    encoded = M.encode_log_archive(spark, sf001).count()
    rejected = M.encode_rejects(spark, sf001).count()
    assert encoded + rejected == total and rejected > 0


def test_decode_all_topics_routes_every_message(spark, sf001, tmp_path):
    out = M.decode_all_topics(spark, sf001, str(tmp_path / "decoded"))
    counts = {r.output: r.rows for r in out.collect()}
    assert sum(counts.values()) == read_messages(spark, sf001).count()
    assert counts["quarantine"] == M.malformed_payloads(spark, sf001).count()
    assert counts["click_tracks"] == M.decode_clicks(spark, sf001).count()


def test_backfill_overwrites_only_its_dates(spark, sf001, tmp_path):
    path = str(tmp_path / "media")
    full = M.media_backfill_dates(spark, sf001, report_path=path)
    before = {tuple(r) for r in full.collect()}
    dates = sorted({r.date for r in full.select("date").distinct().collect()})
    lo, hi = dates[1], dates[2]
    part = M.media_backfill_dates(spark, sf001, lo, hi, report_path=path)
    assert {r.date for r in part.select("date").distinct().collect()} <= {lo, hi}
    again = M.media_backfill_dates(spark, sf001, report_path=path)
    assert {tuple(r) for r in again.collect()} == before


def test_quarantine_is_written_and_counted_per_run(spark, sf001, tmp_path):
    path = str(tmp_path / "quarantine")
    rejects = M.malformed_payloads(spark, sf001)
    first = M.write_quarantine(rejects, path)
    second = M.write_quarantine(rejects, path)
    assert first == second == rejects.count() > 0
    assert spark.read.parquet(path).count() == first + second


def test_backfills_of_every_report_equal_the_batch_reports(spark, sf001, tmp_path):
    from adtally.operators.reports import hourly_report, tracker_report

    messages = read_messages(spark, sf001)
    for lt in (LogType.DSPBID, LogType.CLICK):
        got = M.backfill_report(spark, messages, lt, str(tmp_path / lt.table))
        expected = hourly_report(M.topic_report_input(spark, sf001, lt), lt)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())), lt
    got = M.backfill_tracker_report(spark, messages, str(tmp_path / "trackers"), "2026-03-03", "2026-03-04")
    expected = tracker_report(
        M.topic_report_input(spark, sf001, LogType.IMPRESSION), M.topic_report_input(spark, sf001, LogType.CLICK)
    ).where(F.col("date").between("2026-03-03", "2026-03-04"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.count() > 0


def test_route_topic_splits_readable_rows_and_rejects(spark, sf001, tmp_path):
    msgs = read_messages(spark, sf001)
    routed = M.route_topic(msgs, "CLICK", str(tmp_path / "clicks"))
    decoded = M.decode_clicks(spark, sf001)
    assert routed.accepted.columns == decoded.columns
    assert routed.n_accepted == routed.accepted.count() == decoded.count()
    click_rejects = M.malformed_payloads(spark, sf001).where("topic = 'adx.log.click'")
    assert routed.rejected.columns == click_rejects.columns and routed.rejected.exceptAll(click_rejects).count() == 0
    assert routed.n_rejected == routed.rejected.count() == click_rejects.count()
    assert routed.n_accepted + routed.n_rejected == msgs.where("topic = 'adx.log.click'").count()


def test_a_topic_without_rejects_or_messages_gives_empty_tables(spark, sf001, tmp_path):
    messages = read_messages(spark, sf001).where("topic = 'adx.log.click'")
    nothing = M.route_topic(messages.limit(0), "CLICK", str(tmp_path / "none"))
    assert (nothing.n_accepted, nothing.n_rejected, nothing.accepted.count(), nothing.rejected.count()) == (0, 0, 0, 0)
    cut = messages.withColumn("value", F.substring("value", 1, 3))
    bad = M.route_topic(cut, "CLICK", str(tmp_path / "bad"))
    assert bad.n_accepted == bad.accepted.count() == 0 and bad.n_rejected == bad.rejected.count() > 0


def test_native_engine_plumbing_matches_python_engine(spark, sf001, monkeypatch):
    """The from_avro path's selection, null handling and reject bytes, with the Avro read stood in for.

    spark-avro is absent here, so a stand-in for ``from_avro`` returns the
    record the Python codec decoded (all its fields null when unreadable, as in permissive mode); everything the
    native path adds around that call is then compared with the Python engine.
    """
    import pyspark.sql.avro.functions as avro_functions

    lt = LogType.MEDIABID
    msgs = read_messages(spark, sf001, [lt.topic])
    full = decode_log(msgs, lt, passthrough=("kafka_partition", "kafka_offset", "value"), engine="python")
    names = lt.record.names

    def stand_in(col, schema, options=None):
        assert options == {"mode": "PERMISSIVE"} and '"MediaBid"' in schema
        return F.struct(*[F.when(F.col("readable"), F.col(n)).alias(n) for n in names])

    monkeypatch.setattr(avro_functions, "from_avro", stand_in)
    fields = ["time", "status", "request.mediaid", "request.adspaceid", "response.monitor.exptime"]
    for reject_value in (False, True):
        native = decode_log(full, lt, fields, engine="native", reject_value=reject_value)
        python = decode_log(msgs, lt, fields, engine="python", reject_value=reject_value)
        assert native.schema.simpleString() == python.schema.simpleString()
        assert sorted(map(str, native.collect())) == sorted(map(str, python.collect()))


@pytest.mark.parametrize("log_type", list(LogType))
def test_native_encoding_equals_the_column_wise_one(spark, sf001, monkeypatch, log_type):
    """The ``to_avro`` path on every archived row, with the Avro writer stood in for.

    spark-avro is absent here, so the codec's plain writer of single values takes
    the place of ``to_avro``; rows with a null required field must not depend on it.
    """
    import pyspark.sql.avro.functions as avro_functions

    record = log_type.record

    def stand_in(struct, schema):
        assert json.loads(schema)["name"] == record.name

        @F.udf("binary")
        def write(row):
            return make_encoder(record)(row)[0] or b"not a datum"

        return write(struct)

    monkeypatch.setattr(avro_functions, "to_avro", stand_in)
    rows = read_log(spark, sf001, log_type).withColumn("k", F.monotonically_increasing_id())
    native = M.encode_log(rows, log_type, keep=["k"], engine="native")
    python = M.encode_log(rows, log_type, keep=["k"], engine="python")
    assert native.schema.simpleString() == python.schema.simpleString()
    assert native.exceptAll(python).count() == python.exceptAll(native).count() == 0


def test_encoding_reads_each_log_once(spark, sf001, tmp_path):
    encoded = M.encode_log_archive(spark, sf001)
    assert "outcome=accepted" in encoded.inputFiles()[0]
    assert encoded.columns == ["log", "impid", "value"] and encoded.where("value is null").count() == 0


def test_intake_per_hour_against_duckdb_and_quarantine(spark, sf001):
    from adtally.functions.time import date_text, local_wall_time
    from tests.frames import duckdb_rows

    got = {(r.topic, r.date, r.hour): r for r in M.topic_intake_hourly(spark, sf001).collect()}
    _, expected = duckdb_rows(
        sf001,
        """
        SELECT topic, strftime(timezone('Asia/Shanghai', timezone('UTC', kafka_ts)), '%Y-%m-%d') AS date,
               CAST(hour(timezone('Asia/Shanghai', timezone('UTC', kafka_ts))) AS INTEGER) AS hour,
               COUNT(*) AS messages, SUM(COALESCE(octet_length(value), 0)) AS bytes,
               SUM(CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 1 ELSE 0 END) AS empty
        FROM log_messages GROUP BY ALL
        """,
    )
    assert len(got) == len(expected)
    for topic, date, hour, messages, size, empty in expected:
        r = got[(topic, date, hour)]
        assert (r.messages, r.bytes, r.empty) == (messages, size, empty)
    q = M.malformed_payloads(spark, sf001)
    local = local_wall_time("kafka_ts")
    bad = q.groupBy("topic", date_text(local).alias("date"), F.hour(local).alias("hour")).count().collect()
    bad = {(r.topic, r.date, r.hour): r["count"] for r in bad}
    assert {k: v.unreadable for k, v in got.items() if v.unreadable} == bad


def test_backfill_arrival_window_prunes_by_arrival_and_keeps_results(spark, sf001, tmp_path, capsys):
    messages = read_messages(spark, sf001)
    exact = M.backfill_report(spark, messages, "MEDIABID", str(tmp_path / "a"), "2026-03-04", "2026-03-05")
    window = (3_600_000, 48 * 3_600_000)  # arrivals up to 1 h early and 48 h late
    pruned = M.backfill_report(
        spark, messages, "MEDIABID", str(tmp_path / "b"), "2026-03-04", "2026-03-05", arrival_window=window
    )
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, exact.collect())) and exact.count() > 0
    capsys.readouterr()
    M._arrivals_within(messages, "2026-03-04", "2026-03-05", window).explain()
    assert "GreaterThanOrEqual(kafka_ts" in capsys.readouterr().out


def test_backfill_clears_dates_without_rows_and_keeps_earlier_rejects(spark, sf001, tmp_path):
    path = str(tmp_path / "media")
    messages = read_messages(spark, sf001, [LogType.MEDIABID.topic])
    full = {tuple(r) for r in M.backfill_media_report(spark, messages, path).collect()}
    dates = sorted({r[2] for r in full})
    kept_rejects = spark.read.parquet(f"{path}_quarantine").count()
    nothing = messages.limit(0)
    assert M.backfill_media_report(spark, nothing, path, dates[1], dates[2]).count() == 0
    left = {tuple(r) for r in M._read_dates(spark, path, "MEDIABID", None, None).collect()}
    assert left == {r for r in full if r[2] not in dates[1:3]}
    assert spark.read.parquet(f"{path}_quarantine").count() == kept_rejects
    M.tracker_backfill_dates(spark, sf001, report_path=str(tmp_path / "trackers"))
    assert M.backfill_tracker_report(spark, nothing, str(tmp_path / "trackers")).count() == 0


def test_null_required_fields_are_named_as_the_encoder_names_them(spark, sf001):
    by_column = M.encode_rejects(spark, sf001)
    by_encoder = M.encoded_archive(spark, sf001).where("missing is not null").select("log", "impid", "missing")
    assert by_column.count() > 0
    assert by_column.exceptAll(by_encoder).count() == by_encoder.exceptAll(by_column).count() == 0
