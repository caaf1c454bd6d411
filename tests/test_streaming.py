"""Streaming report jobs on small message files made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally.operators.reports import hourly_report, tracker_report
from adtally.schemas import MESSAGE_SCHEMA, LogType
from adtally.sources.decode import decode_log
from adtally.sources.topics import files_per_trigger, kafka_options, read_message_files, read_table_files
from adtally.sources.wire import make_encoder
from adtally.streaming.jobs import start_table_report, start_topic_report, start_tracker_report
from adtally.streaming.sinks import ParquetDeltaSink, read_delta_table, read_report_totals, stream_id_for
from adtally.operators.reports import report_schema

HOUR = 3_600_000
T0 = 1704124800000  # 2024-01-02 00:00 in Shanghai


def _track(time, invalid, income=5, cost=3, media=1, adspace=10, policy=2, dsp=101, impid="i"):
    # Made-up impression or click event; ua, bid and ext stay null.
    return [
        time, None, "1.2.3.4", 200, None, impid, media, adspace, policy, 0, invalid, None, dsp, income, cost, "sh", ""
    ]


def _messages(spark, topic, log_type, events, start_offset=0, broken=()):
    enc = make_encoder(log_type.record)
    rows = []
    for i, ev in enumerate(events):
        if log_type is LogType.CLICK:
            ev = ev[:11] + [None] + ev[11:]  # url sits between invalid and ext
        value = enc(tuple(ev))[0]
        if i in broken:
            value = value[:-1]
        rows.append((topic, 0, start_offset + i, dt.datetime(2024, 1, 2), None, value))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def _run(spark, incoming, log_type, sink, checkpoint):
    stream = read_message_files(spark, incoming, max_files_per_trigger=1, topics=[log_type.topic])
    q = start_topic_report(stream, log_type, sink, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


class FailOnce:
    """Sink wrapper that crashes right after writing one batch, once."""

    def __init__(self, sink, batch_id):
        self.sink, self.batch_id, self.failed = sink, batch_id, False

    def write(self, deltas, batch_id):
        self.sink.write(deltas, batch_id)
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError("crash after write")

    def write_rejects(self, rejects, batch_id):
        self.sink.write_rejects(rejects, batch_id)


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_split_late_duplicate_bad_and_zero_keys(spark, work):
    lt = LogType.IMPRESSION
    files = [
        [_track(T0, 0), _track(T0 + 10, 2), _track(T0 + HOUR, 0)],
        [_track(T0 + 2 * HOUR, 0), _track(T0 + 2 * HOUR, 0), _track(T0, -1, adspace=11)],  # duplicate, zero-only key
        [_track(T0 - 30 * HOUR, 0), _track(T0 + 3 * HOUR, 1)],  # a late event from a day before
    ]
    incoming = f"{work}/in"
    offset = 0
    all_msgs = None
    for i, events in enumerate(files):
        msgs = _messages(spark, lt.topic, lt, events, offset, broken={1} if i == 2 else ())
        offset += len(events)
        _append(msgs, incoming)
        all_msgs = msgs if all_msgs is None else all_msgs.unionByName(msgs)
    ckpt = f"{work}/ckpt"
    sink = ParquetDeltaSink(f"{work}/report", stream_id_for(spark, ckpt, "imp"), f"{work}/quarantine")
    _run(spark, incoming, lt, sink, ckpt)
    totals = read_report_totals(spark, f"{work}/report", lt)
    decoded = decode_log(all_msgs, lt).where("readable")
    assert _rows(totals) == _rows(hourly_report(decoded, lt))
    deltas = read_delta_table(spark, f"{work}/report", report_schema(lt))
    assert deltas.select("batch_id").distinct().count() == 3
    zero = totals.where(F.col("adspace_id") == 11).collect()
    assert len(zero) == 1 and (zero[0].imps, zero[0].income) == (0, 0)
    assert totals.where(F.col("date") == "2023-12-31").count() == 1  # the late event kept its own hour
    assert spark.read.parquet(f"{work}/quarantine").count() == 1
    assert totals.agg(F.sum("imps")).first()[0] == 6  # duplicate counted twice, broken one dropped
    from adtally.streaming.sinks import quarantine_counts

    counts = [tuple(r) for r in quarantine_counts(spark, f"{work}/quarantine").collect()]
    assert len(counts) == 1 and counts[0][2] == 1 and counts[0][0].startswith("imp-")


@pytest.mark.parametrize("trackers", [False, True])
def test_quarantine_keeps_the_bytes_of_every_message_and_why_it_is_there(spark, work, trackers):
    lt = LogType.IMPRESSION
    messages = _messages(spark, lt.topic, lt, [_track(T0, 0), _track(2**62, 0), _track(T0, 0)], broken={2})
    _append(messages, f"{work}/in")
    sink = ParquetDeltaSink(f"{work}/report", "imp-1", f"{work}/quarantine")
    if trackers:
        start_tracker_report(
            read_message_files(spark, f"{work}/in"), sink, f"{work}/ckpt", available_now=True
        ).awaitTermination()
    else:
        _run(spark, f"{work}/in", lt, sink, f"{work}/ckpt")
    sent = {r.kafka_offset: bytes(r.value) for r in messages.collect()}
    kept = {r.kafka_offset: (r.reason, bytes(r.value), r.value_bytes) for r in spark.read.parquet(f"{work}/quarantine").collect()}
    assert kept == {1: ("undatable", sent[1], len(sent[1])), 2: ("unreadable", sent[2], len(sent[2]))}
    assert read_report_totals(spark, f"{work}/report", lt).agg(F.sum("imps")).first()[0] == 1


def test_replay_after_crash_and_resume_read_each_message_once(spark, work):
    lt = LogType.CLICK
    incoming, ckpt = f"{work}/in", f"{work}/ckpt"
    sink = ParquetDeltaSink(f"{work}/report", stream_id_for(spark, ckpt, "clk"))
    events = [[_track(T0 + i * HOUR, 0)] for i in range(3)]
    for i, ev in enumerate(events):
        _append(_messages(spark, lt.topic, lt, ev, i), incoming)
    with pytest.raises(Exception):
        _run(spark, incoming, lt, FailOnce(sink, 1), ckpt)
    _run(spark, incoming, lt, sink, ckpt)  # batch 1 runs again and replaces its write
    _append(_messages(spark, lt.topic, lt, [_track(T0 + 5 * HOUR, 0)], 3), incoming)
    _run(spark, incoming, lt, sink, ckpt)  # only the new file is read
    totals = read_report_totals(spark, f"{work}/report", lt)
    assert totals.agg(F.sum("clks"), F.sum("income")).first() == (4, 20000)
    deltas = read_delta_table(spark, f"{work}/report", report_schema(lt))
    assert deltas.count() == 4  # the replay overwrote, it did not append


def test_an_archive_of_many_files_is_read_in_few_batches(spark, work):
    lt = LogType.IMPRESSION
    events = [_track(T0 + (7 * i % 10) * HOUR, 0, income=i) for i in range(10)]
    rows = decode_log(_messages(spark, lt.topic, lt, events), lt)
    rows.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(f"{work}/in")
    assert files_per_trigger(spark, f"{work}/in") == 1
    stream = read_table_files(spark, f"{work}/in", rows.schema, files_per_trigger(spark, f"{work}/in", triggers=4))
    sink = ParquetDeltaSink(f"{work}/report", "imp-1")
    start_table_report(stream, lt, sink, f"{work}/ckpt", available_now=True).awaitTermination()
    assert read_delta_table(spark, f"{work}/report", report_schema(lt)).select("batch_id").distinct().count() == 4
    assert _rows(read_report_totals(spark, f"{work}/report", lt)) == _rows(hourly_report(rows, lt))


def test_two_tracker_streams_into_one_table(spark, work):
    table = f"{work}/report"
    expected = []
    for lt, prefix in ((LogType.IMPRESSION, "imp"), (LogType.CLICK, "clk")):
        msgs = _messages(spark, lt.topic, lt, [_track(T0, 0), _track(T0 + HOUR, 1)])
        _append(msgs, f"{work}/in-{prefix}")
        ckpt = f"{work}/ckpt-{prefix}"
        _run(spark, f"{work}/in-{prefix}", lt, ParquetDeltaSink(table, stream_id_for(spark, ckpt, prefix)), ckpt)
        expected.append(decode_log(msgs, lt).where("readable"))
    deltas = read_delta_table(spark, table, report_schema(LogType.IMPRESSION))
    assert deltas.select("stream_id").distinct().count() == 2
    totals = read_report_totals(spark, table, LogType.IMPRESSION)
    merged = totals.groupBy(*[c for c in totals.columns[:6]]).agg(*[F.sum(m).alias(m) for m in totals.columns[6:]])
    assert _rows(merged) == _rows(tracker_report(*expected))


def test_stream_id_lives_with_its_checkpoint(spark, work):
    a = stream_id_for(spark, f"{work}/c1", "imp")
    assert stream_id_for(spark, f"{work}/c1", "imp") == a
    assert stream_id_for(spark, f"{work}/c2", "imp") != a
    assert a.startswith("imp-")


def test_kafka_options():
    opts = kafka_options("broker:9092", ["adx.log.click"])
    assert opts["subscribe"] == "adx.log.click"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "10240"


def test_kafka_min_partitions_option():
    assert kafka_options("b:9092", "t", min_partitions=64)["minPartitions"] == "64"
    assert "minPartitions" not in kafka_options("b:9092", "t")


def test_jdbc_sink_options_carry_batch_size_and_passed_credentials():
    from adtally.streaming.sinks import JdbcDeltaSink

    sink = JdbcDeltaSink("jdbc:mysql://db/reports", "media_report", user="u", password="p")
    assert sink.props == {"batchsize": "16", "user": "u", "password": "p"}
    bare = JdbcDeltaSink("jdbc:mysql://db/reports", "media_report", batch_size=8)
    assert bare.props == {"batchsize": "8"}


def test_processing_time_trigger_runs_until_stopped(spark, work):
    lt = LogType.IMPRESSION
    incoming, ckpt = f"{work}/in", f"{work}/ckpt"
    for i in range(2):
        _append(_messages(spark, lt.topic, lt, [_track(T0 + i * HOUR, 0)], i), incoming)
    sink = ParquetDeltaSink(f"{work}/report", stream_id_for(spark, ckpt, "imp"))
    stream = read_message_files(spark, incoming, max_files_per_trigger=1, topics=[lt.topic])
    q = start_topic_report(stream, lt, sink, ckpt, query_name="impression-report-test", trigger_ms=200)
    try:
        q.processAllAvailable()
        assert q.isActive and q.name == "impression-report-test"
    finally:
        q.stop()
    totals = read_report_totals(spark, f"{work}/report", lt)
    assert totals.agg(F.sum("imps"), F.sum("income")).first() == (2, 10)


def test_jdbc_sink_appends_with_report_columns_and_tags(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from adtally.streaming.sinks import JdbcDeltaSink

    calls = []

    def capture(self, url, table, mode=None, properties=None):
        calls.append((url, table, mode, properties, self._df.columns))

    monkeypatch.setattr(DataFrameWriter, "jdbc", capture)
    deltas = spark.createDataFrame([(1, 10, "2026-03-02", 3, 1, 1, 0)], report_schema(LogType.MEDIABID))
    JdbcDeltaSink("jdbc:mysql://db/r?rewriteBatchedStatements=true", "media", user="u", password="p").write(deltas, 7)
    JdbcDeltaSink("jdbc:mysql://db/r", "media_tagged", stream_id="media-1", tag=True).write(deltas, 7)
    assert calls[0][:4] == (
        "jdbc:mysql://db/r?rewriteBatchedStatements=true",
        "media",
        "append",
        {"batchsize": "16", "user": "u", "password": "p"},
    )
    assert calls[0][4] == ["media_id", "adspace_id", "date", "hour", "reqs", "bids", "errs"]
    assert calls[1][4][-2:] == ["stream_id", "batch_id"]


def test_one_stream_of_both_tracker_topics(spark, work):
    from adtally.streaming.jobs import start_tracker_report

    incoming, ckpt = f"{work}/in", f"{work}/ckpt"
    expected = []
    for i, lt in enumerate((LogType.IMPRESSION, LogType.CLICK, LogType.IMPRESSION)):
        events = [_track(T0 + i * HOUR, 0), _track(T0, 1)]
        msgs = _messages(spark, lt.topic, lt, events, 10 * i, broken={1} if i == 2 else ())
        _append(msgs, incoming)
        expected.append((lt, decode_log(msgs, lt).where("readable")))
    sink = ParquetDeltaSink(f"{work}/report", stream_id_for(spark, ckpt, "trk"), f"{work}/quarantine")
    stream = read_message_files(spark, incoming, max_files_per_trigger=2)
    q = start_tracker_report(stream, sink, ckpt, available_now=True)
    q.awaitTermination()
    assert q.exception() is None
    imps = expected[0][1].unionByName(expected[2][1])
    want = tracker_report(imps, expected[1][1])
    assert _rows(read_report_totals(spark, f"{work}/report", LogType.IMPRESSION)) == _rows(want)
    assert spark.read.parquet(f"{work}/quarantine").count() == 1


def test_an_empty_batch_leaves_earlier_deltas_alone(spark, work):
    lt = LogType.MEDIABID
    sink = ParquetDeltaSink(f"{work}/report", "media-x")
    deltas = spark.createDataFrame([(1, 10, "2026-03-02", 3, 1, 1, 0)], report_schema(lt))
    sink.write(deltas, 0)
    sink.write(deltas.limit(0), 1)
    assert read_delta_table(spark, f"{work}/report", report_schema(lt)).count() == 1


def test_report_job_from_settings(spark, work):
    from adtally.streaming.app import ReportJob, start_report_job

    lt = LogType.CLICK
    _append(_messages(spark, lt.topic, lt, [_track(T0, 0), _track(T0 + HOUR, 0)]), f"{work}/in")
    job = ReportJob(
        "CLICK", checkpoint=f"{work}/ckpt", parquet_path=f"{work}/report", quarantine_path=f"{work}/q", trigger_ms=200
    )
    stream = read_message_files(spark, f"{work}/in", topics=[lt.topic])
    q = start_report_job(spark, job, messages=stream)
    try:
        q.processAllAvailable()
        assert q.name == "click-report"
    finally:
        q.stop()
    totals = read_report_totals(spark, f"{work}/report", lt)
    assert totals.agg(F.sum("clks"), F.sum("income")).first() == (2, 10000)
    with pytest.raises(ValueError):
        ReportJob("CLICK", checkpoint=f"{work}/c2").sink(spark)
    with pytest.raises(ValueError):
        ReportJob("WINNOTICE", checkpoint=f"{work}/c3", parquet_path="x").sink(spark)
    jdbc = ReportJob("MEDIABID", checkpoint=f"{work}/c4", jdbc_url="jdbc:mysql://db/r", jdbc_table="media").sink(spark)
    assert jdbc.props == {"batchsize": "16"} and jdbc.stream_id.startswith("media-")


def test_stream_hours_follow_the_given_zone(spark, work):
    lt = LogType.IMPRESSION
    _append(_messages(spark, lt.topic, lt, [_track(T0, 0)]), f"{work}/in")
    sink = ParquetDeltaSink(f"{work}/report", "imp-utc")
    stream = read_message_files(spark, f"{work}/in", topics=[lt.topic])
    q = start_topic_report(stream, lt, sink, f"{work}/ckpt", available_now=True, zone="UTC")
    q.awaitTermination()
    row = read_report_totals(spark, f"{work}/report", lt).first()
    assert (row.date, row.hour) == ("2024-01-01", 16)  # Shanghai midnight is 16:00 UTC the day before


def test_jdbc_totals_drop_replayed_batches(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from adtally.streaming.sinks import read_jdbc_totals

    # Made-up rows as a JDBC table would return them; batch 1 was appended twice.
    rows = spark.createDataFrame(
        [
            (1, 10, "2026-03-02", 3, 2, 1, 0, "media-a", 0),
            (1, 10, "2026-03-02", 3, 1, 0, 1, "media-a", 1),
            (1, 10, "2026-03-02", 3, 1, 0, 1, "media-a", 1),
        ],
        "media_id int, adspace_id int, date string, hour int, reqs long, bids long, errs long, "
        "stream_id string, batch_id long",
    )
    seen = []

    def fake_jdbc(self, url, table, **kwargs):
        seen.append((url, table, kwargs.get("properties"), kwargs.get("numPartitions")))
        return rows

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    got = read_jdbc_totals(spark, "jdbc:mysql://db/r", "media", "MEDIABID", user="u", password="p", num_partitions=4)
    assert [tuple(r) for r in got.collect()] == [(1, 10, "2026-03-02", 3, 3, 1, 1)]
    assert seen[0] == ("jdbc:mysql://db/r", "media", {"user": "u", "password": "p"}, 4)
    plain = read_jdbc_totals(spark, "jdbc:mysql://db/r", "media", "MEDIABID", tagged=False)
    assert [tuple(r) for r in plain.collect()] == [(1, 10, "2026-03-02", 3, 4, 1, 2)]
