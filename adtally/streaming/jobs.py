"""Streaming report jobs: a topic (or an archived table's files) to hourly deltas.

Per micro-batch the job decodes the messages once, sends those that no report
can use to quarantine with their bytes and the reason, sums the rest per report key and hour, and hands the deltas to a
sink.  There is no watermark and no state across batches: a late event adds a
delta to its own hour, and totals are the sum of all deltas
(:mod:`adtally.operators.deltas`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.reports import REPORTS, hourly_report, report_rejects, spec_for, tracker_report, undatable_rows
from adtally.functions.time import REPORT_ZONE
from adtally.schemas import LogType
from adtally.sources.decode import decode_log, rejected_messages, reportable
from adtally.sources.topics import DEFAULT_TRIGGER_MS

_MESSAGE_TAGS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts")


def topic_batch_writer(log_type: LogType | str, sink, zone: str = REPORT_ZONE):
    """The ``foreachBatch`` function of a topic report (hours in ``zone``)."""
    spec = spec_for(log_type)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        from pyspark import StorageLevel

        decoded = decode_log(
            batch, spec.log_type, spec.reads, passthrough=_MESSAGE_TAGS, reject_value=True
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Deltas first: their aggregation decodes every partition in parallel and fills
            # the cache, so the small reject write afterwards only reads cached rows.
            sink.write(hourly_report(decoded.where(reportable()), spec.log_type, zone=zone), batch_id)
            sink.write_rejects(rejected_messages(decoded), batch_id)
        finally:
            decoded.unpersist()

    return write_batch


def tracker_batch_writer(sink, zone: str = REPORT_ZONE):
    """The ``foreachBatch`` function of the merged tracker report over both tracker topics.

    Each topic's messages are decoded with their own record; the report rows
    of both are unioned and summed once, so a batch writes one set of deltas.
    """
    reads = REPORTS[LogType.IMPRESSION].reads

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        from pyspark import StorageLevel

        # Both decodes read the batch; keep it so the source is fetched once.
        raw = batch.persist(StorageLevel.MEMORY_AND_DISK)
        decoded = [
            decode_log(
                raw.where(F.col("topic") == lt.topic),
                lt,
                reads,
                passthrough=_MESSAGE_TAGS,
                reject_value=True,
            ).persist(StorageLevel.MEMORY_AND_DISK)
            for lt in (LogType.IMPRESSION, LogType.CLICK)
        ]
        try:
            imps, clks = (d.where(reportable()) for d in decoded)
            sink.write(tracker_report(imps, clks, zone=zone), batch_id)
            rejects = [rejected_messages(d) for d in decoded]
            sink.write_rejects(rejects[0].unionByName(rejects[1]), batch_id)
        finally:
            for d in decoded:
                d.unpersist()
            raw.unpersist()

    return write_batch


def table_batch_writer(log_type: LogType | str, sink, zone: str = REPORT_ZONE):
    """The ``foreachBatch`` function of a report over an archived (already decoded) log table."""
    spec = spec_for(log_type)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write(hourly_report(batch, spec.log_type, zone=zone), batch_id)
        undatable = undatable_rows(batch, spec.log_type).select("log", "impid", F.lit("time").alias("field"))
        sink.write_rejects(report_rejects(batch, spec.log_type).unionByName(undatable), batch_id)

    return write_batch


def start_stream(
    stream: DataFrame,
    write_batch,
    checkpoint: str,
    query_name: str | None = None,
    trigger_ms: int = DEFAULT_TRIGGER_MS,
    available_now: bool = False,
):
    """Start a stateless append-mode query that hands each micro-batch to ``write_batch``.

    The checkpoint records offsets, so a restart resumes after the last
    committed batch and replays at most the one in flight.
    """
    writer = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(trigger_ms)} milliseconds")
    return writer.start()


def start_topic_report(
    messages: DataFrame,
    log_type: LogType | str,
    sink,
    checkpoint: str,
    query_name: str | None = None,
    trigger_ms: int = DEFAULT_TRIGGER_MS,
    available_now: bool = False,
    zone: str = REPORT_ZONE,
):
    """Stream a topic's messages into hourly report deltas on ``sink``."""
    return start_stream(
        messages, topic_batch_writer(log_type, sink, zone), checkpoint, query_name, trigger_ms, available_now
    )


def start_table_report(
    rows: DataFrame,
    log_type: LogType | str,
    sink,
    checkpoint: str,
    query_name: str | None = None,
    trigger_ms: int = DEFAULT_TRIGGER_MS,
    available_now: bool = False,
    zone: str = REPORT_ZONE,
):
    """Stream an archived log table's rows into hourly report deltas on ``sink``."""
    return start_stream(
        rows, table_batch_writer(log_type, sink, zone), checkpoint, query_name, trigger_ms, available_now
    )


def start_tracker_report(
    messages: DataFrame,
    sink,
    checkpoint: str,
    query_name: str | None = None,
    trigger_ms: int = DEFAULT_TRIGGER_MS,
    available_now: bool = False,
    zone: str = REPORT_ZONE,
):
    """Stream both tracker topics as one query into the merged tracker report on ``sink``."""
    return start_stream(
        messages, tracker_batch_writer(sink, zone), checkpoint, query_name, trigger_ms, available_now
    )
