"""Jobs over the archived topic messages: decoding, quarantine, intake, encoding, backfill."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.time import local_wall_time
from adtally.operators.deltas import TRACKER_HOUR_KEYS
from adtally.operators.outcomes import Outcomes, write_outcomes
from adtally.operators.reports import (
    REPORTS,
    TRACKER_MEASURES,
    dates_as_text,
    report_rows,
    report_schema,
    spec_for,
    sum_measures,
    sum_report,
    tracker_rows,
)
from adtally.schemas import LogType
from adtally.sources.decode import (
    decode_log,
    decode_topics,
    encode_log,
    first_null_required,
    flag_readable,
    readable_rows,
    rejected_messages,
    reportable,
)
from adtally.sources.tables import read_log, read_messages
from adtally.workspace import new_work_dir, read_if_written

PASSTHROUGH = ("kafka_partition", "kafka_offset")
#: Where a message came from.
ORIGIN = ("topic", "kafka_partition", "kafka_offset", "kafka_ts")
_LOG = logging.getLogger(__name__)


def decode_topic(spark: SparkSession, root: str, log_type: LogType, fields=None) -> DataFrame:
    """Readable messages of one topic as rows: partition, offset, then the record's fields."""
    messages = read_messages(spark, root, [log_type.topic])
    return readable_rows(decode_log(messages, log_type, fields, PASSTHROUGH), passthrough=PASSTHROUGH)


def decode_and_route(spark: SparkSession, root: str, log_type: LogType) -> DataFrame:
    """Readable messages of one topic as a table of their own; the rest goes to a reject table beside it."""
    folder = new_work_dir(spark, f"decode_{log_type.table}")
    routed = route_topic(read_messages(spark, root, [log_type.topic]), log_type, folder)
    _LOG.info("%s: %s rows, %s rejects in %s", log_type.table, routed.n_accepted, routed.n_rejected, folder)
    return routed.accepted


def decode_media_bids(spark: SparkSession, root: str) -> DataFrame:
    """Publisher request messages as nested rows (request, geo, response, monitor, tracks)."""
    return decode_and_route(spark, root, LogType.MEDIABID)


def decode_dsp_bids(spark: SparkSession, root: str) -> DataFrame:
    """Buying-platform call messages as nested rows."""
    return decode_and_route(spark, root, LogType.DSPBID)


def decode_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impression tracker messages as flat rows."""
    return decode_and_route(spark, root, LogType.IMPRESSION)


def decode_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Click tracker messages as flat rows; ``url`` sits between ``invalid`` and ``ext``."""
    return decode_and_route(spark, root, LogType.CLICK)


def decode_win_notices(spark: SparkSession, root: str) -> DataFrame:
    """Auction win-notice messages as flat rows."""
    return decode_and_route(spark, root, LogType.WINNOTICE)


def route_topic(messages: DataFrame, log_type: LogType | str, path: str) -> Outcomes:
    """Decode one topic once into the new folder ``path``: readable rows on one side, the rest in quarantine form."""
    lt = LogType.parse(log_type) if isinstance(log_type, str) else log_type
    decoded = decode_log(messages.where(F.col("topic") == lt.topic), lt, passthrough=ORIGIN, reject_value=True)
    routed = write_outcomes(decoded, F.col("readable"), path)
    rows = routed.accepted.drop("topic", "kafka_ts", "value", "readable")
    return routed._replace(accepted=rows, rejected=quarantine_rows(routed.rejected))


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Unreadable messages in quarantine form: where they came from and their bytes, unchanged."""
    return flagged.where(~F.col("readable")).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        F.length("value").cast(T.IntegerType()).alias("value_bytes"),
        "value",
    )


def malformed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the five topics whose value is not a datum of its topic's record, kept in their own table."""
    flagged = flag_readable(read_messages(spark, root), ["kafka_partition", "kafka_offset", "kafka_ts"], value="rejects")
    path = f"{new_work_dir(spark, 'malformed_payloads')}/rejects"
    _LOG.info("%s malformed payloads in %s", write_quarantine(quarantine_rows(flagged), path), path)
    return spark.read.parquet(path)


def write_quarantine(rejects: DataFrame, path: str) -> int:
    """Append rejects to their own Parquet table and return how many this run wrote."""
    counts = Observation()
    rejects.observe(counts, F.count(F.lit(1)).alias("rejects")).write.mode("append").parquet(path)
    return counts.get["rejects"]


def topic_intake_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages, bytes, empty and unreadable payloads per topic and local arrival hour."""
    messages = read_messages(spark, root).withColumn("size", F.coalesce(F.length("value"), F.lit(0)))
    flagged = flag_readable(messages, ["kafka_ts", "size"], value="none")
    local = local_wall_time("kafka_ts")
    size = F.col("size")
    return dates_as_text(
        flagged.select(
            "topic",
            local.cast(T.DateType()).alias("date"),
            F.hour(local).alias("hour"),
            size.alias("size"),
            F.when(size == 0, 1).otherwise(0).alias("is_empty"),
            F.when(F.col("readable"), 0).otherwise(1).alias("is_bad"),
        )
        .groupBy("topic", "date", "hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("size").cast(T.LongType()).alias("bytes"),
            F.sum("is_empty").cast(T.LongType()).alias("empty"),
            F.sum("is_bad").cast(T.LongType()).alias("unreadable"),
        )
    )


def encoded_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every archived log row as a datum, with ``missing`` naming a null required field."""
    parts = []
    for lt in LogType:
        df = read_log(spark, root, lt)
        impid = F.col("request.impid") if lt is LogType.DSPBID else F.col("impid")
        df = df.select(F.lit(lt.table).alias("log"), impid.alias("__impid"), *lt.record.names)
        enc = encode_log(df, lt, keep=["log", "__impid"]).withColumnRenamed("__impid", "impid")
        parts.append(enc)
    return reduce(DataFrame.unionByName, parts)


def encode_log_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived log rows as bare datums, ready to replay into their topics.

    Each log is read and encoded once.  Rows with a null required field have no
    datum: they are counted, and stored beside the datums with the field's name.
    """
    folder = new_work_dir(spark, "encode_log_archive")
    encoded = write_outcomes(encoded_archive(spark, root), F.col("missing").isNull(), folder)
    _LOG.info("%s datums, %s rows without one, in %s", encoded.n_accepted, encoded.n_rejected, folder)
    return encoded.accepted.select("log", "impid", "value")


def encode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Archived rows that cannot be encoded, with the first null required field."""
    parts = []
    for lt in LogType:
        impid = F.col("request.impid") if lt is LogType.DSPBID else F.col("impid")
        missing = first_null_required(lt.record)
        df = read_log(spark, root, lt).where(missing.isNotNull())
        parts.append(df.select(F.lit(lt.table).alias("log"), impid.alias("impid"), missing.alias("missing")))
    return reduce(DataFrame.unionByName, parts)


def decode_all(messages: DataFrame, out_dir: str) -> dict[str, str]:
    """Decode every topic in one pass and route it: one table per log, rejects to quarantine.

    The single decode pass is written once under ``out_dir`` (cutting the
    lineage, so a lost executor never re-runs the Python decoder for other
    outputs); each log table and the quarantine are then filters over it.
    Returns the paths written, by table name.
    """
    decoded_path = f"{out_dir}/_decoded"
    decode_topics(
        messages, ORIGIN, reject_value=True
    ).write.mode("overwrite").parquet(decoded_path)
    spark = messages.sparkSession
    decoded = spark.read.parquet(decoded_path)
    paths = {}
    for lt in LogType:
        path = f"{out_dir}/{lt.table}"
        decoded.where(F.col("readable") & (F.col("topic") == lt.topic)).select(
            "kafka_partition", "kafka_offset", f"{lt.table}.*"
        ).write.mode("overwrite").parquet(path)
        paths[lt.table] = path
    path = f"{out_dir}/quarantine"
    quarantine_rows(decoded).write.mode("overwrite").parquet(path)
    paths["quarantine"] = path
    return paths


def decode_all_topics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decode every topic into its own table and quarantine the rest; report rows per output."""
    out_dir = out_dir or new_work_dir(spark, "decode_all_topics")
    paths = decode_all(read_messages(spark, root), out_dir)
    counts = [
        spark.read.parquet(p).select(F.lit(name).alias("output"), F.lit(p).alias("path")).groupBy(
            "output", "path"
        ).agg(F.count(F.lit(1)).alias("rows"))
        for name, p in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def topic_report_input(spark: SparkSession, root: str, log_type: LogType) -> DataFrame:
    """Readable messages of a log type's topic, decoding only the fields its report reads."""
    spec = spec_for(log_type)
    return decode_topic(spark, root, log_type, fields=spec.reads)


def _in_range(rows: DataFrame, first_date, last_date) -> DataFrame:
    """Rows whose ``DATE``-typed ``date`` lies in [first_date, last_date] (either end open)."""
    if first_date is not None:
        rows = rows.where(F.col("date") >= F.lit(first_date).cast(T.DateType()))
    if last_date is not None:
        rows = rows.where(F.col("date") <= F.lit(last_date).cast(T.DateType()))
    return rows


def _write_dates(report: DataFrame, report_path: str, log_type, first_date, last_date) -> None:
    """Make the report table hold exactly ``report`` on the dates of the range; other dates stay as they are.

    Dates that the table has but ``report`` lacks are overwritten with an empty partition.
    """
    spark, report = report.sparkSession, report.cache()
    try:
        held = _read_dates(spark, report_path, log_type, first_date, last_date).select("date").distinct()
        # One row per local date: bounded by the calendar.
        stale = [row["date"] for row in held.join(report.select("date").distinct(), "date", "left_anti").collect()]
        (
            report.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(report_path)
        )
    finally:
        report.unpersist()
    for date in stale:
        empty = spark.createDataFrame([], report.drop("date").schema)
        empty.write.mode("overwrite").parquet(f"{report_path}/date={date}")


def _write_run_rejects(rejects: DataFrame, report_path: str) -> None:
    """Keep a run's rejects in a folder of their own beside the report, earlier runs' untouched."""
    rejects.write.parquet(f"{report_path}_quarantine/run={uuid.uuid4().hex[:12]}")


def _read_dates(spark, report_path, log_type, first_date, last_date) -> DataFrame:
    schema = report_schema(log_type)
    on_disk = T.StructType([f for f in schema.fields if f.name != "date"] + [schema["date"]])
    out = read_if_written(spark, report_path, on_disk)
    if first_date is not None:
        out = out.where(F.col("date") >= first_date)
    if last_date is not None:
        out = out.where(F.col("date") <= last_date)
    return out.select(*schema.names)


def _arrivals_within(messages: DataFrame, first_date, last_date, arrival_window) -> DataFrame:
    """Messages that can hold events of the date range, judged by arrival time alone.

    ``arrival_window`` is ``(early_ms, late_ms)``: how long before and after
    its event time a message may reach the topic.  The bounds become a plain
    range on ``kafka_ts`` that the Parquet scan pushes down; the exact
    event-date filter still runs after decoding.
    """
    if arrival_window is None or (first_date is None and last_date is None):
        return messages
    from adtally.functions.time import local_day_bounds

    early, late = arrival_window
    lo, hi = local_day_bounds(messages.sparkSession, first_date, last_date)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    if lo is not None:
        messages = messages.where(F.col("kafka_ts") >= F.timestamp_add("MILLISECOND", F.lit(lo - early), epoch))
    if hi is not None:
        messages = messages.where(F.col("kafka_ts") < F.timestamp_add("MILLISECOND", F.lit(hi + late), epoch))
    return messages


def _decode_for_report(messages: DataFrame, log_type: LogType) -> Outcomes:
    """A topic's messages with the fields its report reads, decoded once; those it has to leave out are rejected."""
    decoded = decode_log(
        messages.where(F.col("topic") == log_type.topic), log_type, REPORTS[log_type].reads, ORIGIN, reject_value=True
    )
    split = write_outcomes(decoded, reportable(), new_work_dir(messages.sparkSession, f"backfill_{log_type.table}"))
    return split._replace(rejected=rejected_messages(split.rejected))


def backfill_report(
    spark: SparkSession,
    messages: DataFrame,
    log_type: LogType | str,
    report_path: str,
    first_date: str | None = None,
    last_date: str | None = None,
    arrival_window: tuple[int, int] | None = None,
) -> DataFrame:
    """Recompute one log type's hourly report for local dates in [first_date, last_date].

    The report table is partitioned by ``date``; the dates of the range are
    replaced, also those without any rows now, and the others left, so a rerun
    gives the same table.  Messages that no report can use go to a folder of the run under
    ``<report_path>_quarantine``.  Returns the recomputed dates as read back.
    With ``arrival_window=(early_ms, late_ms)`` only messages that arrived in
    that window around the range are read (size it from the arrival-delay
    report); without it the whole archive is scanned.
    """
    lt = spec_for(log_type).log_type
    decoded = _decode_for_report(_arrivals_within(messages, first_date, last_date, arrival_window), lt)
    _write_run_rejects(decoded.rejected, report_path)
    rows = report_rows(decoded.accepted, lt, text_date=False)
    _write_dates(sum_report(_in_range(rows, first_date, last_date), lt), report_path, lt, first_date, last_date)
    return _read_dates(spark, report_path, lt, first_date, last_date)


def backfill_tracker_report(
    spark: SparkSession,
    messages: DataFrame,
    report_path: str,
    first_date: str | None = None,
    last_date: str | None = None,
    arrival_window: tuple[int, int] | None = None,
) -> DataFrame:
    """Recompute the merged impression and click report for a range of local dates.

    Both topics are decoded with their own record, their report rows are
    unioned and summed once, and the touched date partitions are replaced.
    ``arrival_window`` bounds the archive scan as in :func:`backfill_report`.
    """
    messages = _arrivals_within(messages, first_date, last_date, arrival_window)
    imps = _decode_for_report(messages, LogType.IMPRESSION)
    clks = _decode_for_report(messages, LogType.CLICK)
    _write_run_rejects(imps.rejected.unionByName(clks.rejected), report_path)
    rows = tracker_rows(imps.accepted, clks.accepted, text_date=False)
    report = sum_measures(_in_range(rows, first_date, last_date), TRACKER_HOUR_KEYS, TRACKER_MEASURES)
    _write_dates(report, report_path, LogType.IMPRESSION, first_date, last_date)
    return _read_dates(spark, report_path, LogType.IMPRESSION, first_date, last_date)


def backfill_media_report(
    spark: SparkSession,
    messages: DataFrame,
    report_path: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """The media report's backfill (see :func:`backfill_report`)."""
    return backfill_report(spark, messages, LogType.MEDIABID, report_path, first_date, last_date)


def media_backfill_dates(
    spark: SparkSession,
    root: str,
    first_date: str | None = None,
    last_date: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Backfill the media report for a range of local dates from the message archive.

    Without dates the range is open and every date is recomputed.
    """
    path = report_path or f"{new_work_dir(spark, 'media_backfill')}/media_hourly"
    messages = read_messages(spark, root, [LogType.MEDIABID.topic])
    return backfill_media_report(spark, messages, path, first_date, last_date)


def tracker_backfill_dates(
    spark: SparkSession,
    root: str,
    first_date: str | None = None,
    last_date: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Backfill the merged tracker report for a range of local dates from both tracker topics."""
    path = report_path or f"{new_work_dir(spark, 'tracker_backfill')}/tracker_hourly"
    messages = read_messages(spark, root, [LogType.IMPRESSION.topic, LogType.CLICK.topic])
    return backfill_tracker_report(spark, messages, path, first_date, last_date)
