"""The four hourly reports, their per-row forms, variants and daily rollups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.time import date_text, events_between, local_time
from adtally.operators.reports import (
    REPORTS,
    TRACKER_KEYS,
    TRACKER_MEASURES,
    hourly_report,
    readable,
    report_rejects,
    report_rows,
    spec_for,
    sum_measures,
    sum_report,
    tracker_report,
    tracker_rows,
    undatable_rows,
)
from adtally.schemas import LogType
from adtally.sources.tables import read_log


# The report jobs take an optional local-date range; it becomes a range on the raw
# event time that the Parquet scan can use to skip data (see ``events_between``).


def _log(spark: SparkSession, root: str, log_type: LogType, first_date=None, last_date=None) -> DataFrame:
    df = read_log(spark, root, log_type)
    if first_date is None and last_date is None:
        return df
    return events_between(df, first_date, last_date)


def media_hourly(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    """Requests, bids and errors per media, ad space and local hour."""
    return hourly_report(_log(spark, root, LogType.MEDIABID, first_date, last_date), LogType.MEDIABID)


def dsp_hourly(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    """Requests, bids, wins, timeouts and errors per policy, buying platform and local hour."""
    return hourly_report(_log(spark, root, LogType.DSPBID, first_date, last_date), LogType.DSPBID)


def impression_hourly(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    """Impressions, valid impressions, income and cost per tracker key and local hour."""
    return hourly_report(_log(spark, root, LogType.IMPRESSION, first_date, last_date), LogType.IMPRESSION)


def click_hourly(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    """Clicks, valid clicks and money times 1000 per tracker key and local hour."""
    return hourly_report(_log(spark, root, LogType.CLICK, first_date, last_date), LogType.CLICK)


def _trackers(spark: SparkSession, root: str, first_date=None, last_date=None):
    return (
        _log(spark, root, LogType.IMPRESSION, first_date, last_date),
        _log(spark, root, LogType.CLICK, first_date, last_date),
    )


def tracker_hourly(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    """Impression and click reports merged into one row per tracker key and hour."""
    return tracker_report(*_trackers(spark, root, first_date, last_date))


def tracker_hourly_wide_ids(spark: SparkSession, root: str) -> DataFrame:
    """The merged tracker report keyed on full 64-bit ids."""
    return tracker_report(*_trackers(spark, root), narrow_ids=False)


def media_hourly_wide_ids(spark: SparkSession, root: str) -> DataFrame:
    """The media report keyed on full 64-bit ids, so ids equal in their low 32 bits stay apart."""
    return hourly_report(read_log(spark, root, LogType.MEDIABID), LogType.MEDIABID, narrow_ids=False)


def media_daily(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    """Requests, bids and errors per media, ad space and local day."""
    df = _log(spark, root, LogType.MEDIABID, first_date, last_date)
    rows = report_rows(df, LogType.MEDIABID, hour=False, text_date=False)
    return sum_report(rows, LogType.MEDIABID, hour=False)


def tracker_daily(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    """Merged impression and click measures per tracker key and local day."""
    return tracker_report(*_trackers(spark, root, first_date, last_date), hour=False)


def media_bid_rows(spark: SparkSession, root: str) -> DataFrame:
    """One report row per media-bid log row."""
    return report_rows(read_log(spark, root, LogType.MEDIABID), LogType.MEDIABID)


def dsp_bid_rows(spark: SparkSession, root: str) -> DataFrame:
    """One report row per buying-platform call."""
    return report_rows(read_log(spark, root, LogType.DSPBID), LogType.DSPBID)


def impression_rows(spark: SparkSession, root: str) -> DataFrame:
    """One tracker report row per impression log row."""
    return report_rows(read_log(spark, root, LogType.IMPRESSION), LogType.IMPRESSION)


def click_rows(spark: SparkSession, root: str) -> DataFrame:
    """One tracker report row per click log row, money times 1000."""
    return report_rows(read_log(spark, root, LogType.CLICK), LogType.CLICK)


def event_local_hour(spark: SparkSession, root: str) -> DataFrame:
    """Local date and hour of every media-bid event time."""
    df = read_log(spark, root, LogType.MEDIABID).where(F.col("time").isNotNull())
    lt = local_time("time")
    return df.select("impid", "time", date_text(lt).alias("date"), F.hour(lt).alias("hour"))


def media_hourly_by_test_flag(spark: SparkSession, root: str) -> DataFrame:
    """The media report split into test and live traffic by ``request.test``."""
    df = read_log(spark, root, LogType.MEDIABID).where(F.col("request.test").isNotNull())
    rows = report_rows(
        df, LogType.MEDIABID, extra={"test": F.col("request.test").cast(T.IntegerType())}, text_date=False
    )
    return sum_report(rows, LogType.MEDIABID, extra_keys=["test"])


def dedupe_requests(df: DataFrame) -> DataFrame:
    """Keep one media-bid row per non-null ``impid``; rows without an impid all stay.

    The kept copy is the least by (recv_time, time, status, adspaceid,
    mediaid), taken as the ``min`` of a struct: a hash aggregate with
    map-side partial minimums, so a heavily repeated impid never lands whole
    in one task.
    """
    usable = df.where(
        F.col("time").isNotNull()
        & F.col("status").isNotNull()
        & F.col("request.mediaid").isNotNull()
        & F.col("request.adspaceid").isNotNull()
    )
    pick = F.struct(
        F.col("recv_time").alias("recv_time"),
        F.col("time").alias("time"),
        F.col("status").alias("status"),
        F.col("request.adspaceid").alias("adspaceid"),
        F.col("request.mediaid").alias("mediaid"),
    )
    shaped = F.struct(
        F.col("k.mediaid").alias("mediaid"), F.col("k.adspaceid").alias("adspaceid")
    )
    keyed = (
        usable.where(F.col("impid").isNotNull())
        .groupBy("impid")
        .agg(F.min(pick).alias("k"))
        .select(F.col("k.time").alias("time"), F.col("k.status").alias("status"), shaped.alias("request"))
    )
    loose = usable.where(F.col("impid").isNull()).select(
        "time",
        "status",
        F.struct(F.col("request.mediaid").alias("mediaid"), F.col("request.adspaceid").alias("adspaceid")).alias(
            "request"
        ),
    )
    return keyed.unionByName(loose)


def media_hourly_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The media report counting each request id once."""
    return hourly_report(dedupe_requests(read_log(spark, root, LogType.MEDIABID)), LogType.MEDIABID)


def first_deliveries(df: DataFrame, log_type: LogType, keys: dict[str, str], order: list[str]) -> DataFrame:
    """One row for each event delivered several times: the least by ``order``, among rows the report can use.

    ``keys`` maps a name to the column that tells events apart; rows with a
    null in any of them all stay.  The least row is the minimum of a struct,
    which Spark takes per task first, so a hot key never lands whole in one.
    """
    fields = F.struct(*[F.col(c) for c in order])
    usable = df.where(readable(spec_for(log_type)))
    known = reduce(lambda a, b: a & b, [F.col(path).isNotNull() for path in keys.values()])
    kept = (
        usable.where(known).groupBy(*[F.col(path).alias(f"__{name}") for name, path in keys.items()])
        .agg(F.min(fields).alias("kept")).select("kept.*")
    )
    return kept.unionByName(usable.where(~known).select(*order))


TRACKER_DELIVERY = ["recv_time", "time", "mediaid", "adspaceid", "policyid", "dspid", "invalid", "income", "cost"]


def tracker_hourly_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The merged tracker report counting each impression and each click once, however often it was delivered.

    Of the rows of one log with the same ``impid`` the earliest received counts.
    """
    logs = [
        first_deliveries(read_log(spark, root, lt), lt, {"impid": "impid"}, TRACKER_DELIVERY)
        for lt in (LogType.IMPRESSION, LogType.CLICK)
    ]
    return tracker_report(*logs)


def dsp_hourly_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The DSP report counting each call once: of the rows of one request and platform the earliest received."""
    calls = first_deliveries(
        read_log(spark, root, LogType.DSPBID), LogType.DSPBID, {"impid": "request.impid", "platform": "dspid"},
        ["recv_time", "time", "policyid", "status", "winner", "dspid"],
    )
    return hourly_report(calls, LogType.DSPBID)


def report_time_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the four logs that their report leaves out because no calendar date can show their time."""
    return reduce(DataFrame.unionByName, [undatable_rows(read_log(spark, root, lt), lt) for lt in REPORTS])


def report_input_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the four logs that their report leaves out, with the first null field read."""
    parts = [
        report_rejects(read_log(spark, root, lt), lt)
        for lt in (LogType.MEDIABID, LogType.DSPBID, LogType.IMPRESSION, LogType.CLICK)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_for_log_type(
    spark: SparkSession, root: str, log_type: str = "MEDIABID", first_date=None, last_date=None
) -> DataFrame:
    """Run the hourly report of the named log type; unknown names and win notices are refused."""
    spec = spec_for(log_type)
    return hourly_report(_log(spark, root, spec.log_type, first_date, last_date), spec.log_type)


__all__ = [
    "TRACKER_KEYS",
    "TRACKER_MEASURES",
    "click_hourly",
    "click_rows",
    "dedupe_requests",
    "dsp_bid_rows",
    "dsp_hourly",
    "event_local_hour",
    "impression_hourly",
    "impression_rows",
    "media_bid_rows",
    "media_daily",
    "media_hourly",
    "media_hourly_by_test_flag",
    "dsp_hourly_deduplicated",
    "media_hourly_deduplicated",
    "media_hourly_wide_ids",
    "report_for_log_type",
    "report_input_rejects",
    "sum_measures",
    "tracker_daily",
    "tracker_hourly",
    "tracker_hourly_deduplicated",
    "tracker_hourly_wide_ids",
    "tracker_rows",
]
