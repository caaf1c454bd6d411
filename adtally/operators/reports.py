"""The four hourly reports as DataFrame operators.

A report is described by its key columns, the fields it reads and its measure
expressions.  ``report_rows`` turns each log row into one report row (keys,
local ``date`` and ``hour``, 0/1 counters and money); ``sum_report`` adds them
up per key.  Both are plain projections and one hash aggregation, so Catalyst
prunes the scan to the fields read, pushes the null filters into it and plans
a partial (map-side) aggregate before the single shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.ids import narrow_id
from adtally.functions.measures import dsp_outcome, media_outcome, tracker_outcome
from adtally.functions.time import FIRST_MILLIS, LAST_MILLIS, REPORT_ZONE, datable, date_text, local_time
from adtally.schemas import LogType

MEDIA_MEASURES = ("reqs", "bids", "errs")
DSP_MEASURES = ("reqs", "bids", "wins", "timeouts", "errs")
TRACKER_MEASURES = ("imps", "clks", "vimps", "vclks", "income", "cost")


@dataclass(frozen=True)
class ReportSpec:
    """What one log type's report reads, keys on and measures."""

    log_type: LogType
    keys: tuple  # ((output name, source field path), ...)
    reads: tuple  # field paths a row needs, in the order rejects name them
    measure_names: tuple
    impid_path: str

    def measures(self) -> dict[str, Column]:
        lt = self.log_type
        if lt is LogType.MEDIABID:
            return media_outcome("status")
        if lt is LogType.DSPBID:
            return dsp_outcome("status", "winner")
        return tracker_outcome("invalid", "income", "cost", click=lt is LogType.CLICK)

    @property
    def key_names(self) -> list[str]:
        return [k for k, _ in self.keys]


_TRACKER_KEYS = (
    ("media_id", "mediaid"),
    ("adspace_id", "adspaceid"),
    ("policy_id", "policyid"),
    ("dsp_id", "dspid"),
)
_TRACKER_READS = ("time", "mediaid", "adspaceid", "policyid", "dspid", "invalid", "income", "cost")

REPORTS: dict[LogType, ReportSpec] = {
    LogType.MEDIABID: ReportSpec(
        LogType.MEDIABID,
        (("media_id", "request.mediaid"), ("adspace_id", "request.adspaceid")),
        ("time", "status", "request.mediaid", "request.adspaceid"),
        MEDIA_MEASURES,
        "impid",
    ),
    LogType.DSPBID: ReportSpec(
        LogType.DSPBID,
        (("policy_id", "policyid"), ("dsp_id", "dspid")),
        ("time", "policyid", "dspid", "status", "winner"),
        DSP_MEASURES,
        "request.impid",
    ),
    LogType.IMPRESSION: ReportSpec(
        LogType.IMPRESSION, _TRACKER_KEYS, _TRACKER_READS, TRACKER_MEASURES, "impid"
    ),
    LogType.CLICK: ReportSpec(LogType.CLICK, _TRACKER_KEYS, _TRACKER_READS, TRACKER_MEASURES, "impid"),
}

TRACKER_KEYS = [k for k, _ in _TRACKER_KEYS]


def spec_for(log_type: LogType | str) -> ReportSpec:
    """The report of a log type; win notices have no report and are refused."""
    lt = LogType.parse(log_type) if isinstance(log_type, str) else log_type
    if lt not in REPORTS:
        raise ValueError(f"log type {lt.name} has no hourly report")
    return REPORTS[lt]


def _id(path: str, narrow: bool) -> Column:
    c = F.col(path)
    return narrow_id(c) if narrow else c.cast(T.LongType())


def readable(spec: ReportSpec) -> Column:
    """True when every field the report reads is non-null."""
    return reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in spec.reads])


def report_rows(
    df: DataFrame,
    log_type: LogType | str,
    narrow_ids: bool = True,
    zone: str = REPORT_ZONE,
    hour: bool = True,
    extra: dict[str, Column] | None = None,
    text_date: bool = True,
) -> DataFrame:
    """One report row per usable log row: keys, ``date``, ``hour`` and measures.

    Rows with a null in a field the report reads are left out (see
    :func:`report_rejects` for the other side), and so are times outside the
    years 1 to 9999 (:func:`undatable_rows`).  ``extra`` adds key columns
    between the ids and the date.  With ``text_date=False`` the date stays a
    ``DATE`` value, a fixed-width key that is cheaper to hash and shuffle;
    :func:`sum_measures` renders it as text once per group.
    """
    spec = spec_for(log_type)
    lt = local_time("time", zone)
    cols = [_id(path, narrow_ids).alias(name) for name, path in spec.keys]
    cols += [c.alias(n) for n, c in (extra or {}).items()]
    cols.append((date_text(lt) if text_date else lt.cast(T.DateType())).alias("date"))
    if hour:
        cols.append(F.hour(lt).alias("hour"))
    cols += [c.alias(n) for n, c in spec.measures().items()]
    return df.where(readable(spec) & F.col("time").between(FIRST_MILLIS, LAST_MILLIS)).select(*cols)


def undatable_rows(df: DataFrame, log_type: LogType | str) -> DataFrame:
    """Rows with every field the report reads whose time no calendar date can show: ``log, impid, time``."""
    spec = spec_for(log_type)
    return df.where(readable(spec) & ~datable("time")).select(
        F.lit(spec.log_type.table).alias("log"), F.col(spec.impid_path).cast(T.StringType()).alias("impid"), "time"
    )


def report_rejects(df: DataFrame, log_type: LogType | str) -> DataFrame:
    """Rows the report cannot use: ``log``, ``impid`` and the first null field read."""
    spec = spec_for(log_type)
    first_null = F.coalesce(*[F.when(F.col(p).isNull(), F.lit(p)) for p in spec.reads])
    return df.where(~readable(spec)).select(
        F.lit(spec.log_type.table).alias("log"),
        F.col(spec.impid_path).cast(T.StringType()).alias("impid"),
        first_null.alias("field"),
    )


def dates_as_text(df: DataFrame) -> DataFrame:
    """Render a ``DATE``-typed ``date`` column as ``yyyy-MM-dd`` text, in place."""
    if "date" not in df.columns or not isinstance(df.schema["date"].dataType, T.DateType):
        return df
    return df.select(*[F.col(c).cast(T.StringType()).alias(c) if c == "date" else F.col(c) for c in df.columns])


def sum_measures(rows: DataFrame, keys: list[str], measures) -> DataFrame:
    """Sum ``measures`` per ``keys``; one partial and one final hash aggregate.

    A ``DATE`` key is grouped as such and turned into text after the sum.
    """
    summed = rows.groupBy(*keys).agg(*[F.sum(m).cast(T.LongType()).alias(m) for m in measures])
    return dates_as_text(summed)


def sum_report(rows: DataFrame, log_type: LogType | str, hour: bool = True, extra_keys=()) -> DataFrame:
    """Sum report rows per report key and local hour (or day), with ``extra_keys`` before the date."""
    spec = spec_for(log_type)
    keys = spec.key_names + list(extra_keys) + (["date", "hour"] if hour else ["date"])
    return sum_measures(rows, keys, spec.measure_names)


def hourly_report(
    df: DataFrame, log_type: LogType | str, narrow_ids: bool = True, zone: str = REPORT_ZONE
) -> DataFrame:
    """The hourly report of one log: ``report_rows`` then the sum per key and hour."""
    return sum_report(report_rows(df, log_type, narrow_ids, zone, text_date=False), log_type)


def tracker_rows(
    impressions: DataFrame | None,
    clicks: DataFrame | None,
    narrow_ids: bool = True,
    zone: str = REPORT_ZONE,
    hour: bool = True,
    text_date: bool = True,
) -> DataFrame:
    """Impression and click report rows in one frame; they share a schema, so a sum merges them."""
    parts = []
    if impressions is not None:
        parts.append(report_rows(impressions, LogType.IMPRESSION, narrow_ids, zone, hour, text_date=text_date))
    if clicks is not None:
        parts.append(report_rows(clicks, LogType.CLICK, narrow_ids, zone, hour, text_date=text_date))
    return reduce(DataFrame.unionByName, parts)


def tracker_report(
    impressions: DataFrame | None,
    clicks: DataFrame | None,
    narrow_ids: bool = True,
    zone: str = REPORT_ZONE,
    hour: bool = True,
) -> DataFrame:
    """Merged tracker report: a union of both trackers' rows, then one aggregation (no join)."""
    rows = tracker_rows(impressions, clicks, narrow_ids, zone, hour, text_date=False)
    keys = TRACKER_KEYS + (["date", "hour"] if hour else ["date"])
    return sum_measures(rows, keys, TRACKER_MEASURES)


def report_schema(log_type: LogType | str) -> T.StructType:
    """Columns of a report in output order (ids narrowed to int)."""
    spec = spec_for(log_type)
    return T.StructType(
        [T.StructField(k, T.IntegerType()) for k in spec.key_names]
        + [T.StructField("date", T.StringType()), T.StructField("hour", T.IntegerType())]
        + [T.StructField(m, T.LongType()) for m in spec.measure_names]
    )


def ratio(num: str, den: str) -> Column:
    """``num / den`` as a double, null when the denominator is 0."""
    return F.when(F.col(den) != 0, F.col(num).cast(T.DoubleType()) / F.col(den).cast(T.DoubleType()))
