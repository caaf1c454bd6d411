"""Local report hours from epoch-millisecond event times.

Reports bucket events by the wall-clock hour of a fixed zone, Asia/Shanghai by
default, using that zone's historical rules.  The expressions work on
``TIMESTAMP_NTZ`` values so the session time zone never changes a result:
``timestamp_millis`` or ``from_utc_timestamp`` would render in the session zone
and give wrong hours outside a UTC session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_ZONE = "Asia/Shanghai"

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Event times of the years 1 to 9999, a day short at either end so that any zone's date stays within them.
FIRST_MILLIS, LAST_MILLIS = -62_135_510_400_000, 253_402_214_399_999


def datable(millis="time") -> Column:
    """Whether an event time has a calendar date; null times do not."""
    return F.coalesce(_col(millis).between(FIRST_MILLIS, LAST_MILLIS), F.lit(False))


def dated(df, millis: str = "time"):
    """Rows whose event time has a calendar date, as a range that a Parquet scan can use."""
    return df.where(F.col(millis).between(FIRST_MILLIS, LAST_MILLIS))


def utc_wall_time(millis) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ``; null outside the years 1 to 9999."""
    return F.timestamp_add("MILLISECOND", F.when(datable(millis), _col(millis)), F.expr(_EPOCH_NTZ))


def local_time(millis, zone: str = REPORT_ZONE) -> Column:
    """Epoch milliseconds as the wall-clock time of ``zone`` (``TIMESTAMP_NTZ``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_time(millis))


def local_wall_time(utc_ntz, zone: str = REPORT_ZONE) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` shown in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc_ntz))


def local_date(millis, zone: str = REPORT_ZONE) -> Column:
    """Local date as ``yyyy-MM-dd`` text."""
    return date_text(local_time(millis, zone))


def local_hour(millis, zone: str = REPORT_ZONE) -> Column:
    """Local hour 0-23 as an int."""
    return F.hour(local_time(millis, zone))


def date_text(local_ntz: Column) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` as its ``yyyy-MM-dd`` date text."""
    return local_ntz.cast(T.DateType()).cast(T.StringType())


def epoch_millis(utc_ntz) -> Column:
    """Epoch milliseconds of a UTC wall-clock ``TIMESTAMP_NTZ``; sub-millisecond digits truncate.

    Built from zone-free parts (days since the epoch and the time of day):
    ``timestampdiff`` on ``TIMESTAMP_NTZ`` applies the session zone and is an
    hour off for wall times inside that zone's daylight-saving gap.
    """
    c = _col(utc_ntz)
    days = F.unix_date(c.cast(T.DateType())).cast(T.LongType())
    seconds = F.date_part(F.lit("SECOND"), c)  # seconds with microsecond fraction
    millis_of_day = (
        F.hour(c).cast(T.LongType()) * 3_600_000
        + F.minute(c).cast(T.LongType()) * 60_000
        + F.floor(seconds * 1000).cast(T.LongType())
    )
    return days * 86_400_000 + millis_of_day


def instant_to_utc_wall(ts) -> Column:
    """A zoned ``TIMESTAMP`` instant as its UTC wall-clock ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def local_day_bounds(spark, first_date: str | None, last_date: str | None, zone: str = REPORT_ZONE):
    """Epoch-millisecond bounds ``[lo, hi)`` of the local dates ``first_date`` to ``last_date``.

    Local time never runs backwards, so the events whose local date lies in the
    range are exactly those with ``lo <= time < hi``.  The bounds come from the
    same zone rules the reports use (one row computed by Spark); either end may
    be open (None).
    """
    def start_of(day: Column) -> Column:
        midnight = day.cast(T.TimestampNTZType())
        return epoch_millis(F.convert_timezone(F.lit(zone), F.lit("UTC"), midnight))

    cols = []
    if first_date is not None:
        cols.append(start_of(F.lit(first_date).cast(T.DateType())).alias("lo"))
    if last_date is not None:
        cols.append(start_of(F.date_add(F.lit(last_date).cast(T.DateType()), 1)).alias("hi"))
    if not cols:
        return None, None
    row = spark.range(1).select(*cols).first().asDict()
    return row.get("lo"), row.get("hi")


def events_between(df, first_date: str | None, last_date: str | None, zone: str = REPORT_ZONE, millis: str = "time"):
    """Rows whose local date lies in ``[first_date, last_date]``, as a range on the raw event time.

    The range is a plain comparison on the stored column, so Parquet skips row
    groups (and partitions, if the table is laid out by time) that cannot match.
    """
    lo, hi = local_day_bounds(df.sparkSession, first_date, last_date, zone)
    if lo is not None:
        df = df.where(F.col(millis) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(millis) < F.lit(hi))
    return df
