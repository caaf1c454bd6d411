"""Rates, latencies, funnels and reconciliations built on the report rows.

Most are projections of the per-row report forms followed by one
aggregation; the top ad spaces add a window over the daily totals, and the
exact distinct count aggregates twice.  Where two logs meet (funnel,
reconciliation, margins) the rows are unioned into one schema with zeros for
the other side and summed once: no join, one shuffle of pre-aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.ids import narrow_id
from adtally.functions.measures import dsp_outcome, tracker_outcome
from adtally.functions.time import dated, local_time
from adtally.operators.reports import (
    dates_as_text,
    ratio,
    report_rows,
    sum_measures,
    tracker_rows,
)
from adtally.schemas import LogType
from adtally.sources.tables import read_log

# Relative accuracy knob of percentile_approx: rank error is about 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10000


# Report rows keep the date as a DATE value until their sum renders it as text.


def _media_rows(spark, root, hour=True):
    return report_rows(read_log(spark, root, LogType.MEDIABID), LogType.MEDIABID, hour=hour, text_date=False)


def _dsp_rows(spark, root, hour=True):
    return report_rows(read_log(spark, root, LogType.DSPBID), LogType.DSPBID, hour=hour, text_date=False)


def _tracker_rows(spark, root, hour=True):
    return tracker_rows(
        read_log(spark, root, LogType.IMPRESSION), read_log(spark, root, LogType.CLICK), hour=hour, text_date=False
    )


def media_fill_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests that got a bid, per media, ad space and local day."""
    out = sum_measures(_media_rows(spark, root, hour=False), ["media_id", "adspace_id", "date"], ["reqs", "bids"])
    return out.withColumn("fill_rate", ratio("bids", "reqs"))


def dsp_win_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Wins per bid, per buying platform and local hour."""
    out = sum_measures(_dsp_rows(spark, root), ["dsp_id", "date", "hour"], ["reqs", "bids", "wins"])
    return out.withColumn("win_rate", ratio("wins", "bids"))


def dsp_timeout_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Timeout and error shares of calls, per buying platform and local day."""
    out = sum_measures(_dsp_rows(spark, root, hour=False), ["dsp_id", "date"], ["reqs", "timeouts", "errs"])
    return out.withColumn("timeout_rate", ratio("timeouts", "reqs")).withColumn("error_rate", ratio("errs", "reqs"))


def _latency_input(spark, root, hour=True):
    df = dated(read_log(spark, root, LogType.DSPBID)).where(
        F.col("dspid").isNotNull() & F.col("executetime").isNotNull()
    )
    lt = local_time("time")
    cols = [narrow_id("dspid").alias("dsp_id"), lt.cast(T.DateType()).alias("date")]
    if hour:
        cols.append(F.hour(lt).alias("hour"))
    return df.select(*cols, F.col("executetime").alias("ms"), F.col("status"))


def dsp_latency_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Calls, mean and maximum execute time and timeouts per buying platform and local hour."""
    return dates_as_text(
        _latency_input(spark, root)
        .groupBy("dsp_id", "date", "hour")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.avg(F.col("ms").cast(T.DoubleType())).alias("avg_ms"),
            F.max("ms").cast(T.IntegerType()).alias("max_ms"),
            F.sum(F.when(F.col("status") == 408, 1).otherwise(0)).cast(T.LongType()).alias("timeouts"),
        )
    )


def dsp_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of execute time per platform and local day.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    task, so a platform carrying a large share of calls is summarised where it
    is read, never gathered into one task.
    """
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return dates_as_text(
        _latency_input(spark, root, hour=False)
        .groupBy("dsp_id", "date")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
        .select(
            "dsp_id",
            "date",
            "calls",
            F.col("q")[0].cast(T.IntegerType()).alias("p50"),
            F.col("q")[1].cast(T.IntegerType()).alias("p95"),
            F.col("q")[2].cast(T.IntegerType()).alias("p99"),
        )
    )


def tracker_ctr_daily(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks per valid impression, per ad space and local day."""
    out = sum_measures(_tracker_rows(spark, root, hour=False), ["adspace_id", "date"], ["vimps", "vclks"])
    return out.withColumn("ctr", ratio("vclks", "vimps"))


def media_margin_daily(spark: SparkSession, root: str) -> DataFrame:
    """Income, cost and margin per media and local day, from both trackers."""
    out = sum_measures(_tracker_rows(spark, root, hour=False), ["media_id", "date"], ["income", "cost"])
    return out.withColumn("margin", F.col("income") - F.col("cost"))


def top_adspaces_by_income(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` ad spaces by valid income on each local day; ties go to the smaller id.

    The window runs over the daily totals, one row per (ad space, day), so each
    day's partition holds at most the number of ad spaces, not raw events.
    """
    daily = sum_measures(_tracker_rows(spark, root, hour=False), ["adspace_id", "date"], ["income"])
    w = Window.partitionBy("date").orderBy(F.col("income").desc(), F.col("adspace_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
        .where(F.col("rank") <= top)
        .select("date", "rank", "adspace_id", "income")
    )


def invalid_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of counted impressions flagged invalid, per ad space and local day."""
    df = dated(read_log(spark, root, LogType.IMPRESSION)).where(
        F.col("adspaceid").isNotNull() & F.col("invalid").isNotNull()
    )
    out = (
        df.select(
            narrow_id("adspaceid").alias("adspace_id"),
            local_time("time").cast(T.DateType()).alias("date"),
            F.when(F.col("invalid") >= 0, 1).otherwise(0).alias("imp"),
            F.when(F.col("invalid") > 0, 1).otherwise(0).alias("bad"),
        )
        .groupBy("adspace_id", "date")
        .agg(F.sum("imp").cast(T.LongType()).alias("imps"), F.sum("bad").cast(T.LongType()).alias("invalid_imps"))
    )
    return dates_as_text(out).withColumn("share", ratio("invalid_imps", "imps"))


def _zeros(*names):
    return [F.lit(0).cast(T.LongType()).alias(n) for n in names]


def policy_daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Calls, bids, wins, valid impressions, valid clicks and income per policy, platform and day."""
    keys = ["policy_id", "dsp_id", "date"]
    calls = _dsp_rows(spark, root, hour=False).select(
        *keys, "reqs", "bids", "wins", *_zeros("vimps", "vclks", "income")
    )
    tracked = _tracker_rows(spark, root, hour=False).select(
        *keys, *_zeros("reqs", "bids", "wins"), "vimps", "vclks", "income"
    )
    return sum_measures(calls.unionByName(tracked), keys, ["reqs", "bids", "wins", "vimps", "vclks", "income"])


def win_notice_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Wins counted from calls against win notices received, per platform and local hour."""
    keys = ["dsp_id", "date", "hour"]
    wins = _dsp_rows(spark, root).select(*keys, "wins", *_zeros("notices"))
    wn = dated(read_log(spark, root, LogType.WINNOTICE)).where(F.col("dspid").isNotNull())
    lt = local_time("time")
    notices = wn.select(
        narrow_id("dspid").alias("dsp_id"),
        lt.cast(T.DateType()).alias("date"),
        F.hour(lt).alias("hour"),
        *_zeros("wins"),
        F.lit(1).cast(T.LongType()).alias("notices"),
    )
    out = sum_measures(wins.unionByName(notices), keys, ["wins", "notices"])
    return out.withColumn("diff", F.col("notices") - F.col("wins"))


def auction_journeys(spark: SparkSession, root: str) -> DataFrame:
    """What each auction left in the five logs: requests, calls, wins, notices, valid events and their money.

    Wins never shown and money without a win stand out.  Rows without an
    ``impid`` and trackers without a validity code or money are left out.  The
    logs are unioned and summed once, so that rows of one never multiply those
    of another.
    """
    one = F.lit(1).cast(T.LongType())
    usable = F.col("invalid").isNotNull() & F.col("income").isNotNull() & F.col("cost").isNotNull()
    impression, click = tracker_outcome(), tracker_outcome(click=True)
    money = ("income", "cost")
    found = {
        LogType.MEDIABID: {"requests": one},
        LogType.DSPBID: {"calls": one, "wins": dsp_outcome()["wins"]},
        LogType.WINNOTICE: {"notices": one},
        LogType.IMPRESSION: {m: impression[m] for m in ("vimps", *money)},
        LogType.CLICK: {m: click[m] for m in ("vclks", *money)},
    }
    measures = ["requests", "calls", "wins", "notices", "vimps", "vclks", *money]
    zero = F.lit(0).cast(T.LongType())
    parts = []
    for lt, counts in found.items():
        log = read_log(spark, root, lt)
        if lt in (LogType.IMPRESSION, LogType.CLICK):
            log = log.where(usable)
        impid = F.col("request.impid" if lt is LogType.DSPBID else "impid")
        parts.append(log.where(impid.isNotNull()).select(impid.alias("impid"), *[counts.get(m, zero).alias(m) for m in measures]))
    return sum_measures(reduce(DataFrame.unionByName, parts), ["impid"], measures)


def dsp_revenue_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Tracker measures per buying platform and local hour."""
    return sum_measures(
        _tracker_rows(spark, root),
        ["dsp_id", "date", "hour"],
        ["imps", "clks", "vimps", "vclks", "income", "cost"],
    )


def zero_measure_keys(spark: SparkSession, root: str) -> DataFrame:
    """Tracker keys whose hourly totals are all zero, with the number of events behind each."""
    keys = ["media_id", "adspace_id", "policy_id", "dsp_id", "date", "hour"]
    measures = ["imps", "clks", "vimps", "vclks", "income", "cost"]
    out = _tracker_rows(spark, root).groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias("events")
    )
    all_zero = reduce(lambda a, b: a & b, [F.col(m) == 0 for m in measures])
    return dates_as_text(out.where(all_zero).select(*keys, "events"))


def adspace_unique_requests_hourly(spark: SparkSession, root: str, rsd: float | None = None) -> DataFrame:
    """Rows and distinct request ids per ad space and local hour.

    By default the distinct count is exact: Spark plans it as an aggregate on
    (key, impid) followed by a count per key, two partial-aggregating
    shuffles that spread a hot ad space over its many impids.  With ``rsd``
    (relative standard deviation, e.g. 0.005) it is a HyperLogLog++ estimate:
    each task then ships one small sketch per key instead of every
    (key, impid) pair.
    """
    df = dated(read_log(spark, root, LogType.MEDIABID)).where(
        F.col("request.adspaceid").isNotNull()
    )
    lt = local_time("time")
    return dates_as_text(
        df.select(
            narrow_id("request.adspaceid").alias("adspace_id"),
            lt.cast(T.DateType()).alias("date"),
            F.hour(lt).alias("hour"),
            "impid",
        )
        .groupBy("adspace_id", "date", "hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (
                F.countDistinct("impid") if rsd is None else F.approx_count_distinct("impid", rsd)
            ).alias("unique_impids"),
        )
    )
