"""Selling ad space: where clicks came from, platforms that were down, floor prices and coming traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.plans.hourly import media_hourly
from adtally.schemas import LogType
from adtally.sources.tables import read_log

_SO_FAR = (Window.unboundedPreceding, 0)


def click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every click with the impression it came from: the last one before it, else the first after it.

    ``outcome`` is ``matched``, ``early`` (the ad was shown only later) or
    ``no_impression``.  Clicks and impressions of an ``impid`` are put in one
    order, so nothing is joined and a click stays one row however often its ad
    was delivered; the windows only carry the last time seen.
    """
    shown = read_log(spark, root, LogType.IMPRESSION).where("time is not null").select("impid", "time").distinct()
    shown = shown.select("impid", "time", F.lit(None).cast("long").alias("adspace_id"), F.lit(0).alias("click"))
    clicks = read_log(spark, root, LogType.CLICK).where("time is not null")
    clicks = clicks.select("impid", "time", F.col("adspaceid").alias("adspace_id"), F.lit(1).alias("click"))
    imp_time, by_impid = F.when(F.col("click") == 0, F.col("time")), Window.partitionBy("impid")
    before = F.max(imp_time).over(by_impid.orderBy("time", "click").rowsBetween(*_SO_FAR))
    after = F.min(imp_time).over(by_impid.orderBy(F.desc("time"), F.desc("click")).rowsBetween(*_SO_FAR))
    outcome = F.when(F.col("imp_time") <= F.col("time"), "matched").when(F.col("imp_time") > F.col("time"), "early").otherwise("no_impression")
    return (
        shown.unionByName(clicks).withColumn("imp_time", F.coalesce(before, after)).where("click = 1")
        .select("impid", "adspace_id", "time", "imp_time", outcome.alias("outcome"))
    )


def dsp_outages(spark: SparkSession, root: str, min_calls: int = 3, bucket_ms: int = 3_600_000) -> DataFrame:
    """Stretches in which every call to a buying platform timed out or failed, of at least ``min_calls`` calls.

    Calls of one millisecond are one moment, good if any of them went well.  A run
    is a good moment with the failed ones after it.  Runs are found within each
    hour; only an hour's first and last may go on in another, and just these are
    put in one order per platform.
    """
    calls = read_log(spark, root, LogType.DSPBID).where(F.col("time").isNotNull())
    moments = calls.groupBy(F.col("dspid").alias("dsp_id"), "time").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == 408).alias("timeouts"),
        F.count_if(F.col("status").isin(400, 500)).alias("errs"),
    )
    failed, hour = F.col("calls") == F.col("timeouts") + F.col("errs"), Window.partitionBy("dsp_id", "bucket")
    good_time = F.when(~failed, F.col("time"))
    totals = [F.sum(F.when(failed, F.col(c))).alias(c) for c in ("calls", "timeouts", "errs")]
    runs = (
        moments.withColumn("bucket", F.floor(F.col("time") / bucket_ms))
        .withColumn("run", F.count(good_time).over(hour.orderBy("time").rowsBetween(*_SO_FAR)))
        .groupBy("dsp_id", "bucket", "run").agg(
            F.min(F.when(failed, F.col("time"))).alias("from_time"), F.max(F.when(failed, F.col("time"))).alias("until_time"),
            *totals, F.min(good_time).alias("opened"),
        )
        .withColumn("resumed_at", F.lead("opened").over(hour.orderBy("run")))
        .withColumn("first_good", F.min("opened").over(hour))
    )
    ends = (F.col("run") == 0) | F.col("resumed_at").isNull()
    platform = Window.partitionBy("dsp_id")
    joined = (
        runs.where(ends).withColumn("run", F.count("opened").over(platform.orderBy("bucket", "run").rowsBetween(*_SO_FAR)))
        .groupBy("dsp_id", "run").agg(
            F.min("from_time").alias("from_time"), F.max("until_time").alias("until_time"),
            *(F.sum(c).alias(c) for c in ("calls", "timeouts", "errs")), F.max("resumed_at").alias("resumed_at"), F.min("first_good").alias("first_good"),
        )
        .withColumn("resumed_at", F.coalesce("resumed_at", F.lead("first_good").over(platform.orderBy("run"))))
    )
    columns = ["dsp_id", "from_time", "until_time", "resumed_at", "calls", "timeouts", "errs"]
    return runs.where(~ends).select(*columns).unionByName(joined.select(*columns)).where(F.col("calls") >= min_calls)


def adspace_floor_prices(spark: SparkSession, root: str) -> DataFrame:
    """The floor price per ad space and way of bidding that would have earned most from the bids received.

    An auction is worth its highest bid and sells at any floor up to that, for
    the floor.  Auctions are counted per worth, so a hot ad space has as many rows
    as prices.  Of equally good floors the lowest is chosen.
    """
    bids = read_log(spark, root, LogType.DSPBID).where(
        (F.col("status") == 200) & (F.col("response.price") > 0) & F.col("request.impid").isNotNull() & F.col("request.bidtype").isNotNull()
    )
    place = ["adspace_id", "bidtype"]
    worth = bids.groupBy(
        F.col("adspaceid").alias("adspace_id"), F.col("request.bidtype").alias("bidtype"), F.col("request.impid").alias("impid")
    ).agg(F.max("response.price").alias("floor_price"))
    dearest_first = Window.partitionBy(*place).orderBy(F.desc("floor_price")).rowsBetween(*_SO_FAR)
    floors = worth.groupBy(*place, "floor_price").agg(F.count(F.lit(1)).alias("auctions")).withColumn("sold", F.sum("auctions").over(dearest_first))
    revenue = F.col("floor_price").cast(T.LongType()) * F.col("sold")
    best = F.max_by(F.struct("floor_price", "sold", revenue.alias("revenue")), F.struct(revenue, -F.col("floor_price")))
    return floors.groupBy(*place).agg(F.sum("auctions").alias("auctions"), best.alias("best")).select(
        *place, "best.floor_price", "auctions", "best.sold", "best.revenue"
    )


def adspace_traffic_forecast(spark: SparkSession, root: str, forecast_date: str = "2026-03-08", days: int = 6) -> DataFrame:
    """Requests to expect per ad space and hour of a local day, from the ``days`` before it.

    An hour's own mean varies much for a small ad space, so it is averaged with
    what the ad space's daily mean gives under the daily cycle of all traffic,
    each weighing half.  The forecasts of a day add up to the mean day.
    """
    hourly = media_hourly(spark, root).where(F.col("date") < forecast_date)
    recent = F.when(F.col("date") >= F.date_sub(F.lit(forecast_date).cast("date"), days).cast("string"), F.col("reqs")).otherwise(0)
    by_hour = hourly.groupBy("adspace_id", "hour").agg(F.sum(recent).alias("reqs"))
    cycle = by_hour.groupBy("hour").agg(F.sum("reqs").alias("hour_reqs"))
    cycle = cycle.select("hour", (F.col("hour_reqs") / F.greatest(F.sum("hour_reqs").over(Window.partitionBy()), F.lit(1))).alias("share"))
    spaces = by_hour.groupBy("adspace_id").agg(F.sum("reqs").alias("total"))
    grid = spaces.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    filled = grid.join(by_hour, ["adspace_id", "hour"], "left").join(cycle, "hour", "left")
    forecast = (F.coalesce("reqs", F.lit(0)) + F.col("total") * F.coalesce("share", F.lit(0.0))) / (2.0 * days)
    return filled.select("adspace_id", F.lit(forecast_date).alias("date"), "hour", forecast.alias("forecast"))
