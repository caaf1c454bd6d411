"""Who is behind the requests: devices joined from their identifiers, campaign reach, shared audiences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.time import dated, local_time
from adtally.operators.components import connected_components
from adtally.operators.reports import dates_as_text
from adtally.schemas import LogType
from adtally.sources.tables import read_log
from adtally.workspace import new_work_dir

#: Fields of a request that identify its device, as sent or as a digest.
IDENTIFIERS = ("did", "didmd5", "dpid", "dpidmd5", "mac", "macmd5", "ifa")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def request_identifiers() -> Column:
    """A request's identifiers as ``kind:value`` texts; blanks and all-zero placeholders are none."""
    found = []
    for kind in IDENTIFIERS:
        value = F.translate(F.trim(F.col(f"request.{kind}")), _UPPER, _UPPER.lower())
        found.append(F.when(~value.rlike("^[0:-]*$"), F.concat(F.lit(f"{kind}:"), value)))
    return F.array_compact(F.array(*found))


def devices(requests: DataFrame) -> DataFrame:
    """``identifier, device`` of every identifier in ``requests``.

    Identifiers belong to one device if a request shows them together, or a
    chain of requests links them; its name is the smallest of them.  Every
    combination seen counts once, and its first identifier is linked to each of
    the others, so a request adds at most six links.  Identifiers that requests
    show alone are their own device unless others link them.
    """
    seen = requests.select(request_identifiers().alias("ids")).where(F.size("ids") > 0).distinct()
    folder = new_work_dir(requests.sparkSession, "device_identities")
    seen.write.parquet(folder)
    seen = requests.sparkSession.read.parquet(folder)
    links = seen.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b"))
    found = connected_components(links)
    alone = seen.where(F.size("ids") == 1).select(F.col("ids")[0].alias("identifier"), F.col("ids")[0].alias("device"))
    return found.toDF("identifier", "device").union(alone).groupBy("identifier").agg(F.min("device").alias("device"))


def device_identities(spark: SparkSession, root: str) -> DataFrame:
    """Every device identifier in the publisher requests with the device it belongs to."""
    split = F.split("identifier", ":", 2)
    return devices(read_log(spark, root, LogType.MEDIABID)).select(split[0].alias("kind"), split[1].alias("value"), "device")


def first_identifier() -> Column:
    """The identifier that a request's device is looked up by: all of them belong to one device, so the first decides."""
    return F.get(request_identifiers(), F.lit(0)).alias("identifier")


def with_devices(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with ``device`` in place of ``identifier``, null where they have no identifier."""
    return rows.join(known, "identifier", "left").drop("identifier")


def campaign_reach_daily(spark: SparkSession, root: str) -> DataFrame:
    """Devices that each campaign's ads reached per local day, those new to it, and all reached so far.

    Ads are summed per campaign, day and identifier before devices are looked up,
    so that the many ads without an identifier don't meet in one task, and per
    device after it, so the windows see one row however many ads it was served.
    """
    log = read_log(spark, root, LogType.MEDIABID)
    ads = dated(log).where((F.col("status") == 200) & (F.col("response.cid") != ""))
    day = local_time("time").cast(T.DateType()).alias("date")
    served = ads.select(F.col("response.cid").alias("cid"), day, first_identifier())
    served = served.groupBy("cid", "date", "identifier").agg(F.count(F.lit(1)).alias("ads"))
    daily = with_devices(served, devices(log)).groupBy("cid", "date", "device").agg(F.sum("ads").alias("ads"))
    first_day = F.min("date").over(Window.partitionBy("cid", "device"))
    is_new = F.col("device").isNotNull() & (F.col("date") == F.col("first_day"))
    per_day = daily.withColumn("first_day", first_day).groupBy("cid", "date").agg(
        F.sum("ads").alias("ads"), F.count("device").alias("devices"), F.count_if(is_new).alias("new_devices")
    )
    so_far = Window.partitionBy("cid").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return dates_as_text(per_day.withColumn("reach", F.sum("new_devices").over(so_far)))


def media_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Devices that each pair of media shares, with both audiences and their overlap.

    Devices seen by the same set of media are counted together, and a set gives
    its pairs once; lists are as long as the number of media at most.
    """
    log = read_log(spark, root, LogType.MEDIABID)
    requests = log.where(F.col("request.mediaid").isNotNull())
    visits = requests.select(F.col("request.mediaid").alias("media"), first_identifier())
    seen = with_devices(visits, devices(log)).where("device is not null").distinct()
    sets = seen.groupBy("device").agg(F.sort_array(F.collect_set("media")).alias("media"))
    folder = new_work_dir(spark, "audiences")
    sets.groupBy("media").agg(F.count(F.lit(1)).alias("devices")).write.parquet(folder)
    sets = spark.read.parquet(folder)
    size = sets.select(F.explode("media").alias("id"), "devices").groupBy("id").agg(F.sum("devices").alias("size"))
    later = F.explode(F.slice("media", F.col("place") + 2, F.size("media")))
    pairs = (
        sets.select("media", "devices", F.posexplode("media").alias("place", "media_a")).select("media_a", later.alias("media_b"), "devices")
        .groupBy("media_a", "media_b").agg(F.sum("devices").alias("shared"))
    )
    both = pairs.join(size.select(F.col("id").alias("media_a"), F.col("size").alias("devices_a")), "media_a").join(
        size.select(F.col("id").alias("media_b"), F.col("size").alias("devices_b")), "media_b"
    )
    overlap = F.col("shared") / (F.col("devices_a") + F.col("devices_b") - F.col("shared"))
    return both.select("media_a", "media_b", "devices_a", "devices_b", "shared", overlap.alias("overlap"))
