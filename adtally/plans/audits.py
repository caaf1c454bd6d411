"""Data-quality audits of the logs: id narrowing, arrival delays, duplicate deliveries."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.ids import narrow_id
from adtally.functions.time import dated, epoch_millis, local_time
from adtally.operators.reports import dates_as_text, ratio
from adtally.plans.kpis import PERCENTILE_ACCURACY
from adtally.schemas import LogType
from adtally.sources.tables import read_log

# Where each kind of id sits in each log.
ID_FIELDS = {
    "media": {
        LogType.MEDIABID: ["request.mediaid"],
        LogType.DSPBID: ["mediaid"],
        LogType.IMPRESSION: ["mediaid"],
        LogType.CLICK: ["mediaid"],
        LogType.WINNOTICE: ["mediaid"],
    },
    "adspace": {
        LogType.MEDIABID: ["request.adspaceid"],
        LogType.DSPBID: ["adspaceid"],
        LogType.IMPRESSION: ["adspaceid"],
        LogType.CLICK: ["adspaceid"],
        LogType.WINNOTICE: ["adspaceid"],
    },
    "policy": {
        LogType.DSPBID: ["policyid"],
        LogType.IMPRESSION: ["policyid"],
        LogType.CLICK: ["policyid"],
    },
    "dsp": {
        LogType.MEDIABID: ["response.dspid"],
        LogType.DSPBID: ["dspid"],
        LogType.IMPRESSION: ["dspid"],
        LogType.CLICK: ["dspid"],
        LogType.WINNOTICE: ["dspid"],
    },
}

ALL_LOGS = (LogType.MEDIABID, LogType.DSPBID, LogType.IMPRESSION, LogType.CLICK, LogType.WINNOTICE)


def _id_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """(kind, id) of every non-null id in the five logs, one scan per log.

    Each log is read once and its id columns unpivoted with ``stack``; a
    partial ``distinct`` then shrinks each task's output to the id dimension.
    """
    parts = []
    for lt in ALL_LOGS:
        pairs = [(kind, path) for kind, by_log in ID_FIELDS.items() for path in by_log.get(lt, [])]
        stacked = ", ".join(f"'{kind}', CAST(`{path.replace('.', '`.`')}` AS BIGINT)" for kind, path in pairs)
        part = read_log(spark, root, lt).selectExpr(f"stack({len(pairs)}, {stacked}) AS (kind, id)")
        parts.append(part.where(F.col("id").isNotNull()))
    return reduce(DataFrame.unionByName, parts).distinct()


def narrowed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct id of each kind with the 32-bit int it narrows to."""
    return _id_occurrences(spark, root).select("kind", "id", narrow_id("id").alias("narrowed"))


def narrowed_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Groups of distinct ids of one kind that narrow to the same int and so merge in reports.

    The grouping runs over the distinct id dimension, not over events, so a
    group's list holds only the ids that actually collide.
    """
    return (
        narrowed_ids(spark, root)
        .groupBy("kind", "narrowed")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .withColumn("n", F.size("ids").cast(T.IntegerType()))
        .where(F.col("n") >= 2)
        .select("kind", "narrowed", "ids", "n")
    )


def _delays(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for lt in ALL_LOGS:
        df = dated(read_log(spark, root, lt))
        local = local_time("time")
        parts.append(
            df.select(
                F.lit(lt.table).alias("log"),
                local.cast(T.DateType()).alias("date"),
                F.hour(local).alias("hour"),
                (epoch_millis("recv_time") - F.col("time")).alias("delay_ms"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay percentiles per log and local event hour, to size lateness handling."""
    q = F.percentile_approx("delay_ms", [0.5, 0.99], PERCENTILE_ACCURACY)
    return dates_as_text(
        _delays(spark, root)
        .groupBy("log", "date", "hour")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("delay_ms").alias("max_ms"))
        .select(
            "log",
            "date",
            "hour",
            "rows",
            F.col("q")[0].cast(T.LongType()).alias("p50_ms"),
            F.col("q")[1].cast(T.LongType()).alias("p99_ms"),
            F.col("max_ms").cast(T.LongType()).alias("max_ms"),
        )
    )


def late_rows_hourly(spark: SparkSession, root: str, late_ms: int = 600_000) -> DataFrame:
    """Rows arriving more than ``late_ms`` after their event time, per log and local event hour."""
    counted = (
        _delays(spark, root)
        .groupBy("log", "date", "hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("delay_ms") > late_ms, 1).otherwise(0)).cast(T.LongType()).alias("late_rows"),
        )
    )
    return dates_as_text(counted).withColumn("late_share", ratio("late_rows", "rows"))


MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _plain_zeros(column: Column, kind: T.DataType) -> Column:
    """``column`` with each -0.0 in it, also inside structs, written as 0.0."""
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return column + F.lit(0.0).cast(kind)
    if isinstance(kind, T.StructType) and re.search("float|double", kind.simpleString()):
        fields = [_plain_zeros(column[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(column.isNotNull(), F.struct(*fields))
    return column


def row_fingerprint(df: DataFrame) -> Column:
    """A 128-bit digest of a row's entire content, computed in the JVM.

    The row is rendered as JSON first, which names every field and spells out
    nulls, so rows that differ only in where a null sits digest differently.
    Equal rows always give equal digests; two different rows would have to
    collide in md5 to be taken as equal (odds about 2^-128 per pair).
    Timestamps are rendered to the microsecond, and -0.0 equals 0.0.
    """
    exact = {"timestampFormat": MICROS, "timestampNTZFormat": MICROS}
    columns = [_plain_zeros(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    return F.unhex(F.md5(F.to_json(F.struct(*columns), exact)))


def duplicate_delivery_audit(spark: SparkSession, root: str, compare: str = "fingerprint") -> DataFrame:
    """Impids that occur on several rows of one log, with how many of those rows are exact copies.

    Two aggregations and no join.  Rows are first grouped by (impid, content),
    which spreads even a heavily repeated impid over many tasks; the counts are
    then summed per impid.  With ``compare="fingerprint"`` the content is a
    16-byte digest of the row (:func:`row_fingerprint`), so the first shuffle
    moves 16 bytes plus the impid per row instead of whole wide rows;
    ``compare="content"`` groups by every column itself.
    """
    if compare not in ("fingerprint", "content"):
        raise ValueError("compare must be 'fingerprint' or 'content'")
    parts = []
    for lt in ALL_LOGS:
        df = read_log(spark, root, lt)
        impid = F.col("request.impid") if lt is LogType.DSPBID else F.col("impid")
        df = df.where(impid.isNotNull())
        if compare == "fingerprint":
            per_content = df.select(impid.alias("impid"), row_fingerprint(df).alias("fp")).groupBy("impid", "fp")
        else:
            per_content = df.withColumn("__impid", impid).groupBy("__impid", *df.columns)
        counted = per_content.agg(F.count(F.lit(1)).alias("n"))
        if compare == "content":
            counted = counted.select(F.col("__impid").alias("impid"), "n")
        parts.append(
            counted.groupBy("impid")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("copies") > 1)
            .select(
                F.lit(lt.table).alias("log"),
                "impid",
                F.col("copies").cast(T.LongType()).alias("copies"),
                (F.col("copies") - F.col("distinct_rows")).cast(T.LongType()).alias("identical"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
