"""Reading and compacting report tables written as micro-batch deltas.

A streaming report appends, per micro-batch, one partial sum per report key,
tagged with ``stream_id`` and ``batch_id``.  A replayed batch (after a failure
and restart) writes the same rows again, so rows equal in (stream_id,
batch_id, key) are one write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.operators.reports import TRACKER_KEYS, TRACKER_MEASURES
from adtally.workspace import read_if_written

TRACKER_HOUR_KEYS = TRACKER_KEYS + ["date", "hour"]
BATCH_TAG = ["stream_id", "batch_id"]


def sum_deltas(deltas: DataFrame, keys=TRACKER_HOUR_KEYS, measures=TRACKER_MEASURES) -> DataFrame:
    """Totals as a plain reader sums the table: every stored row counts."""
    return deltas.groupBy(*keys).agg(*[F.sum(m).cast(T.LongType()).alias(m) for m in measures])


def drop_replays(deltas: DataFrame, keys=TRACKER_HOUR_KEYS, measures=TRACKER_MEASURES) -> DataFrame:
    """Keep one row per (stream_id, batch_id, key): a replayed write counts once."""
    return deltas.groupBy(*BATCH_TAG, *keys).agg(*[F.max(m).alias(m) for m in measures])


def replay_safe_totals(deltas: DataFrame, keys=TRACKER_HOUR_KEYS, measures=TRACKER_MEASURES) -> DataFrame:
    """Totals per key after dropping replayed writes.

    Two partial-aggregating steps: copies collapse per (stream_id, batch_id,
    key), which spreads even a very busy key over its batches, and the second
    shuffle then carries at most one pre-summed row per key and task.
    """
    return sum_deltas(drop_replays(deltas, keys, measures), keys, measures)


def corrections(rows: DataFrame, deltas: DataFrame, keys=TRACKER_HOUR_KEYS, measures=TRACKER_MEASURES) -> DataFrame:
    """What must be added to ``deltas`` for its plain sums to equal those of the report ``rows``.

    Stored rows are taken negative and summed with the report's, so both sides
    meet in one aggregation; keys without a difference give no row.
    """
    stored = deltas.select(*keys, *[(-F.col(m)).alias(m) for m in measures])
    both = rows.select(*keys, *measures).unionByName(stored)
    off = both.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(T.LongType()).alias(m) for m in measures])
    return off.where(reduce(lambda a, b: a | b, [F.col(m) != 0 for m in measures]))


def replayed_batches(deltas: DataFrame, keys=TRACKER_HOUR_KEYS) -> DataFrame:
    """Micro-batches in which some report key was written more than once."""
    per_key = deltas.groupBy(*BATCH_TAG, *keys).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy(*BATCH_TAG)
        .agg(
            F.sum("n").cast(T.LongType()).alias("rows"),
            F.count(F.lit(1)).cast(T.LongType()).alias("keys"),
            F.max("n").alias("most"),
        )
        .where(F.col("most") > 1)
        .select(*BATCH_TAG, "rows", "keys")
    )


def stream_kind(stream_id: Column) -> Column:
    """The part of a stream id before its first ``-``: ``imp`` or ``clk`` for the trackers."""
    return F.substring_index(stream_id, "-", 1)


def totals_by_stream_kind(deltas: DataFrame) -> DataFrame:
    """Replay-safe totals per stream kind and local date."""
    once = drop_replays(deltas)
    return sum_deltas(once.withColumn("kind", stream_kind(F.col("stream_id"))), ["kind", "date"])


_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def delta_rule_breaks(deltas: DataFrame) -> DataFrame:
    """Delta rows breaking a tracker report invariant, with the first rule broken."""
    c = F.col
    valid_date = c("date").rlike(_DATE_RE) & F.try_to_date(c("date"), "yyyy-MM-dd").isNotNull()
    rule = (
        F.when((c("imps") < 0) | (c("clks") < 0) | (c("vimps") < 0) | (c("vclks") < 0), "negative_count")
        .when(c("vimps") > c("imps"), "vimps_gt_imps")
        .when(c("vclks") > c("clks"), "vclks_gt_clks")
        .when((c("hour") < 0) | (c("hour") > 23), "hour_range")
        .when(~F.coalesce(valid_date, F.lit(False)), "bad_date")
    )
    return (
        deltas.select(*BATCH_TAG, *TRACKER_HOUR_KEYS, rule.alias("rule"))
        .where(c("rule").isNotNull())
    )


def upsert_totals(deltas: DataFrame, totals_path: str, dates=None) -> None:
    """Merge replay-safe totals into a Parquet totals table partitioned by ``date``.

    Each affected date partition is recomputed from the deltas and replaced in
    place (dynamic partition overwrite): existing keys are updated, new keys
    inserted, untouched dates left alone, and no key can appear twice.  A
    rerun writes the same partitions with the same rows.  ``dates`` limits the
    merge to the dates new batches touched; with a date-partitioned delta
    table the filter prunes the scan to those partitions.
    """
    src = deltas if dates is None else deltas.where(F.col("date").isin(list(dates)))
    totals = replay_safe_totals(src)
    (
        totals.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(totals_path)
    )


TOTALS_SCHEMA = T.StructType(
    [T.StructField(k, T.IntegerType()) for k in TRACKER_KEYS]
    + [T.StructField("hour", T.IntegerType())]
    + [T.StructField(m, T.LongType()) for m in TRACKER_MEASURES]
    + [T.StructField("date", T.StringType())]
)


def read_totals(spark, totals_path: str) -> DataFrame:
    """The totals table in report column order (``date`` is read as text, not inferred)."""
    df = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
    return df.select(*TRACKER_HOUR_KEYS, *TRACKER_MEASURES)


def merge_deltas(*frames: DataFrame, keys=TRACKER_HOUR_KEYS, measures=TRACKER_MEASURES) -> DataFrame:
    """Totals over several tagged delta frames (for example an impression and a click table).

    Impression and click deltas share one schema, so a union and one
    replay-safe sum merge them; no join is needed.
    """
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return replay_safe_totals(union, keys, measures)


_MERGED_SCHEMA = T.StructType(
    [T.StructField("stream_id", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("rows", T.LongType())]
)


def merge_new_batches(deltas: DataFrame, totals_path: str) -> list[str]:
    """Fold batches that are new or have grown into the totals table; return the dates it rewrote.

    How many rows each merged (stream_id, batch_id) had is kept in
    ``<totals_path>_batches``.  A batch whose row count differs from its last
    one, for example because a crash had left it half written, is merged again.
    Only the dates of such batches are recomputed (:func:`upsert_totals`).  A
    rerun without changes rewrites nothing; a crash between the two writes just
    recomputes the same dates again on the next run.
    """
    merged_path = f"{totals_path}_batches"
    merged = read_if_written(deltas.sparkSession, merged_path, _MERGED_SCHEMA)
    last = merged.groupBy(*BATCH_TAG).agg(F.max("rows").alias("merged_rows"))
    batches = deltas.groupBy(*BATCH_TAG).agg(F.count(F.lit(1)).alias("rows"))
    new = (
        batches.join(last, BATCH_TAG, "left").where(~F.col("rows").eqNullSafe(F.col("merged_rows")))
        .select(*BATCH_TAG, "rows").cache()
    )
    try:
        # One row per touched date: bounded by the calendar, not by the data.
        dates = [
            r["date"]
            for r in deltas.join(new, BATCH_TAG, "left_semi").select("date").distinct().collect()
        ]
        if dates:
            upsert_totals(deltas, totals_path, dates)
            new.write.mode("append").parquet(merged_path)
    finally:
        new.unpersist()
    return sorted(dates)
