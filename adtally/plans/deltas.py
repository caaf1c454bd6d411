"""Jobs over the tracker report table as micro-batches appended it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import deltas as D
from adtally.operators.reports import TRACKER_MEASURES, tracker_rows
from adtally.schemas import LogType
from adtally.sources.tables import read_log, read_table
from adtally.workspace import new_work_dir

DELTAS = "tracker_deltas"


def tracker_totals_from_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Totals as a plain reader sums the table, replayed copies included."""
    return D.sum_deltas(read_table(spark, root, DELTAS))


def tracker_totals_replay_safe(spark: SparkSession, root: str) -> DataFrame:
    """Totals after dropping replayed batch writes."""
    return D.replay_safe_totals(read_table(spark, root, DELTAS))


def replayed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Micro-batches written more than once."""
    return D.replayed_batches(read_table(spark, root, DELTAS))


def tracker_hourly_by_stream_kind(spark: SparkSession, root: str) -> DataFrame:
    """Replay-safe totals split by impression and click streams, per local date."""
    return D.totals_by_stream_kind(read_table(spark, root, DELTAS))


def tracker_delta_checks(spark: SparkSession, root: str) -> DataFrame:
    """Delta rows breaking the tracker report's invariants."""
    return D.delta_rule_breaks(read_table(spark, root, DELTAS))


def tracker_totals_upsert(spark: SparkSession, root: str, totals_path: str | None = None) -> DataFrame:
    """Compact the delta table into a totals table keyed by report key, then read it back.

    Only batches not merged before are folded in, and only the dates they
    touched are rewritten.  Without ``totals_path`` the table goes to a fresh
    folder under the session's checkpoint folder.
    """
    path = totals_path or f"{new_work_dir(spark, 'tracker_totals')}/totals"
    D.merge_new_batches(read_table(spark, root, DELTAS), path)
    return D.read_totals(spark, path)


def tracker_report_corrections(spark: SparkSession, root: str, deltas_path: str | None = None) -> DataFrame:
    """Deltas that put the stored tracker report right after lost or doubled writes.

    The archived trackers are reported anew and compared with what a plain
    reader sums from the delta table.  The differences are appended to the
    delta table at ``deltas_path`` as one batch of a stream of their own, and
    returned.  Appended to the compared table itself they leave the next run
    nothing to correct.  Without ``deltas_path`` they go to a fresh folder
    under the session's checkpoint folder.
    """
    path = deltas_path or f"{new_work_dir(spark, 'tracker_corrections')}/deltas"
    stream_id = f"fix-{uuid.uuid4().hex[:12]}"
    archived = tracker_rows(read_log(spark, root, LogType.IMPRESSION), read_log(spark, root, LogType.CLICK))
    found = D.corrections(archived, read_table(spark, root, DELTAS)).select(
        F.lit(stream_id).alias("stream_id"), F.lit(0).cast("long").alias("batch_id"), *D.TRACKER_HOUR_KEYS, *TRACKER_MEASURES
    )
    found.write.mode("append").parquet(path)
    written = spark.read.schema(found.schema).parquet(path)
    return written.where(F.col("stream_id") == stream_id).select(*D.TRACKER_HOUR_KEYS, *TRACKER_MEASURES)
