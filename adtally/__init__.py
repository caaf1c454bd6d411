"""Hourly reporting over advertising-exchange logs, on Spark.

Publisher requests, buying-platform calls, impressions, clicks and win notices
are decoded from their topics or read from archived tables, classified by the
exchange's counting rules and summed per report key and local hour.  The same
DataFrame transformations serve batch backfills and Structured Streaming.

The most used entry points are importable from here; the named jobs over a
folder of tables live in :mod:`adtally.plans`.
"""

from adtally.operators.deltas import merge_deltas, replay_safe_totals
from adtally.operators.reports import hourly_report, report_rejects, report_rows, tracker_report
from adtally.schemas import LogType
from adtally.sources.decode import decode_log, encode_log
from adtally.streaming.app import ReportJob, start_report_job
from adtally.streaming.jobs import start_topic_report, start_tracker_report

__all__ = [
    "LogType",
    "ReportJob",
    "decode_log",
    "encode_log",
    "hourly_report",
    "merge_deltas",
    "replay_safe_totals",
    "report_rejects",
    "report_rows",
    "start_report_job",
    "start_topic_report",
    "start_tracker_report",
    "tracker_report",
]
