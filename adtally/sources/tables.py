"""Archived log tables.

Each decoded log is a Parquet table named after its log type under a common
folder.  Reading through ``spark.read.parquet`` lets Catalyst prune the scan to
the (nested) fields a report uses and push its null filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adtally.schemas import LogType


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_log(spark: SparkSession, root: str, log_type: LogType | str) -> DataFrame:
    """The archived, decoded table of one log type."""
    lt = LogType.parse(log_type) if isinstance(log_type, str) else log_type
    return read_table(spark, root, lt.table)


def read_messages(spark: SparkSession, root: str, topics=None) -> DataFrame:
    """The archived topic messages, optionally restricted to some topics (pushed into the scan)."""
    df = read_table(spark, root, "log_messages")
    if topics:
        df = df.where(df.topic.isin(list(topics)))
    return df
