"""One report job from its settings: topic, report, sink, checkpoint and pacing.

``ReportJob`` carries the settings a deployment gives a report process (as
function arguments, not a config file); ``start_report_job`` wires the Kafka
source, the report and the sink together and starts the query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.time import REPORT_ZONE
from adtally.operators.reports import spec_for
from adtally.sources.topics import (
    DEFAULT_MAX_OFFSETS_PER_TRIGGER,
    DEFAULT_STARTING_OFFSETS,
    DEFAULT_TRIGGER_MS,
    read_topic,
)
from adtally.streaming.jobs import start_topic_report
from adtally.streaming.sinks import JdbcDeltaSink, ParquetDeltaSink, stream_id_for

_PREFIX = {"MEDIABID": "media", "DSPBID": "dsp", "IMPRESSION": "imp", "CLICK": "clk"}


@dataclass(frozen=True)
class ReportJob:
    """Settings of one streaming report job.

    ``log_type`` picks the report (``MEDIABID``, ``DSPBID``, ``IMPRESSION`` or
    ``CLICK``); ``topic`` defaults to that log's topic.  Deltas go to a Parquet
    table at ``parquet_path`` or, with ``jdbc_url`` and ``jdbc_table``, to an
    existing relational table, with ``jdbc_tag`` also the stream and batch of each row, so that readers can drop
    replayed batches.  Rejects go to ``quarantine_path``, by default beside the table or checkpoint.
    Credentials have no default.
    """

    log_type: str
    checkpoint: str
    bootstrap_servers: str = "localhost:9092"
    topic: str | None = None
    starting_offsets: str = DEFAULT_STARTING_OFFSETS
    max_offsets_per_trigger: int = DEFAULT_MAX_OFFSETS_PER_TRIGGER
    trigger_ms: int = DEFAULT_TRIGGER_MS
    parquet_path: str | None = None
    quarantine_path: str | None = None
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    jdbc_user: str | None = None
    jdbc_password: str | None = None
    jdbc_batch_size: int = 16
    jdbc_tag: bool = False
    min_partitions: int | None = None
    zone: str = REPORT_ZONE

    def sink(self, spark: SparkSession):
        """The job's sink, tagged with the stream id kept beside its checkpoint."""
        spec = spec_for(self.log_type)
        stream_id = stream_id_for(spark, self.checkpoint, _PREFIX[spec.log_type.name])
        if self.parquet_path and not self.jdbc_url:
            return ParquetDeltaSink(self.parquet_path, stream_id, self.quarantine_path)
        if self.jdbc_url and self.jdbc_table and not self.parquet_path:
            return JdbcDeltaSink(
                self.jdbc_url,
                self.jdbc_table,
                user=self.jdbc_user,
                password=self.jdbc_password,
                stream_id=stream_id,
                batch_size=self.jdbc_batch_size,
                tag=self.jdbc_tag,
                quarantine_path=self.quarantine_path or f"{self.checkpoint.rstrip('/')}_quarantine",
            )
        raise ValueError("give either parquet_path or jdbc_url with jdbc_table")


def start_report_job(spark: SparkSession, job: ReportJob, messages: DataFrame | None = None):
    """Start the job's streaming query; ``messages`` replaces the Kafka source when given."""
    spec = spec_for(job.log_type)
    lt = spec.log_type
    if messages is None:
        messages = read_topic(
            spark,
            job.bootstrap_servers,
            job.topic or lt.topic,
            starting_offsets=job.starting_offsets,
            max_offsets_per_trigger=job.max_offsets_per_trigger,
            min_partitions=job.min_partitions,
        )
    return start_topic_report(
        messages,
        lt,
        job.sink(spark),
        job.checkpoint,
        query_name=f"{lt.name.lower()}-report",
        trigger_ms=job.trigger_ms,
        zone=job.zone,
    )
