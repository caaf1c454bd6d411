"""Topic streams in the message-log shape.

Every stream the reports consume has the columns of the archived message log:
``topic, kafka_partition, kafka_offset, kafka_ts, key, value``.  In production
the source is Kafka; a folder of message files with the same columns (an
archive export, or a replay) streams through the file source with the same
downstream code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.time import instant_to_utc_wall
from adtally.schemas import MESSAGE_SCHEMA

# Defaults of the exchange's report jobs.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 10240
DEFAULT_TRIGGER_MS = 30000
DEFAULT_STARTING_OFFSETS = "earliest"
#: Micro-batches that the files of an archived table are read in, at most.
ARCHIVE_TRIGGERS = 16


def kafka_options(
    bootstrap_servers: str,
    topics,
    starting_offsets: str = DEFAULT_STARTING_OFFSETS,
    max_offsets_per_trigger: int = DEFAULT_MAX_OFFSETS_PER_TRIGGER,
    min_partitions: int | None = None,
    extra: dict | None = None,
) -> dict[str, str]:
    """Options of the Kafka source for the report topics.

    A micro-batch is decoded with one task per topic partition;
    ``min_partitions`` lets Spark split partitions further when the topic has
    fewer partitions than the decode needs cores.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(int(max_offsets_per_trigger)),
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, bootstrap_servers: str, topics, **kwargs) -> DataFrame:
    """Subscribe to Kafka topics as a stream in the message-log shape (needs the Kafka connector)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, **kwargs)).load()
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        instant_to_utc_wall("timestamp").alias("kafka_ts"),
        "key",
        "value",
    )


def read_message_files(
    spark: SparkSession, path: str, max_files_per_trigger: int = 1, topics=None
) -> DataFrame:
    """Stream a folder of message files (Parquet, message-log columns), oldest files first."""
    df = (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
        .parquet(path)
    )
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def files_per_trigger(spark: SparkSession, path: str, triggers: int = ARCHIVE_TRIGGERS) -> int:
    """How many files a trigger takes so that the whole folder is read in at most ``triggers`` micro-batches.

    For archives, which are there in full when the stream starts.  Each
    micro-batch has a cost of its own, whatever its size, so a larger archive
    needs larger ones rather than more.
    """
    files = len(spark.read.format("binaryFile").load(path).inputFiles())
    return max(1, -(-files // triggers))


def read_table_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream an archived log table's files, oldest first, with the table's schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
        .parquet(path)
    )
