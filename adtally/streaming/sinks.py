"""Report sinks that take one micro-batch of deltas at a time.

A sink receives the batch's partial sums (one row per report key) and the
batch id.  Structured Streaming delivers at least once: after a failure the
last batch runs again with the same id and the same input.

``ParquetDeltaSink`` is replay-safe by construction: each batch's rows live
in their own ``date/stream_id/batch_id`` partitions and are written with
dynamic partition overwrite, so a replay replaces its earlier write.
``JdbcDeltaSink`` appends to an existing relational table; tagged with
``stream_id`` and ``batch_id`` it lets readers drop replayed rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.operators.deltas import BATCH_TAG


def stream_id_for(spark: SparkSession, checkpoint: str, prefix: str) -> str:
    """The stream id kept inside a checkpoint folder, created on first use.

    Batch ids restart at 0 with every new checkpoint, so the id that tells
    streams apart must live and die with the checkpoint itself.
    """
    from pyspark.errors import AnalysisException

    path = f"{checkpoint.rstrip('/')}/stream_id"
    try:
        rows = spark.read.text(path).collect()
        if rows:
            return rows[0][0]
    except AnalysisException as e:
        # Only a missing file means a new stream; any other failure must not mint a
        # second id for a checkpoint that has one, or a replayed batch would count twice.
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
    sid = f"{prefix}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(sid,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).collect()[0][0]


def _tagged(deltas: DataFrame, stream_id: str, batch_id: int) -> DataFrame:
    return deltas.withColumn("stream_id", F.lit(stream_id)).withColumn(
        "batch_id", F.lit(int(batch_id)).cast(T.LongType())
    )


class ParquetDeltaSink:
    """Deltas in a Parquet table partitioned by ``date``, then stream and batch."""

    def __init__(self, path: str, stream_id: str, quarantine_path: str | None = None):
        self.path = path
        self.stream_id = stream_id
        self.quarantine_path = quarantine_path

    def write(self, deltas: DataFrame, batch_id: int) -> None:
        """Write one batch's deltas, replacing any earlier write of the same batch.

        The rows are dealt by date, so that a small batch gives one file per
        touched date and a large date is split over several tasks.
        """
        (
            _tagged(deltas, self.stream_id, batch_id)
            .hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", *BATCH_TAG)
            .parquet(self.path)
        )

    def write_rejects(self, rejects: DataFrame, batch_id: int) -> None:
        write_batch_rejects(rejects, self.quarantine_path or f"{self.path}_quarantine", self.stream_id, batch_id)


def write_batch_rejects(rejects: DataFrame, path: str, stream_id: str, batch_id: int) -> None:
    """Write one batch's rejects, replacing any earlier write of the same batch."""
    (
        _tagged(rejects, stream_id, batch_id)
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*BATCH_TAG)
        .parquet(path)
    )


def read_delta_table(spark: SparkSession, path: str, report_schema: T.StructType) -> DataFrame:
    """A Parquet delta table with its tags; partition values are read as declared, not inferred."""
    schema = T.StructType(
        [f for f in report_schema.fields if f.name != "date"]
        + [
            T.StructField("date", T.StringType()),
            T.StructField("stream_id", T.StringType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    return spark.read.schema(schema).parquet(path)


class JdbcDeltaSink:
    """Append deltas to an existing relational table in multi-row inserts.

    Credentials are passed in; none are built in.  ``batch_size`` caps the
    rows sent per round trip (the JDBC ``batchsize``); on MySQL add
    ``rewriteBatchedStatements=true`` to the URL so each batch becomes one
    multi-row ``INSERT`` of at most that many rows.  The table must already
    exist with the report's column names (declare ``date`` as ``VARCHAR(10)``);
    with ``tag=True`` it must also have ``stream_id`` and ``batch_id`` columns,
    which lets readers drop replayed batches with ``replay_safe_totals``.
    """

    def __init__(
        self,
        url: str,
        table: str,
        user: str | None = None,
        password: str | None = None,
        stream_id: str | None = None,
        batch_size: int = 16,
        tag: bool = False,
        driver: str | None = None,
        num_partitions: int | None = None,
        quarantine_path: str | None = None,
    ):
        self.url = url
        self.quarantine_path = quarantine_path
        self.table = table
        self.stream_id = stream_id
        self.tag = tag
        self.props = {"batchsize": str(int(batch_size))}
        if user is not None:
            self.props["user"] = user
        if password is not None:
            self.props["password"] = password
        if driver is not None:
            self.props["driver"] = driver
        if num_partitions is not None:
            self.props["numPartitions"] = str(int(num_partitions))

    def write(self, deltas: DataFrame, batch_id: int) -> None:
        out = _tagged(deltas, self.stream_id or "", batch_id) if self.tag else deltas
        out.write.jdbc(self.url, self.table, mode="append", properties=self.props)

    def write_rejects(self, rejects: DataFrame, batch_id: int) -> None:
        if self.quarantine_path is None:
            lost = rejects.count()
            if lost:
                raise ValueError(f"batch {batch_id} has {lost} rejects and the sink no quarantine_path")
            return
        write_batch_rejects(rejects, self.quarantine_path, self.stream_id or "", batch_id)


def read_report_totals(spark: SparkSession, path: str, log_type) -> DataFrame:
    """Totals of a report's delta table: replayed writes dropped, then summed per key and hour."""
    from adtally.operators.deltas import replay_safe_totals
    from adtally.operators.reports import report_schema, spec_for

    spec = spec_for(log_type)
    keys = spec.key_names + ["date", "hour"]
    deltas = read_delta_table(spark, path, report_schema(log_type))
    return replay_safe_totals(deltas, keys, list(spec.measure_names)).select(*keys, *spec.measure_names)


def read_jdbc_totals(
    spark: SparkSession,
    url: str,
    table: str,
    log_type,
    user: str | None = None,
    password: str | None = None,
    tagged: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Totals of a report table that micro-batches appended over JDBC.

    With ``tagged`` rows (``stream_id``, ``batch_id``) a replayed batch counts
    once; an untagged table can only be summed as it stands.
    ``num_partitions`` reads the table in that many slices of ``hour``.
    """
    from adtally.operators.deltas import replay_safe_totals, sum_deltas
    from adtally.operators.reports import spec_for

    spec = spec_for(log_type)
    keys = spec.key_names + ["date", "hour"]
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if num_partitions:
        rows = spark.read.jdbc(
            url, table, column="hour", lowerBound=0, upperBound=24, numPartitions=num_partitions, properties=props
        )
    else:
        rows = spark.read.jdbc(url, table, properties=props)
    total = replay_safe_totals if tagged else sum_deltas
    return total(rows, keys, list(spec.measure_names)).select(*keys, *spec.measure_names)


def quarantine_counts(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected messages per stream and micro-batch, read from a stream's quarantine table.

    Each batch rewrites its own partition, so a replayed batch is counted once.
    """
    q = spark.read.parquet(quarantine_path)
    stream = F.col("stream_id").cast(T.StringType()).alias("stream_id")
    batch = F.col("batch_id").cast(T.LongType()).alias("batch_id")
    return q.groupBy(stream, batch).agg(F.count(F.lit(1)).alias("rejects"))
