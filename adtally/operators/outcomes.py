"""Tables whose rows are either accepted or rejected: one write keeps both sides and counts them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class Outcomes(NamedTuple):
    """Both sides of a table as stored, and how many rows each has."""

    accepted: DataFrame
    rejected: DataFrame
    n_accepted: int
    n_rejected: int


def _count(condition: Column, name: str) -> Column:
    return F.count(F.when(condition, 1)).alias(name)


def write_outcomes(table: DataFrame, accepted: Column, path: str) -> Outcomes:
    """Write ``table`` once to the new folder ``path``, with accepted and rejected rows in folders of their own.

    The rows are made and counted in that one pass and not kept in memory, so a
    lost executor costs only the tasks it was running.
    """
    counts = Observation()
    accepted = F.coalesce(accepted, F.lit(False))
    (
        table.withColumn("outcome", F.when(accepted, "accepted").otherwise("rejected"))
        .observe(counts, _count(F.col("outcome") == "accepted", "accepted"), _count(F.col("outcome") == "rejected", "rejected"))
        .write.partitionBy("outcome").parquet(path)
    )
    spark, found = table.sparkSession, []
    for side in ("accepted", "rejected"):
        read = spark.read.schema(table.schema).parquet
        found.append(read(f"{path}/outcome={side}") if counts.get[side] else spark.createDataFrame([], table.schema))
    return Outcomes(*found, counts.get["accepted"], counts.get["rejected"])
