"""Places of rows in the order of a whole table, without one task that sees all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.workspace import new_work_dir


def sums_before(parts: DataFrame, order: str, size: str) -> DataFrame:
    """``order, before``: what all earlier parts of a table hold together.

    ``parts`` has one row for each part that a task wrote, so the one task that
    adds them up reads a few rows however large the table is.
    """
    earlier = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.groupBy(order).agg(F.sum(size).alias(size)).select(
        order, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("before")
    )


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, each row's number from 0 in ascending ``order``, nulls first.

    Spark deals the rows out by ranges of ``order`` and sorts each range; a
    row's place is its place in its range after those of earlier ranges.  The
    ranges are stored in the checkpoint folder, so places never change.  Equal
    rows get places next to each other.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "ordered")
    # Stored first: dealing out by ranges reads its input twice.
    rows.write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    ranges = stored.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ranges")
    placed = spark.read.parquet(f"{folder}/ranges").withColumn("range", F.shiftright("place", 33))
    before = sums_before(placed.groupBy("range").agg(F.count("*").alias("size")), "range", "size")
    in_range = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(before, "range").withColumn("place", in_range + F.col("before")).drop("range", "before")
