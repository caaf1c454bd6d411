"""Embedding columns as plain bytes, ready for matrix products inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def element_type(vectors: DataFrame, vector_col: str) -> str:
    """The numpy type that holds the column's components exactly."""
    return "<f4" if vectors.schema[vector_col].dataType.elementType.simpleString() == "float" else "<f8"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, size, vector`` of each row whose vector can be compared; ``vector`` holds its components as bytes.

    Left out are rows without an id and vectors that are null, empty, zero or
    hold null or non-finite components.
    """
    kind = element_type(vectors, vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1).fill_null([])
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(kind) + np.zeros(1, kind)  # -0.0 becomes 0.0
            row = np.repeat(np.arange(len(sizes)), sizes)
            bad = np.bincount(row, weights=~np.isfinite(flat), minlength=len(sizes)) > 0
            some = np.bincount(row, weights=flat != 0, minlength=len(sizes)) > 0
            ends = np.cumsum(sizes)
            keep = np.flatnonzero(some & ~bad & batch.column(0).is_valid().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep)), pa.array(sizes[keep], pa.int32()),
                 pa.array([flat[ends[i] - sizes[i] : ends[i]].tobytes() for i in keep], pa.binary())],
                ["id", "size", "vector"],
            )

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(run, "id long, size int, vector binary")


def rows_by_size(usable: DataFrame) -> dict[int, int]:
    """How many vectors have each number of components; only those of one size can be compared."""
    return {row["size"]: row["count"] for row in usable.groupBy("size").count().orderBy("size").collect()}


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Vectors of one size as rows of a double-precision matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=kind).reshape(len(values), -1).astype(np.float64)


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))
