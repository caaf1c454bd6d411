"""Nearest vectors by inner product, through randomly rotated one-bit codes.

Each vector is padded, rotated at random and kept as the signs of its
components, packed into bits, with two scalars.  From these follow an unbiased
estimate of its inner product with a query and a bound on the estimate's error.
Only vectors whose bound can still reach a query's best are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.vectors import element_type, matrix, rotation, rows_by_size, usable_vectors
from adtally.sources.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
#: Bits of a code for each component of a vector: more bits, tighter bounds.
BITS_PER_COMPONENT = 4
#: Standard deviations of the estimate that the error bound spans.
SPREAD = 3.0
#: Vectors searched together; each such stripe returns its best for every query.
STRIPE_ROWS = 8192


class Codes:
    """The one-bit codes of some vectors, and the vectors themselves for scoring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray):
        order = np.lexsort([*vectors.T[::-1], ids])
        ids, vectors = ids[order], vectors[order]
        fresh = np.r_[True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(1)]  # repeated rows count once
        self.ids, self.vectors = ids[fresh], vectors[fresh]
        turned = self.vectors @ turn
        norms = np.linalg.norm(turned, axis=1)
        bits = turn.shape[1]
        self.bits = np.packbits(turned > 0, axis=1)
        fit = np.abs(turned).sum(1) / norms / np.sqrt(bits)  # cosine of a vector and its code
        self.scale = norms / fit / np.sqrt(bits)
        self.error = norms * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(bits - 1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, count: int, spread: float) -> Iterator[tuple]:
        """``(query id, ids, scores)`` of the best ``count`` for each query, nearest first."""
        signs = np.unpackbits(self.bits, axis=1, count=turn.shape[1]).astype(np.float32) * 2 - 1
        guess = (queries @ turn).astype(np.float32) @ signs.T * self.scale.astype(np.float32)
        bound = np.linalg.norm(queries, axis=1)[:, None] * self.error * spread
        for query_id, query, near, off in zip(query_ids, queries, guess, bound):
            near[self.ids == query_id] = -np.inf
            first = np.argpartition(-near, count)[:count] if len(near) > count else np.arange(len(near))
            worst = self._scores(first, query).min() if len(near) > count else -np.inf
            found = np.flatnonzero((near + off >= worst) & (near > -np.inf))
            scores = self._scores(found, query)
            best = np.lexsort([self.ids[found], -scores])[:count]
            yield query_id, self.ids[found[best]], scores[best]

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] * query).sum(1)


def _best_of_stripes(usable: DataFrame, asked: DataFrame, size: int, rows: int, kind: str, count: int, spread: float) -> DataFrame:
    """``query_id, id, score`` of each stripe's best; ``size`` is the length of all vectors, ``rows`` the number of candidates."""
    stripes = -(-rows // STRIPE_ROWS)
    bits = -(-size * BITS_PER_COMPONENT // 8) * 8
    turn = rotation(bits, 11)[:size]
    both = (
        usable.withColumn("stripe", F.pmod(F.xxhash64("id"), F.lit(stripes))).withColumn("asks", F.lit(False))
        .union(asked.withColumn("stripe", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stripes - 1).cast("long")))).withColumn("asks", F.lit(True)))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, stripe, codes = [], None, None
        for batch in batches:
            numbers, asks = batch["stripe"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(numbers)]):
                if start == end:
                    continue
                if numbers[start] != stripe:
                    held, stripe, codes = [], numbers[start], None
                ids, points = batch["id"].to_numpy()[start:end], matrix(batch["vector"].slice(start, end - start), kind)
                if not asks[start]:
                    held.append((ids, points))
                    continue
                if codes is None and held:
                    codes = Codes(*(np.concatenate(x) for x in zip(*held)), turn)
                for at in range(0, end - start, 256) if codes else ():
                    found = list(codes.search(ids[at : at + 256], points[at : at + 256], turn, count, spread))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                         pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                        ["query_id", "id", "score"],
                    )

    return (
        both.repartition(stripes, "stripe").sortWithinPartitions("stripe", "asks")
        .mapInArrow(run, "query_id long, id long, score double")
    )


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = NEIGHBOURS,
    spread: float = SPREAD,
) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``count`` vectors with the largest inner product.

    All of ``vectors`` with the query's length are candidates but the one with
    the query's own id.  ``rank`` starts at 1; of equal scores the smaller id
    comes first; ``score`` is the exact inner product in double precision.  If
    there are fewer candidates, all are returned.  Vectors that are null, zero or hold null or
    non-finite components, and rows without an id take no part; repeated rows
    count once.
    """
    kind = element_type(vectors, vector_col)
    usable = usable_vectors(vectors, id_col, vector_col).checkpoint()
    asked = usable_vectors(queries, id_col, vector_col).distinct()
    best = vectors.sparkSession.createDataFrame([], "query_id long, id long, score double")
    for size, rows in rows_by_size(usable).items():
        same = F.col("size") == size
        best = best.union(_best_of_stripes(usable.where(same), asked.where(same), size, rows, kind, count, spread))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every row whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    found = nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
