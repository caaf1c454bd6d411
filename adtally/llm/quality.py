"""Document quality by a factorisation machine over words and structure.

A document's features are its distinct words, hashed, and the bands that its
structure statistics (length, case, punctuation, repetition ...) fall into.
Every pair of features interacts through a low-rank product; by the identity
sum of pairs = (square of sums - sum of squares) / 2 a score takes time linear
in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrow_rows import pieces, utf8
from adtally.sources.tables import read_table

WORD_BUCKETS = 4096
BANDS = 16
RANK = 8
#: Labelled documents that the model is fitted on at most.
FIT_ROWS = 6000
KEEP_FROM = 0.7

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_STATISTICS = 9
FEATURES = WORD_BUCKETS + _STATISTICS * BANDS


def statistics(text: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Structure of a text, each figure between 0 and 1."""
    size, count = max(len(text), 1), max(len(words), 1)
    share = lambda kind: (len(text) - len(text.translate(None, kind))) / size
    lines = text.split(b"\n")
    return [
        log2(len(text) + 1) / 24,
        share(_UPPER), share(_LOWER), share(_DIGITS),
        min(1.0, 2 * share(_MARKS)),
        distinct / count,
        min(1.0, size / count / 20),
        len(set(lines)) / len(lines),
        min(1.0, len(lines) / count * 8),
    ]


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a UTF-8 text."""
    words = text.lower().split()
    distinct = set(words)
    buckets = np.unique(np.fromiter((crc32(w) for w in distinct), dtype=np.int64, count=len(distinct)) % WORD_BUCKETS)
    bands = [WORD_BUCKETS + n * BANDS + min(BANDS - 1, int(s * BANDS)) for n, s in enumerate(statistics(text, words, len(distinct)))]
    values = np.full(len(buckets) + len(bands), 1 / np.sqrt(len(bands)))
    values[: len(buckets)] = 1 / np.sqrt(max(len(buckets), 1))
    return np.concatenate([buckets, bands]).astype(np.int32), values.astype(np.float32)


class FactorisationMachine:
    """A logistic model with a weight for each feature and a low-rank weight for each pair."""

    def __init__(self, size: int = FEATURES, rank: int = RANK, seed: int = 5):
        self.bias = 0.0
        self.fitted = False
        self.weights = np.zeros(size, dtype=np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, rank)).astype(np.float32)

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        factors = self.factors[numbers] * values[:, None]
        pairs = (factors.sum(0) ** 2).sum() - (factors**2).sum()
        return float(1 / (1 + np.exp(-(self.bias + self.weights[numbers] @ values + pairs / 2))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 12, step: float = 0.1, batch: int = 64) -> None:
        """Adaptive gradient steps on the log loss."""
        self.fitted = True
        rng = np.random.default_rng(9)
        known = [np.full_like(self.weights, 1e-3), np.full_like(self.factors, 1e-3), 1e-3]
        for _ in range(rounds):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), batch):
                some = order[at : at + batch]
                x = np.zeros((len(some), len(self.weights)), dtype=np.float32)
                for n, row in enumerate(some):
                    x[n, rows[row][0]] = rows[row][1]
                used = np.flatnonzero(x.any(0))
                x, w, v = x[:, used], self.weights[used], self.factors[used]
                sums = x @ v
                raw = self.bias + x @ w + ((sums**2) - (x**2) @ (v**2)).sum(1) / 2
                off = ((1 / (1 + np.exp(-raw)) - labels[some]) / len(some)).astype(np.float32)
                slopes = x.T @ off + 1e-5 * w, x.T @ (off[:, None] * sums) - v * ((x**2).T @ off)[:, None] + 1e-5 * v
                for memory, slope, target in zip(known, slopes, (self.weights, self.factors)):
                    memory[used] += slope**2
                    target[used] -= step * slope / np.sqrt(memory[used])
                known[2] += off.sum() ** 2
                self.bias -= step * float(off.sum() / np.sqrt(known[2]))


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> FactorisationMachine:
    """A model from at most ``fit_rows`` of the documents that ``labels(doc_id, quality)`` names, chosen by a hash of their id.

    Ids labelled both ways count by the majority, ties as 1.  Without labelled
    documents every score is one half and the model is not ``fitted``.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null").join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [features(text) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32()))],
                ["label", "numbers", "values"],
            )

    texts = documents.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = (
        texts.select("label", "text", F.xxhash64("doc_id", "text").alias("order")).orderBy("order", "label").limit(fit_rows)
        .select("label", "text").mapInArrow(run, "label int, numbers array<int>, values array<float>").toArrow()
    )
    model = FactorisationMachine()
    numbers, values = ([np.asarray(x.values) for x in found[name]] for name in ("numbers", "values"))
    if len(numbers):
        model.fit(list(zip(numbers, values)), found["label"].to_numpy())
    return model


def score_quality(documents: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """``documents`` with a column ``quality_score``: how likely each text is a good one, from 0 to 1.

    Null and empty texts are scored as texts without words.  A column of that
    name in ``documents`` is replaced; all others stay as they are.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        step, found = 256, []
        for at in range(0, len(texts), step):
            found += [sent.value.score(*features(text)) for text in utf8(texts.slice(at, step))]
        return pa.array(found, pa.float64())

    return documents.withColumn("quality_score", score(F.col(text_col).cast("string")))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: the id's checksum is 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every one of ``documents``, learned from the labels that are not held out."""
    documents = read_table(spark, root, "documents")
    model = fit_quality(documents, read_table(spark, root, "labels").where(~held_out()))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
