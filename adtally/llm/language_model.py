"""Scoring texts with a log-bilinear language model.

Frequent words stand for themselves, all others for the class of their ending.
A word's probability is that of its number after the two before it, times its
share of its class, if it stands in one.  Shares come from the counts of all
training words.  The model has a vector for each number in each context place,
and their sum meets the vector of the number to come.  Since the two places add
up, the likelihood of all training texts follows from how often each number
comes right after another and two places after another.  These counts have a
fixed size however long the texts are, and every training step climbs the
likelihood of all of them, with the normalisers of all contexts in one product
of two matrices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrow_rows import pieces, utf8
from adtally.sources.tables import read_table
from adtally.workspace import new_work_dir

#: Classes of words without a number of their own; class 0 is the end of a text.
CLASSES = 128
#: Numbers that the model tells apart: the classes, then the most frequent words.
NUMBERS = 2048
#: Most frequent words whose counts every task holds; the counts of all others are joined.
FREQUENT = 100_000
#: Different words, or words in a row, that a task counts before it passes their counts on.
COUNTED = 500_000
END = b""


class _Classes(dict):
    """The class of a word's last two bytes, which tell much of its language and part of speech."""

    def __missing__(self, ending: bytes) -> int:
        self[ending] = found = crc32(ending) % (CLASSES - 1) + 1 if ending else 0
        return found


class Vocabulary:
    """The most frequent words in descending order; the first of them have numbers of their own."""

    def __init__(self, words: list[bytes]):
        self.places = {word: place for place, word in enumerate(words)}
        self.classes = _Classes()
        self.own = [word for word in words if word != END][: NUMBERS - CLASSES]
        of_own = {word: CLASSES + n for n, word in enumerate(self.own)}
        self.numbers = np.array([of_own.get(word) or self.classes[word[-2:]] for word in words] + [0])

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the frequent ones, -1 for others, and its number."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        numbers = self.numbers[places]
        for n in np.flatnonzero(places < 0).tolist():
            numbers[n] = self.classes[words[n][-2:]]
        return places, numbers


def contexts(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number two before each and the one before it; a text starts after two ends."""
    before = np.concatenate([[0, 0], numbers])
    return before[:-2], before[1:-1]


def count_words(texts: DataFrame) -> DataFrame:
    """``word, class, n``: how often each word occurs, and the class of its ending."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, words = _Classes(), Counter()

        def counted() -> pa.RecordBatch:
            codes = [classes[word[-2:]] for word in words]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.binary()), pa.array(codes, pa.int64()), pa.array(list(words.values()), pa.int64())], ["word", "class", "n"]
            )

        for batch in pieces(batches):
            for text in utf8(batch.column(0)):
                words.update(text.lower().split())
                words[END] += 1
            if len(words) > COUNTED:
                yield counted()
                words.clear()
        yield counted()

    return texts.mapInArrow(run, "word binary, class long, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, vocabulary) -> DataFrame:
    """``code, n``: how often each number comes two places after another, then how often right after it.

    ``vocabulary`` is a broadcast one.  Each task holds one counter for every pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * NUMBERS**2, dtype=np.int64)
        for batch in pieces(batches):
            for text in utf8(batch.column(0)):
                _, numbers = vocabulary.value.look_up([*text.lower().split(), END])
                first, second = contexts(numbers)
                np.add.at(seen, first * NUMBERS + numbers, 1)
                np.add.at(seen, (NUMBERS + second) * NUMBERS + numbers, 1)
        found = np.flatnonzero(seen)
        yield from pieces([pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(seen[found])], ["code", "n"])], 1 << 16)

    return texts.mapInArrow(run, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def scaled_counts(counts: DataFrame, total: int, to: float = 1.0) -> DataFrame:
    """``counts`` that sum to ``total``, scaled to sum to ``to``; none is rounded away."""
    return counts.select("code", (F.col("n") * F.lit(to / max(total, 1))).cast("float").alias("n"))


def context_shares(after: np.ndarray) -> np.ndarray:
    """How often each two numbers stand before another, from how often the second comes right ``after`` the first.

    The last two numbers of a text stand before none, but two ends stand before its first.
    """
    before = after.copy()
    before[:, 0] = 0
    before[0, 0] = after[:, 0].sum()
    return before


class LogBilinearModel:
    """Probabilities of numbers from two context vectors and an output vector for each."""

    def __init__(self, numbers: int = NUMBERS, size: int = 32, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.first, self.second, self.out = (rng.normal(0, 0.1, (numbers, size)).astype(np.float32) for _ in range(3))
        self.bias = np.zeros(numbers, dtype=np.float32)

    def fit(self, codes: np.ndarray, counts: np.ndarray, steps: int = 40) -> None:
        """Learn from sequences of three numbers, each given by its code and its count."""
        if not len(codes):
            return
        size = len(self.bias)
        pairs = codes // size**2 * size + codes % size, codes % size**2, codes // size
        self.fit_pairs(*(np.bincount(pair, counts / counts.sum(), size**2).reshape(size, size) for pair in pairs), steps=steps)

    def fit_pairs(self, second_after: np.ndarray, after: np.ndarray, before: np.ndarray, steps: int = 40, rate: float = 0.2, unseen: float = 1e-9) -> None:
        """Climb the likelihood of all sequences, given as the shares of their pairs.

        ``second_after[a, c]`` is the share with ``a`` first and ``c`` last, ``after[b, c]``
        that with ``b`` before ``c``, and ``before[a, b]`` that which starts with both.
        Two ends are also followed by every number, with the share ``unseen``.
        """
        second_after, after, before = (np.array(side, dtype=np.float32) for side in (second_after, after, before))
        second_after[0] += unseen
        after[0] += unseen
        before[0, 0] += unseen * len(self.bias)
        self.bias[:] = np.log(after.sum(0))
        held = [self.first, self.second, self.out, self.bias]
        means, squares = ([np.zeros_like(p) for p in held] for _ in range(2))
        for step in range(1, steps + 1):
            x, y = self.first @ self.out.T, self.second @ self.out.T + self.bias
            # Floored, since products of far smaller numbers take many times as long.
            x, y = (np.exp(np.maximum(side - side.max(1, keepdims=True), -25)) for side in (x, y))
            weights = before / (x @ y.T + 1e-30)
            # What the model expects less what the texts show.
            off_x, off_y = x * (weights @ y) - second_after, y * (weights.T @ x) - after
            slopes = [off_x @ self.out, off_y @ self.out, off_x.T @ self.first + off_y.T @ self.second, off_y.sum(0)]
            pace = rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for target, slope, mean, square in zip(held, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                target -= pace * mean / (np.sqrt(square) + 1e-10)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``x, y, z``: the log10 probability of ``c`` after ``a`` and ``b`` is ``x[a, c] + y[b, c] - z[a, b]``."""
        out = self.out.T.astype(np.float64)
        x, y = self.first @ out, self.second @ out + self.bias
        top_x, top_y = x.max(1, keepdims=True), y.max(1, keepdims=True)
        z = np.log(np.exp(x - top_x) @ np.exp(y - top_y).T) + top_x + top_y.T
        return tuple((side / np.log(10)).astype(np.float32) for side in (x, y, z))


def score_texts(documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``documents``.

    Tokens are lower-cased words and one end; ``training`` gives the texts to
    learn from.  ``n_known`` counts the tokens seen in training, of which there
    were ``train_tokens``.  ``score`` is the model's log10 probability of the
    text and ``base_score`` that of single word counts, each with room for one
    unseen word.  A null text is empty, just its end.  Rows keep their ids, also
    null or repeated ones; without training texts every word is unseen.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "language-model")
    learned = training.select(F.col(text_col).cast("string").alias("text"))
    count_words(learned).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    sizes = {row["class"]: (row["tokens"], row["words"]) for row in words.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect()}
    tokens, different = (sum(side) for side in zip(*sizes.values())) if sizes else (0, 0)
    room = log10(tokens + different + 1)
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toArrow()
    vocabulary = Vocabulary(top["word"].to_pylist())
    counts = np.append(top["n"].to_numpy(), 0)
    sent_words = spark.sparkContext.broadcast(vocabulary)
    model = LogBilinearModel()
    if tokens:
        found = scaled_counts(count_pairs(learned, sent_words), tokens).toArrow()
        shares = np.zeros(2 * NUMBERS**2, dtype=np.float32)
        shares[found["code"].to_numpy()] = found["n"].to_numpy()
        second_after, after = shares.reshape(2, NUMBERS, NUMBERS)
        model.fit_pairs(second_after, after, context_shares(after), unseen=1 / tokens / NUMBERS)

    # A word of its own has its number for itself; the others share their class, with room for an unseen one.
    shared = np.array([sum(sizes.get(code, (0, 0))) + 1 for code in range(CLASSES)] + [1] * (NUMBERS - CLASSES), dtype=np.float64)
    for number, word in enumerate(vocabulary.own, CLASSES):
        n = counts[vocabulary.places[word]]
        shared[vocabulary.classes[word[-2:]]] -= n + 1
        shared[number] = n + 1
    x, y, z = model.tables()
    sent = spark.sparkContext.broadcast((np.log10(counts + 1.0), x, y - np.log10(shared).astype(np.float32), z))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, x, y, z = sent.value
        for batch in pieces(batches):
            rows = []
            for text in utf8(batch.column(1)):
                found = [*text.lower().split(), END]
                places, c = sent_words.value.look_up(found)
                a, b = contexts(c)
                rare = [found[n] for n in np.flatnonzero(places < 0).tolist()]
                after = (x[a, c] + y[b, c] - z[a, b]).sum(dtype=np.float64)
                rows.append((len(found), len(found) - len(rare), float(logs[places].sum()), float(after), rare))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(side, kind) for side, kind in zip(zip(*rows), kinds))],
                ["id", "n_tokens", "n_known", "counts", "after", "rare"],
            )

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts.mapInArrow(
        run, "id long, n_tokens long, n_known long, counts double, after double, rare array<binary>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(words, "word")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    counted = F.col("counts") + F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.lit(room)).alias("base_score"), (counted + F.col("after")).alias("score"),
    )


def held_out(doc_id: str):
    """Whether a document is kept for testing: its id's checksum is 2 modulo 7."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every one of ``documents`` under a model of those that are not held out."""
    documents = read_table(spark, root, "documents")
    found = score_texts(documents, documents.where(~held_out("doc_id")))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), *found.columns[1:])
