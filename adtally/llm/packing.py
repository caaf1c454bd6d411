"""Packing tokenised documents into fixed training windows.

Every task packs the documents it reads by the online sum-of-squares rule: a
document goes to the fill level that leaves the smallest sum of squared counts
of partly filled windows, so that no level piles up windows that nothing fits.
What is still partly filled when a task ends is cut anew into full windows and
one tail of power-of-two lengths.  No row is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrow_rows import pieces, utf8
from adtally.llm.word_tokens import WordTokens
from adtally.sources.tables import read_table

WINDOW = 2048
END_ID = 1
#: Partly filled windows a task holds before it cuts them into full ones.
MAX_OPEN = 4096
PIECE = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: A piece of a document: its id, start, tokens as little-endian 32-bit integers, and the document's length.
Piece = tuple[int | None, int, bytes, int]


class SumOfSquaresPacker:
    """Places pieces of at most ``window`` tokens into windows, one after another.

    ``counts[h]`` is the number of windows filled up to ``h`` tokens.  Moving a
    window from level h to h + s changes the sum of squares by
    2 * (counts[h + s] - counts[h]) + 2; an empty or a full window counts nothing.
    """

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN):
        self.window, self.max_open = window, max_open
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place one piece; yields the windows that this fills."""
        size = len(piece[2]) // 4
        if size == self.window:
            yield [piece]
            return
        before, after = self.counts[: self.window - size + 1], self.counts[size:]
        cost = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        cost[0] = 2 * after[0] + 1
        if before[-1] > 0:
            cost[-1] = 1 - 2 * before[-1]
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))  # of equal costs, the fullest window
        held = []
        if level:
            held = self.open[level].pop()
            self.counts[level] -= 1
        held.append(piece)
        if level + size == self.window:
            yield held
            return
        self.open.setdefault(level + size, []).append(held)
        self.counts[level + size] += 1
        if self.counts.sum() > self.max_open:
            yield from self.close(tail=False)

    def close(self, tail: bool = True) -> Iterator[list[Piece]]:
        """Cut the partly filled windows into full ones; the tail into lengths that are powers of two."""
        rest = list(chain.from_iterable(held for level in sorted(self.open) for held in self.open[level]))
        self.open, self.counts = {}, np.zeros_like(self.counts)
        left = sum(len(p[2]) for p in rest) // 4
        current: list[Piece] = []
        room = size = 0
        for id_, start, ids, total in rest:
            while ids:
                if not room:
                    room = size = self.window if left >= self.window else 1 << (left.bit_length() - 1)
                part, ids = ids[: 4 * room], ids[4 * room :]
                current.append((id_, start, part, total))
                used = len(part) // 4
                start, room, left = start + used, room - used, left - used
                if room:
                    continue
                yield from [current] if tail or size == self.window else self._keep(current)
                current = []

    def _keep(self, held: list[Piece]) -> list[list[Piece]]:
        size = sum(len(p[2]) for p in held) // 4
        self.open.setdefault(size, []).append(held)
        self.counts[size] += 1
        return []


def pack(
    documents: DataFrame, encoder: Callable[[], Callable[[bytes], bytes]], id_col: str = "doc_id",
    text_col: str = "text", window: int = WINDOW, end_id: int = END_ID,
) -> DataFrame:
    """Every token of ``documents`` in exactly one piece of one sequence.

    ``encoder()`` is called in each task and returns a function from UTF-8 text
    to token ids (little-endian unsigned 32-bit).  ``end_id`` follows each
    document; ``window`` is a power of two.  A null or empty text is just the end
    id.  Rows are documents of their own, also when ids repeat or are null; other
    columns are not read.  Returns one row per piece: ``id, start, length, ids,
    doc_tokens, sequence_id, offset``.  An empty table gives no rows.
    """
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(), SumOfSquaresPacker(window)
        number = TaskContext.get().partitionId() << 33
        schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

        def placed() -> Iterator[list[Piece]]:
            for batch in pieces(batches):
                for id_, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                    ids = encode(text) + end
                    for at in range(0, len(ids), 4 * window):
                        yield from packer.add((id_, at // 4, ids[at : at + 4 * window], len(ids) // 4))
            yield from packer.close()

        rows: list[tuple] = []
        for sequence in placed():
            offset = 0
            for id_, start, ids, total in sequence:
                rows.append((id_, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
            number += 1
            if len(rows) >= 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, PIECE)


def word_encoder(path: str) -> Callable[[], Callable[[bytes], bytes]]:
    """An encoder for ``pack`` from a tokenizer file; the file is read here and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return lambda: WordTokens.shared(definition).encode


def pack_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents under the word tokenizer, with a checksum of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(documents, word_encoder(os.path.join(folder, "word_bpe_49k.json")))
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of at most 2048 tokens over the whole ``documents`` table."""
    return pack_texts(read_table(spark, root, "documents"))
