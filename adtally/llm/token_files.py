"""Token ids in compact binary files that a training job can read from any place.

A file is a row of segments, and a segment holds whole documents::

    magic        8 bytes, "TOKENS8b"
    sizes        shard, ids before it in the shard, documents, ids, blocks, words, large values
    documents    for each its id, whether it has one, and its number of tokens
    blocks       the word at which each 1024 ids start
    words        the ids
    values       those of 60 bits or more
    end          "segment\\n"

All but magic and end are little-endian numbers of 8 bytes.  The top four bits
of a word select how its other 60 are shared out: from sixty ids of one bit to
one of sixty.  An escape word holds the place of its id among the large values.
Blocks share no word, so a reader can start at any of them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrow_rows import pieces, utf8
from adtally.llm.ordering import sums_before
from adtally.llm.packing import word_encoder
from adtally.sources.tables import read_table
from adtally.workspace import new_work_dir

#: Ids in a word by its selector; the last one is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], dtype=np.int64)
WIDTHS = [60 // int(count) for count in COUNTS]
ESCAPE = len(COUNTS) - 1
BLOCK = 1024
MAGIC, END = b"TOKENS8b", "segment\n"
_SIZES = 7
#: Ids after which a segment closes, at the end of a document.
SEGMENT = 1 << 20
END_ID = 2


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks, words and large values that hold unsigned ``ids``."""
    if not len(ids):
        return (np.zeros(0, dtype=np.uint64),) * 3
    # The first selector whose slots are wide enough for each id; past the end of a block nothing fits.
    widest = np.full((-(-len(ids) // BLOCK), BLOCK), ESCAPE + 1, dtype=np.uint8)
    needs = widest.reshape(-1)[: len(ids)]
    needs[:] = 0
    for width in WIDTHS[:ESCAPE]:
        if width < 8 * ids.itemsize:
            needs += ids >= ids.dtype.type(1 << width)
    # Where a word could start, the selector that takes most ids: windows grow from one id to sixty.
    selectors, held = np.full_like(widest, ESCAPE), 1
    for selector in range(ESCAPE - 1, -1, -1):
        more = int(COUNTS[selector]) - held
        if more:
            longer = np.full_like(widest, ESCAPE + 1)
            np.maximum(widest[:, :-more], widest[:, more:], out=longer[:, :-more])
            widest, held = longer, held + more
        selectors[widest <= selector] = selector
    selectors = selectors.reshape(-1)
    # All blocks take their next word at the same time.
    firsts = np.arange(0, len(ids), BLOCK)
    begins, at, ends = np.zeros(len(ids), dtype=bool), firsts, np.minimum(firsts + BLOCK, len(ids))
    while len(at):
        begins[at] = True
        at = at + COUNTS[selectors[at]]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.flatnonzero(begins)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            large = ids[starts[rows]].astype(np.uint64)
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        held = words[rows]
        for slot in range(COUNTS[selector]):
            held |= ids[starts[rows] + slot].astype(np.uint64) << np.uint64(slot * WIDTHS[selector])
        words[rows] = held
    if ESCAPE not in selectors:
        large = np.zeros(0, dtype=np.uint64)
    return np.searchsorted(starts, firsts).astype(np.uint64), words, large


def decode_ids(words: np.ndarray, large: np.ndarray) -> np.ndarray:
    """The ids that ``words`` hold, as unsigned 64-bit numbers."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), dtype=np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            ids[starts[rows]] = large[words[rows] & np.uint64((1 << 60) - 1)]
            continue
        held, mask = words[rows], np.uint64((1 << WIDTHS[selector]) - 1)
        for slot in range(COUNTS[selector]):
            ids[starts[rows] + slot] = held >> np.uint64(slot * WIDTHS[selector]) & mask
    return ids


class Segment:
    """Whole documents of a token file; ``ids`` reads any stretch of their tokens."""

    def __init__(self, data: pa.Buffer | bytes, at: int = 0):
        numbers = np.frombuffer(data, "<u8", offset=at, count=_SIZES + 1)
        if numbers[:1].tobytes() != MAGIC:
            raise ValueError(f"no segment of token ids starts at byte {at}")
        self.shard, self.before, documents, self.size, blocks, words, large = (int(n) for n in numbers[1:])
        at += 8 * len(numbers)
        parts = []
        for count in (documents, documents, documents, blocks, words, large):
            parts.append(np.frombuffer(data, "<u8", offset=at, count=count))
            at += 8 * count
        names, named, self.lengths, self.blocks, self.words, self.large = parts
        self.names = pa.array(names.view("<i8"), mask=named == 0)
        self.end = at + len(END)

    @staticmethod
    def pack(shard: int, before: int, names: list[int | None], documents: list[bytes]) -> bytes:
        """A segment of documents given as little-endian unsigned 32-bit ids, without its end."""
        ids = np.frombuffer(b"".join(documents), "<u4")
        blocks, words, large = encode_ids(ids)
        sizes = [shard, before, len(names), len(ids), len(blocks), len(words), len(large)]
        table = [[name or 0 for name in names], [name is not None for name in names], [len(d) // 4 for d in documents]]
        return MAGIC + b"".join(np.asarray(part).astype("<i8").tobytes() for part in (sizes, *table)) + b"".join(
            part.astype("<u8").tobytes() for part in (blocks, words, large)
        )

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``, reading only the blocks that hold them."""
        stop = self.size if stop is None else min(stop, self.size)
        if start >= stop:
            return np.zeros(0, dtype=np.uint64)
        first, last = start // BLOCK, -(-stop // BLOCK)
        end = int(self.blocks[last]) if last < len(self.blocks) else len(self.words)
        return decode_ids(self.words[int(self.blocks[first]) : end], self.large)[start - first * BLOCK : stop - first * BLOCK]


def write_tokens(
    documents: DataFrame, encoder: Callable[[], Callable[[bytes], bytes]], path: str, id_col: str = "doc_id",
    text_col: str = "text", end_id: int = END_ID,
) -> None:
    """Write the tokens of all documents to a new folder of token files, in ascending order of ``id_col``.

    ``encoder()`` is called in each task and returns a function from UTF-8 text
    to token ids (little-endian unsigned 32-bit).  ``end_id`` follows each
    document; a null or empty text is just that.  Null ids come first; rows with
    equal ids are documents of their own, in the order of the table.  Spark's
    text writer puts the bytes down as they are, on any store that Spark knows.
    """
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(), TaskContext.get().partitionId()
        before, size, names, held = 0, 0, [], []
        for batch in pieces(batches):
            for name, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                held.append(encode(text) + end)
                names.append(name)
                size += len(held[-1]) // 4
                if size >= SEGMENT:
                    yield pa.RecordBatch.from_arrays([pa.array([Segment.pack(shard, before, names, held)])], ["segment"])
                    before, size, names, held = before + size, 0, [], []
        if names:
            yield pa.RecordBatch.from_arrays([pa.array([Segment.pack(shard, before, names, held)])], ["segment"])

    texts = documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.monotonically_increasing_id().alias("row")
    )
    ordered = texts.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")
    ordered.mapInArrow(run, "segment binary").select(F.col("segment").cast("string")).write.option("lineSep", END).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``id, shard, start, ids`` of every document in a folder of token files.

    ``start`` counts the ids of earlier documents in the same shard; shards
    follow each other by number.  ``ids`` are little-endian unsigned 32-bit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, at = content.as_buffer(), 0
                while at < data.size:
                    segment = Segment(data, at)
                    at, ends = segment.end, np.cumsum(segment.lengths).astype(np.int64)
                    offsets = np.concatenate([[0], 4 * ends]).astype(np.int64)
                    ids = pa.py_buffer(segment.ids().astype("<u4"))
                    starts = segment.before + np.concatenate([[0], ends[:-1]])
                    yield pa.RecordBatch.from_arrays(
                        [segment.names, pa.array(np.full(len(ends), segment.shard)), pa.array(starts.astype(np.int64)),
                         pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), ids]).cast(pa.binary())],
                        ["id", "shard", "start", "ids"],
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, "id long, shard long, start long, ids binary")


def token_index(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of all documents to files of their own and list what a reader finds there.

    Returns each document's ``start`` among the ids of all, its number of tokens
    and their checksum.  An empty table gives no rows.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "tokens")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(documents, word_encoder(path), f"{folder}/files")
    length = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    read_tokens(spark, f"{folder}/files").select(
        F.col("id").alias("doc_id"), "shard", "start", length, F.crc32("ids").alias("ids_crc32")
    ).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    before = sums_before(index.groupBy("shard").agg(F.sum("n_tokens").alias("size")), "shard", "size")
    return index.join(before, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the whole ``documents`` table, read back."""
    return token_index(read_table(spark, root, "documents"))
