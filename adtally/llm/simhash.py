"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint bit is set where more than half of a text's shingle hashes set
it.  Two fingerprints within ``distance`` bits agree on at least one of
``distance + 1`` equal bands of bits, so fingerprints are dealt into shards by
the value of each band.  Each shard becomes a BK-tree: children are keyed by
their Hamming distance to the parent, and a search follows only the edges whose
key lies within the radius.  Large shards are cut into parts that are searched
pair by pair in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrow_rows import pieces, utf8
from adtally.operators.components import connected_components
from adtally.sources.tables import read_table

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
#: Fingerprints of a shard that one task searches together.
SHARD_ROWS = 4096


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; zero without words."""
    found = text.lower().split()  # bytes: only A-Z and ASCII white space count
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        set_bits += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            codes = pa.array([fingerprint(text, words) for text in utf8(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), codes], ["id", "fingerprint"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, fingerprint long")


def tree_links(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each code, the smallest position that links of at most ``distance`` bits lead to.

    One walk builds the BK-tree and searches it for all codes at once.
    """
    group = np.arange(len(codes))
    everyone = np.arange(len(codes))
    todo = [(everyone, everyone)]
    while todo:
        members, searchers = todo.pop()
        root, rest = members[0], members[1:]
        far = np.bitwise_count(codes[searchers] ^ codes[root])
        joined = np.unique(group[searchers[far <= distance]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
        if len(rest):
            edges = np.bitwise_count(codes[rest] ^ codes[root])
            for edge in np.unique(edges):
                near = (far >= edge - min(edge, distance)) & (far <= edge + distance)
                todo.append((rest[edges == edge], searchers[near]))
    return group


def shard_links(nodes: DataFrame, distance: int = DISTANCE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``a, b`` that join all of ``nodes(node, fingerprint)`` within ``distance`` bits, directly or by steps.

    Fingerprints must be distinct.  At most one link per node and shard part comes back.
    """
    width = 64 // (distance + 1)
    bands = F.array(*(
        (F.shiftrightunsigned("fingerprint", width * n).bitwiseAND((1 << width) - 1) * (distance + 1) + n).cast("long")
        for n in range(distance + 1)
    ))
    dealt = nodes.select("node", "fingerprint", F.explode(bands).alias("shard"))
    hot = dealt.groupBy("shard").count().where(F.col("count") > shard_rows).select("shard", F.ceil(F.col("count") / shard_rows).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    # Part i meets part j in cell (i, j), i <= j; an ordinary shard is the single cell (0, 0).
    cells = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    spread = (
        dealt.join(hot, "shard", "left").select("node", "fingerprint", "shard", F.explode(cells).alias("cell"))
        .select("node", "fingerprint", "shard", "cell.i", "cell.j")
        .repartition("shard", "i", "j").sortWithinPartitions("shard", "i", "j")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for last, batch in _with_last(batches):
            table = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) if batch else np.empty((5, 0), np.int64)
            table = table if kept is None else np.concatenate([kept, table], axis=1)
            cuts = np.flatnonzero((np.diff(table[2:]) != 0).any(0)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, table.shape[1]]
            if not last:  # the last group may go on in the next batch
                kept, starts, ends = table[:, starts[-1] :], starts[:-1], ends[:-1]
            found = []
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                node = table[0, start:end]
                group = tree_links(table[1, start:end].view(np.uint64), distance)
                own = group != np.arange(len(group))
                found.append((node[own], node[group[own]]))
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return spread.mapInArrow(run, "a long, b long")


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    for batch in batches:
        if batch.num_rows:
            yield False, batch
    yield True, None


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """``id, fingerprint, component_id`` of every row of ``documents``.

    Each row is a document of its own, also when ids repeat or are null.
    ``component_id`` is the smallest id that links of at most ``distance``
    differing bits lead to, the row's own included; null if none of them has an
    id.  Null and empty texts have fingerprint zero and link like any other.
    Repeated rows come back as often as they came; an empty table gives none.
    """
    rows = fingerprints(documents, id_col, text_col, words).checkpoint()
    texts = rows.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    found = connected_components(shard_links(texts.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    joined = texts.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    ).checkpoint()
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = joined.join(lowest, "component").select("fingerprint", "component_id").checkpoint()
    return rows.join(labels, "fingerprint", "left").select("id", "fingerprint", "component_id")


def document_components(documents: DataFrame) -> DataFrame:
    """Fingerprints as hexadecimal text, and the component of each document."""
    found = near_duplicates(documents)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return document_components(read_table(spark, root, "documents"))
