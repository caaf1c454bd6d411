"""A Merkle manifest of a dataset: one digest vouches for every record, and each record has a short proof.

Records are the leaves of trees, one tree for each value of a key.  Sixteen
neighbours in a run become the digest of their digests, level by level, until
one is left in each tree; those join in one last tree.  A run keeps the hash
state from before each of its members.  When a member changes, folding resumes
the state before it and hashes only the new digest and the members right of it.

Trees are worked on in blocks of three levels, each by its own task, so a tree
that holds most records is spread like the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.ordering import number_rows
from adtally.sources.tables import read_table
from adtally.workspace import new_work_dir

FAN = 16
LEVELS = 3
BLOCK = FAN**LEVELS
_HEX = 64  # characters of a digest

#: Nodes of one level: their tree, how many it has on this level, the node's number and digest.
NODES = "tree string, size long, at long, digest string"
#: What lies left and right of each node's way to the root, level by level, with its tree's top and the root.
WAYS = "tree string, at long, lefts array<string>, rights array<string>, top string, root string"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record's values, each as ``length:value`` in UTF-8 bytes, or ``-`` for a null."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Run:
    """Neighbours under one parent, with the parent's hash state from before each of them."""

    __slots__ = ("joined", "states", "digest")

    def __init__(self, members: list[bytes]):
        self.joined, self.states, state = b"".join(members), [], sha256()
        for member in members:
            self.states.append(state.copy())
            state.update(member)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, member: bytes) -> bytes:
        """The parent's digest with another member in ``slot``."""
        state = self.states[slot].copy()
        state.update(member)
        state.update(self.joined[_HEX * (slot + 1) :])
        return state.hexdigest().encode()

    def left(self, slot: int) -> bytes:
        return self.joined[: _HEX * slot]

    def right(self, slot: int) -> bytes:
        return self.joined[_HEX * (slot + 1) :]


def climb(members: list[bytes], size: int) -> tuple[list[list[Run]], bytes]:
    """The runs of a block's levels, lowest first, and its top; ``size`` nodes lie on the tree's level."""
    levels: list[list[Run]] = []
    while size > 1 and len(levels) < LEVELS:
        levels.append([Run(members[n : n + FAN]) for n in range(0, len(members), FAN)])
        members, size = [run.digest for run in levels[-1]], -(-size // FAN)
    return levels, members[0]


def _digests(nodes: pa.Table, column: str = "digest") -> list[bytes]:
    return nodes.column(column).cast(pa.binary()).to_pylist()


def _repeated(value: str, rows: int) -> pa.Array:
    return pa.array([value] * rows, pa.string())


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"at div {BLOCK}")).groupBy("tree", "block")


def _block_top(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    size, first = nodes.column("size")[0].as_py(), nodes.column("at")[0].as_py()
    top = climb(_digests(nodes), size)[1].decode()
    return pa.table({
        "tree": nodes.column("tree").slice(0, 1), "size": [-(-size // BLOCK)], "at": [first // BLOCK], "digest": [top],
    })


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes, the tops of their blocks, the tops of those, and so on to one top for each tree."""
    tiers, size = [nodes], None
    while size is None or size > 1:
        tops = _blocks(tiers[-1].select("tree", "size", "at", "digest")).applyInArrow(_block_top, NODES)
        tiers.append(_stored(tops))
        size = tiers[-1].agg(F.max("size")).first()[0] or 0
    return tiers


def _block_ways(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The ways of all nodes of a block, from that of its top."""
    nodes, rows = nodes.sort_by("at"), nodes.num_rows
    way = above.to_pylist()[0]
    levels, _ = climb(_digests(nodes), nodes.column("size")[0].as_py())
    lefts, rights = [], []
    for at in range(rows):
        steps = [(level[at // FAN ** (n + 1)], at // FAN**n % FAN) for n, level in enumerate(levels)]
        lefts.append([run.left(slot).decode() for run, slot in steps] + way["lefts"])
        rights.append([run.right(slot).decode() for run, slot in steps] + way["rights"])
    lists = pa.list_(pa.string())
    return pa.table({
        "tree": nodes.column("tree"), "at": nodes.column("at"), "lefts": pa.array(lefts, lists),
        "rights": pa.array(rights, lists), "top": _repeated(way["top"], rows), "root": _repeated(way["root"], rows),
    })


def _ways_down(tiers: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The ways of the nodes of ``tiers[0]``, from those of the nodes of the last tier."""
    for nodes in reversed(tiers[:-1]):
        ways = _blocks(nodes).cogroup(_by_block(ways)).applyInArrow(_block_ways, WAYS)
    return ways


def _by_block(ways: DataFrame):
    return ways.withColumnRenamed("at", "block").groupBy("tree", "block")


def _block_proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of every leaf of a block, from the way of its top."""
    leaves, rows = leaves.sort_by("at"), leaves.num_rows
    way = above.to_pylist()[0]
    levels, _ = climb(_digests(leaves), leaves.column("size")[0].as_py())
    higher = [(sha256(left.encode()), right.encode()) for left, right in zip(way["lefts"], way["rights"])]
    beside = "".join(left + right for left, right in zip(way["lefts"], way["rights"])).encode()
    proofs, roots = [], []
    for at, digest in enumerate(_digests(leaves, "now")):
        proof = sha256()
        for n, level in enumerate(levels):
            run, slot = level[at // FAN ** (n + 1)], at // FAN**n % FAN
            proof.update(run.left(slot) + run.right(slot))
            digest = run.fold(slot, digest)
        for state, right in higher:
            state = state.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        proof.update(beside)
        proofs.append(proof.hexdigest())
        roots.append(digest.decode())
    return pa.table({
        "id": leaves.column("id"), "leaf": leaves.column("digest"), "subroot": _repeated(way["top"], rows),
        "root": _repeated(way["root"], rows), "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string()),
    })


def _stored(rows: DataFrame) -> DataFrame:
    folder = new_work_dir(rows.sparkSession, "manifest")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def prove_records(records: DataFrame) -> DataFrame:
    """Manifest and proofs of ``records(id long, tree string, digest string, now string)``.

    ``digest`` is a record's digest when the manifest was made, ``now`` the one
    to check against it.  Within a tree, leaves ascend by id, null first, and
    records of one id by digest; trees ascend by their name's bytes, null first.
    Returns per record its ``leaf``, the top of its tree as ``subroot``, the
    ``root``, a digest of all siblings on its way there as ``proof_sha256``, and
    ``folded_root``, which follows from ``now`` and those siblings: it equals
    ``root`` exactly if the record is unchanged.  An empty table gives no rows.
    """
    placed = number_rows(records.select("id", "tree", "digest", "now"), "tree", "id", "digest")
    trees = _stored(placed.groupBy(F.col("tree").alias("name")).agg(F.min("place").alias("first"), F.count("*").alias("size")))
    leaves = placed.join(trees, F.col("tree").eqNullSafe(F.col("name"))).withColumn("at", F.col("place") - F.col("first"))
    tiers = _tiers(leaves.drop("name"))

    # The tops of all trees are the leaves of one more tree, up to the root.
    count = F.lit(trees.count()).cast("long")
    tops = number_rows(tiers[-1].select(F.col("tree").alias("name"), "digest"), "name")
    tops = tops.select("name", F.lit("").alias("tree"), count.alias("size"), F.col("place").alias("at"), "digest")
    crown, none = _tiers(tops), F.array().cast("array<string>")
    root = crown[-1].select("tree", "at", none.alias("lefts"), none.alias("rights"), F.col("digest").alias("top"), F.col("digest").alias("root"))
    ways = _ways_down(crown, root).drop("tree", "top").join(tops.select("at", "name", F.col("digest").alias("top")), "at")
    ways = ways.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "lefts", "rights", "top", "root")

    blocks = _ways_down(tiers[1:], ways)
    return _blocks(tiers[0]).cogroup(_by_block(blocks)).applyInArrow(
        _block_proofs, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )


def lower_ascii(text: str) -> Column:
    """A text with the letters A to Z in lower case and everything else as it is."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, letters, letters.lower())


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of ``documents``, one tree for each source, checked against a table tampered with.

    A fifth of the documents, chosen by a checksum of their id, are checked with
    their text in lower case; those whose text has capital letters fail.
    """
    documents = read_table(spark, root, "documents")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    digest = lambda text: record_digest("doc_id", "source", "lang", "n_chars", text)
    records = documents.select(
        F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("tree"), digest("text").alias("digest"),
        F.when(tampered, digest(lower_ascii("text"))).alias("changed"),
    ).withColumn("now", F.coalesce("changed", "digest"))
    proved = prove_records(records).withColumn("verified", F.col("folded_root") == F.col("root"))
    return proved.withColumnRenamed("id", "doc_id")
