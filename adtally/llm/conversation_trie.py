"""The prefix trie of all conversations: which openings they share, and what sharing them saves.

Turns are encoded as numbers of a dictionary, and conversations sorted by them
are cut into blocks.  Each block is a ternary search tree, kept balanced by
inserting the middle of its sequences first.  A block also sees the sequences
just before and after it, so each node of the whole trie is counted by one
block alone, and nodes that reach over a border merge by plain sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adtally.llm.ordering import number_rows
from adtally.sources.tables import read_table
from adtally.workspace import new_work_dir

#: Conversations in a block.
BLOCK = 1024
_NONE = sha256().hexdigest()
_WORD = r"[^\x20\x09-\x0D]+"

MEASURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
#: ``node`` names a node that reaches over a border of its block, ``parent`` one that does and has this one as a
#: child; other nodes are complete.  ``ends`` lists the conversations that end at a named node, within the block.
PARTS = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("block", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()),
     ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in MEASURES), ("ends", pa.string()), ("ends_sha256", pa.string())]
)


class Node:
    """A turn after a given opening; ``low`` and ``high`` lead to other turns there, ``next`` to those that follow."""

    __slots__ = ("turn", "words", "low", "high", "next", "members", "first", "ends")

    def __init__(self, turn: int, words: int):
        self.turn, self.words = turn, words
        self.low = self.high = self.next = None
        self.members, self.first, self.ends = 0, None, []


class TernarySearchTree:
    """Sequences of numbered turns, with the conversations that hold them."""

    def __init__(self):
        self.root = Node(-1, 0)

    def insert(self, turns: list[int], words: list[int], members: list[int]) -> None:
        """Add a sequence of the conversations ``members``, in ascending order."""
        node = self.root
        self._count(node, members)
        for turn, size in zip(turns, words):
            if node.next is None:
                node.next = Node(turn, size)
            node = node.next
            while node.turn != turn:
                side = "low" if turn < node.turn else "high"
                if getattr(node, side) is None:
                    setattr(node, side, Node(turn, size))
                node = getattr(node, side)
            self._count(node, members)
        node.ends = members

    @staticmethod
    def _count(node: Node, members: list[int]) -> None:
        node.members += len(members)
        node.first = members[0] if node.first is None else min(node.first, members[0])

    @staticmethod
    def children(node: Node) -> list[Node]:
        """The turns that follow, in no particular order."""
        found, todo = [], [node.next]
        while todo:
            child = todo.pop()
            if child is not None:
                found.append(child)
                todo += [child.low, child.high]
        return found


def middle_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each range's middle before its halves."""
    todo = [(0, count)]
    while todo:
        low, high = todo.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            todo += [(low, middle), (middle + 1, high)]


def _shared(a: list[int] | None, b: list[int]) -> int:
    """How many turns two sequences share from the start; -1 if there is no other sequence."""
    if a is None:
        return -1
    return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def block_nodes(
    rows: list[tuple[int, list[int], list[int]]], before: list[int] | None = None, after: list[int] | None = None
) -> Iterator[dict]:
    """The nodes of sorted ``rows`` of conversation, turns and words, between the sequences ``before`` and ``after``.

    A node that the previous row has too was counted before, and one that the
    next row has too will end later: its leaf and its new turns count only once.
    """
    tree, groups = TernarySearchTree(), []
    for conversation, turns, words in rows:
        if groups and groups[-1][0] == turns:
            groups[-1][2].append(conversation)
        else:
            groups.append((turns, words, [conversation]))
    for n in middle_first(len(groups)):
        tree.insert(*groups[n])
    known, open_ = _shared(before, rows[0][1]), _shared(after, rows[-1][1])
    first, last = rows[0][1], rows[-1][1]

    # Every node with its depth, whether the rows before and after have it too, and its name if one of them does.
    order, todo = [], [(tree.root, None, 0, known >= 0, open_ >= 0, b"" if known >= 0 or open_ >= 0 else None)]
    while todo:
        place = len(order)
        node, _, depth, old, goes_on, name = entry = todo.pop()
        order.append(entry)
        for child in tree.children(node):
            child_old = old and known > depth and child.turn == first[depth]
            child_on = goes_on and open_ > depth and child.turn == last[depth]
            named = sha256(name + child.turn.to_bytes(8, "little")).digest() if child_old or child_on else None
            todo.append((child, place, depth + 1, child_old, child_on, named))

    sums = [[0, 0, 0] for _ in order]  # new children, leaves and saved words
    for place in range(len(order) - 1, -1, -1):
        node, parent, depth, old, goes_on, name = order[place]
        children, leaves, saved = sums[place]
        if node.next is None and not goes_on:
            leaves = 1
        saved += (node.members - (not old)) * node.words
        if parent is not None:
            above = sums[parent]
            above[0] += not old
            above[1] += leaves
            above[2] += saved
        ends = ",".join(map(str, node.ends))
        yield {
            "node": name, "parent": None if parent is None else order[parent][5], "conv_id": node.first, "depth": depth,
            "parent_conv_id": None if parent is None else order[parent][0].first,
            "n_convs": node.members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "ends": ends if name is not None and ends else None,
            "ends_sha256": sha256(ends.encode()).hexdigest() if name is None else None,
        }


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of each node's lists of conversations, which come in order; only the digest's state is held."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != node:
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, sha256(ends.encode())
            else:
                state.update(b"," + ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*done)], ["node", "ends_sha256"])
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations(conv_id long, turns array<long>, words array<long>)``.

    A node is a distinct opening of ``depth`` turns; the root is the empty one.
    Returns ``conv_id``, the smallest conversation that starts with it (a member),
    ``depth``, the parent's ``conv_id``, the numbers of members, children and
    leaves below it, ``saved_tokens``, the words that need no repeating if each
    shared turn of its subtree is kept once, and a digest of the members that end
    there.  Conversations without turns are members of the root; an empty table
    gives no rows.  ``conv_id`` and ``turns`` are never null.
    """
    spark = conversations.sparkSession
    placed = number_rows(conversations.select("turns", "conv_id", "words"), "turns", "conv_id")
    # Each row goes to its own block, and the first and last of a block also to the neighbours.
    own, at = F.expr(f"place div {BLOCK}"), F.col("place") % BLOCK
    blocks = F.array_compact(F.array(own, F.when(at == 0, own - 1), F.when(at == BLOCK - 1, own + 1)))
    dealt = placed.withColumn("own", own).withColumn("block", F.explode(blocks)).where("block >= 0")

    def nodes(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        block = table.column("block")[0].as_py()
        rows = list(zip(*(table.column(c).to_pylist() for c in ("own", "conv_id", "turns", "words"))))
        near = {own - block: turns for own, _, turns, _ in rows if own != block}
        rows = [row[1:] for row in rows if row[0] == block]
        found = [n | {"block": block} for n in block_nodes(rows, near.get(-1), near.get(1))] if rows else []
        return pa.Table.from_pylist(found, PARTS)

    folder = new_work_dir(spark, "trie")
    dealt.groupBy("block").applyInArrow(nodes, from_arrow_schema(PARTS)).write.parquet(folder)
    parts = spark.read.parquet(folder)

    shared = parts.where("node is not null")
    ends = shared.where("ends is not null").select("node", "ends", "block").repartition("node").sortWithinPartitions("node", "block")
    ends = ends.select("node", "ends").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    merged = shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent", True).alias("parent"),
        *[F.sum(m).alias(m) for m in MEASURES],
    ).join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NONE)))
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv"))
    rest = ["depth", *MEASURES, "ends_sha256"]
    complete = parts.where("node is null").select("conv_id", "parent", "parent_conv_id", *rest)
    nodes_ = complete.unionByName(merged.select("conv_id", "parent", F.lit(None).cast("long").alias("parent_conv_id"), *rest))
    return nodes_.join(names, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv", "parent_conv_id").alias("parent_conv_id"), *rest[1:]
    )


def encode_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` of ``turns(conv_id, turn, role, text)``: each conversation's turns in order.

    ``turns`` is an array of structs with ``id``, the number of this role and text
    in a dictionary of all, and ``words``.  Null turn numbers come first, equal
    ones by role and text; a null role or text is empty.  Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    said = said.withColumn("at", F.row_number().over(order)).select(
        "conv_id", "at", F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"), F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words")
    )
    folder = new_work_dir(spark, "turns")
    said.write.parquet(f"{folder}/said")
    said = spark.read.parquet(f"{folder}/said")
    said.select("digest").distinct().withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/dictionary")
    numbered = said.join(spark.read.parquet(f"{folder}/dictionary"), "digest")
    # A conversation is what a model reads at once, so its turns fit in a row.
    in_order = F.array_sort(F.collect_list(F.struct("at", "id", "words")))
    return numbered.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["id"], t["words"])).alias("turns"))


def continue_from(conversations: DataFrame, leader: Column, shared: Column) -> DataFrame:
    """``conversations(conv_id, turns)`` with the first ``shared`` turns taken from the conversation ``leader``.

    Fewer if that one is shorter, none if it does not exist; a conversation's own turns follow from the same number on.
    """
    longest = 3
    heads = conversations.select(F.col("conv_id").alias("leader"), F.slice("turns", 1, longest).alias("head"))
    joined = conversations.select("conv_id", "turns", leader.alias("leader"), shared.cast("int").alias("shared")).join(heads, "leader", "left")
    head = F.coalesce(F.slice("head", F.lit(1), F.col("shared")), F.slice("turns", 1, 0))
    own = F.slice("turns", F.col("shared") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return joined.select("conv_id", F.concat(head, own).alias("turns"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of the ``conversations`` table, whose conversations branch off from the first of each twenty."""
    turns = encode_turns(read_table(spark, root, "conversations"))
    branched = continue_from(turns, F.col("conv_id") - F.col("conv_id") % 20, F.crc32(F.col("conv_id").cast("string")) % 4)
    return prefix_trie(branched.select("conv_id", F.col("turns.id").alias("turns"), F.col("turns.words").alias("words")))
