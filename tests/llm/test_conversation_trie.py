"""The conversation trie against one counted opening by opening; all turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adtally.llm import conversation_trie as trie


def expected(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved, out = {}, {}, []
    for opening in sorted(members, key=len, reverse=True):
        below, held = children[opening], members[opening]
        leaves[opening] = sum(leaves[c] for c in below) or 1
        saved[opening] = sum(saved[c] for c in below) + (len(held) - 1) * (len(opening[-1][1].split()) if opening else 0)
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        out.append((min(held), len(opening), parent, len(held), len(below), leaves[opening], saved[opening], sha256(ends.encode()).hexdigest()))
    return out


def same(found, known) -> bool:
    return sorted(map(repr, map(tuple, found))) == sorted(map(repr, known))


@pytest.mark.parametrize("block", [1, 7, 1024])
def test_every_node_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    rng = random.Random(block)
    turns = [("user", "a b"), ("user", "c"), ("assistant", "c"), ("", ""), ("assistant", "d e f")]
    made = {n: [rng.choice(turns[: 1 + n % 5]) for _ in range(rng.randint(0, 5))] for n in range(-20, 120)}
    made |= {200 + n: turns[:3] for n in range(40)}  # one conversation that many repeat
    number = {turn: n for n, turn in enumerate(turns)}
    rows = [(c, [number[t] for t in ts], [len(t[1].split()) for t in ts]) for c, ts in made.items()]
    table = spark.createDataFrame(rows, "conv_id long, turns array<long>, words array<long>")
    assert same(trie.prefix_trie(table).collect(), expected(made))
    assert trie.prefix_trie(table.where("conv_id is null")).count() == 0


def test_turns_are_put_in_order_and_encoded_alike(spark):
    rows = [(1, 2, "user", "b  b", 0), (1, None, None, None, 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (2, 5, "", "", 0), (None, 1, "user", "a", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id int")
    found = {r.conv_id: [(t.id, t.words) for t in r.turns] for r in trie.encode_turns(table).collect()}
    first = found[2][0]
    assert found.keys() == {1, 2} and found[1][0] == first and found[1][1] == found[1][2] and [w for _, w in found[1]] == [0, 1, 1, 2]


def test_conversations_branch_off_from_their_leader(spark):
    turn = lambda *ids: [(n, 1) for n in ids]
    rows = [(20, turn(1, 2)), (21, turn(3, 4, 5)), (22, turn(6)), (45, turn(7, 8, 9))]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<id: long, words: long>>")
    for shared, known in ((0, [[1, 2], [3, 4, 5], [6], [7, 8, 9]]), (1, [[1, 2], [1, 4, 5], [1], [8, 9]]), (3, [[1, 2], [1, 2], [1, 2], []])):
        found = trie.continue_from(table, F.col("conv_id") - F.col("conv_id") % 20, F.lit(shared)).orderBy("conv_id").collect()
        assert [[t.id for t in r.turns] for r in found] == known
