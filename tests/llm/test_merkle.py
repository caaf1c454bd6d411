"""Merkle manifests against one built record by record."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from adtally.llm.merkle import lower_ascii, prove_records, record_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][n : n + 16]) for n in range(0, len(found[-1]), 16)])
    return found


def expected(records) -> list[tuple]:
    trees = defaultdict(list)
    for r in records:
        trees[r.tree].append(r)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    for rows in trees.values():
        rows.sort(key=lambda r: (r.id is not None, r.id or 0, r.digest))
    built = {name: levels([r.digest for r in trees[name]]) for name in names}
    crown = levels([built[name][-1][0] for name in names])
    out = []
    for number, name in enumerate(names):
        for place, r in enumerate(trees[name]):
            now, beside = r.now, ""
            for tree, at in ((built[name], place), (crown, number)):
                for nodes in tree[:-1]:
                    run, slot = nodes[at // 16 * 16 :][:16], at % 16
                    beside += "".join(run[:slot] + run[slot + 1 :])
                    now, at = digest(*run[:slot], now, *run[slot + 1 :]), at // 16
            out.append((r.id, r.digest, built[name][-1][0], crown[-1][0], digest(beside), now))
    return out


def test_every_proof_equals_that_of_a_tree_built_by_hand(spark):
    # One tree of more than a block of leaves, some small ones, one without a name, and repeated and missing ids.
    tree = F.when(F.col("n") < 4_200, "big").when(F.col("n") % 50 != 7, F.concat(F.lit("é"), (F.col("n") % 40).cast("string")))
    rows = spark.range(4_700).withColumnRenamed("id", "n").select(
        F.when(F.col("n") % 101 != 3, F.col("n") % 4_000).alias("id"), tree.alias("tree"), F.sha2(F.col("n").cast("string"), 256).alias("digest"),
        F.when(F.col("n") % 5 == 0, F.sha2(F.lit("changed"), 256)).alias("changed"),
    ).withColumn("now", F.coalesce("changed", "digest"))
    found = prove_records(rows).collect()
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(found) == order(expected(rows.collect()))
    assert sum(r.folded_root == r.root for r in found) == rows.where("changed is null").count()


def test_one_record_is_its_own_root(spark):
    one = spark.createDataFrame([(1, None, digest("a"), digest("b"))], "id long, tree string, digest string, now string")
    assert [tuple(r) for r in prove_records(one).collect()] == [(1, digest("a"), digest("a"), digest("a"), digest(), digest("b"))]
    assert prove_records(one.where("id = 2")).count() == 0


def test_digests_tell_nulls_from_empty_values(spark):
    row = spark.sql("select cast(null as string) as a, '' as b, 'Äb' as c, 12L as d")
    found = row.select(record_digest("a", "b", "c", "d"), lower_ascii("c")).first()
    assert tuple(found) == (digest("-0:3:Äb2:12"), "Äb")
