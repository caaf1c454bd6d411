"""SimHash groups, embedding links and nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adtally.llm import embedding_links, one_bit_search, simhash
from adtally.operators.components import connected_components


def groups(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    found = ids.copy()
    while True:
        low = np.array([found[row].min() for row in near])
        if (low == found).all():
            return found
        found = low


def test_components_of_a_long_chain_and_a_star(spark):
    links = spark.range(300).selectExpr("id + 1 as a", "id as b").union(spark.range(1001, 1500).selectExpr("id as a", "1000L as b"))
    found = connected_components(links).groupBy("component").count().collect()
    assert sorted(map(tuple, found)) == [(0, 301), (1000, 500)]
    assert connected_components(links.where("a < 0")).count() == 0


def test_fingerprints_follow_the_bits_of_most_shingles():
    text = " ".join(f"Word{n % 7}" for n in range(50))
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42) for n in range(48)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 48)
    assert simhash.fingerprint(text.encode()) % 2**64 == expected
    assert simhash.fingerprint(b"One") % 2**64 == xxhash.xxh64_intdigest(b"one", 42)


@pytest.mark.parametrize("shard_rows", [4096, 16])  # 16: shards are cut into parts
def test_links_within_the_distance_and_no_others(spark, shard_rows):
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**63, 60, dtype=np.uint64)[rng.integers(0, 60, 400)]
    for _ in range(3):
        codes ^= np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)
    codes = np.unique(codes)
    nodes = spark.createDataFrame([(n, int(c)) for n, c in enumerate(codes.view(np.int64))], "node long, fingerprint long")
    found = dict(map(tuple, connected_components(simhash.shard_links(nodes, 3, shard_rows)).collect()))
    expected = groups(np.bitwise_count(codes[:, None] ^ codes) <= 3, np.arange(len(codes)))
    assert [found.get(n, n) for n in range(len(codes))] == expected.tolist()


def test_rows_with_a_repeated_id_are_documents_of_their_own(spark):
    given = [(1, "a b c"), (5, "a b c"), (5, "x y z"), (9, "x y z"), (None, "x y z"), (None, "no id")]
    found = simhash.near_duplicates(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (1, 1), (5, 1), (5, 5), (9, 5)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, exact copies, scaled copies and unusable vectors."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 24))
    points = centres[rng.integers(0, 150, 2500)] + rng.normal(size=(2500, 24)) * rng.choice([0.05, 0.2], (2500, 1))
    points[100:140] = points[100]
    points[140] = 3 * points[100]
    rows = [(n, p.tolist(), "x") for n, p in enumerate(points)]
    bad = [None, [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [], [1.0, 2.0]]
    rows += [(5000 + n, v, "x") for n, v in enumerate(bad)] + [rows[7], (None, rows[8][1], "x")]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")


def test_links_of_vectors(vectors, monkeypatch):
    points, table = vectors
    monkeypatch.setattr(embedding_links, "CELL_ROWS", 50)  # several cells for few vectors
    units = points / np.linalg.norm(points, axis=1)[:, None]
    near = units @ units.T >= 0.95
    found = {r.id: r for r in embedding_links.linked_vectors(table, measured=False).collect()}
    assert [found[n].n_links for n in range(2500)] == (near.sum(1) - 1).tolist()
    assert [found[n].component_id for n in range(2500)] == groups(near, np.arange(2500)).tolist()
    assert all((found[n].n_links, found[n].component_id) == (0, n) for n in range(5000, 5007))
    assert embedding_links.linked_vectors(table.limit(0)).count() == 0


def test_all_links_of_long_vectors_with_few_effective_dimensions(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL_ROWS", 50)  # several cells for few vectors
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 5)) @ rng.normal(size=(5, 256))
    units = points / np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([(n, p.tolist()) for n, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {r.id: r.n_links for r in embedding_links.linked_vectors(table, measured=False).collect()}
    assert [found[n] for n in range(1500)] == ((units @ units.T >= 0.95).sum(1) - 1).tolist()


@pytest.mark.parametrize("rank", [5, 64])
def test_measured_reach_finds_nearly_all_links_in_fewer_cells(spark, monkeypatch, rank):
    monkeypatch.setattr(embedding_links, "CELL_ROWS", 50)  # several cells for few vectors
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(700, rank))
    points = (centres[rng.integers(0, 700, 3000)] + 0.12 * rng.normal(size=(3000, rank))) @ rng.normal(size=(rank, 64))
    units = points / np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([(n, p.tolist()) for n, p in enumerate(points)], "vec_id long, embedding array<double>")
    links = (units @ units.T >= 0.95).sum() - 3000
    found = embedding_links.linked_vectors(table).agg(F.sum("n_links")).first()[0]
    assert 0.99 * links <= found <= links
    nodes = embedding_links.usable_vectors(table, "vec_id", "embedding").selectExpr("id as node", "1L as copies", "vector")
    visits = [
        embedding_links._assigned(nodes, 64, "<f8", 0.95, measured).agg(F.sum(F.size("cells"))).first()[0] for measured in (True, False)
    ]
    assert visits[0] < visits[1]


def test_nearest_vectors(vectors):
    points, table = vectors
    found = one_bit_search.nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas().sort_values(["query_id", "rank"])
    right = 0
    for query in range(0, 2500, 20):
        scores = (points * points[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort([np.arange(2500), -scores])[:20]
        mine = found[found.query_id == query]
        right += len(set(best) & set(mine.id))
        assert np.allclose(mine.score, scores[mine.id], rtol=0, atol=1e-12) and len(mine) == 20
    assert right >= 0.99 * 20 * 125
    few = table.where("vec_id < 5")
    assert one_bit_search.nearest_vectors(few, few).count() == 20
    assert one_bit_search.nearest_vectors(table.limit(0), table).count() == 0


def test_vectors_of_two_lengths_are_each_compared_with_their_own(spark):
    rng = np.random.default_rng(6)
    long, short = rng.normal(size=(30, 8)), rng.normal(size=(12, 5))
    long[20], short[4] = 2 * long[10], 2 * short[3]
    rows = [(n, p.tolist()) for n, p in enumerate([*long, *short])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    linked = embedding_links.linked_vectors(table, cosine=0.9999).where("n_links > 0").collect()
    assert sorted(map(tuple, linked)) == [(10, 1, 10), (20, 1, 10), (33, 1, 33), (34, 1, 33)]
    found = one_bit_search.nearest_vectors(table, table.where("vec_id in (3, 33)"), count=5).orderBy("query_id", "rank").collect()
    for query, points, first in ((3, long, 0), (33, short, 30)):
        scores = points @ points[query - first]
        scores[query - first] = -np.inf
        assert [r.id for r in found if r.query_id == query] == (np.argsort(-scores)[:5] + first).tolist()
