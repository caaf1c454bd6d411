"""Near-duplicate embeddings through an inverted multi-index.

Vectors are rotated at random and cut into halves, each with a codebook of its
own; the pairs of codes form a grid of cells.  For a link of cosine c the two
unit vectors lie at most sqrt(2 - 2c) apart.  So each vector visits cells in the
order of its distance to them, by the multi-sequence traversal, until all that
are left lie farther away than a link reaches.  How far that is across a border
between cells is measured on the links of some vectors with the whole table, or
taken as the whole length of a link.  Every pair met this way is then checked by
its exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.components import connected_components
from adtally.llm.arrow_rows import pieces
from adtally.llm.vectors import element_type, matrix, rotation, rows_by_size, usable_vectors
from adtally.sources.tables import read_table

COSINE = 0.95
#: Vectors that the codebooks are fitted on at most.
FIT_ROWS = 8192
#: Vectors compared with the whole table to measure links, and how many of them must have any.
PROBES = 2048
LINKED_PROBES = 50
#: Vectors wanted in a cell, and codes in a half at most.
CELL_ROWS = 800
MAX_CODES = 1024
#: Vectors of a cell that one task compares together.
PART_ROWS = 4096


def codebook(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        for code in np.unique(nearest):
            centres[code] = points[nearest == code].mean(0)
    return centres


def margins(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance from each point to where another centre becomes its nearest."""
    far = np.maximum((points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T, 0)
    own = far.argmin(1)
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2))[own]
    with np.errstate(divide="ignore", invalid="ignore"):
        gap = (far - far.min(1, keepdims=True)) / (2 * apart)
    gap[np.arange(len(points)), own] = 0
    return np.nan_to_num(gap, nan=0.0, posinf=0.0) ** 2


def squared_spans(links: np.ndarray, codes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The most that each link, seen from a point with that code, can reach across a border of its cell, squared."""
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2))[codes]
    along = links @ centres.T - (links * centres[codes]).sum(1)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        return (np.nan_to_num(along / apart, nan=0.0, posinf=0.0, neginf=0.0) ** 2).max(1)


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Pairs of codes by growing sum of their squared margins, while it is within ``reach``."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    x, y = first[a].tolist(), second[b].tolist()
    heap = [(x[0] + y[0], 0, 0)]
    while heap:
        cost, i, j = heapq.heappop(heap)
        if cost > reach:
            return
        yield int(a[i]), int(b[j])
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if not j and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))


def joined_groups(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest position that the links ``a[i] - b[i]`` lead to, for each of ``nodes`` positions."""
    group = np.arange(nodes)
    while True:
        low = np.minimum(group[a], group[b])
        new = group.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _measured_reach(nodes: DataFrame, probes: np.ndarray, books: list[np.ndarray], turned, cosine: float) -> float | None:
    """The farthest that links between ``probes`` and all ``nodes`` reach across borders, squared; None if few have links."""
    half = books[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1024):
            points = turned(batch.column(2))
            near = points @ probes.T
            near[(near < cosine) | (near > 1 - 1e-12)] = np.inf
            longest = near.argmin(1)  # of each vector's links
            rows = np.flatnonzero(np.isfinite(near[np.arange(len(near)), longest]))
            links, span = probes[longest[rows]] - points[rows], np.zeros(len(rows))
            for side, book in zip((slice(half), slice(half, None)), books):
                own = np.argmin((book**2).sum(1) - 2 * points[rows, side] @ book.T, axis=1)
                span += squared_spans(links[:, side], own, book)
            yield pa.RecordBatch.from_arrays([pa.array(longest[rows]), pa.array(span)], ["probe", "span"])

    linked, reach = nodes.mapInArrow(run, "probe long, span double").agg(F.countDistinct("probe"), F.max("span")).first()
    return reach if linked >= LINKED_PROBES else None


def _assigned(nodes: DataFrame, size: int, kind: str, cosine: float, measured: bool) -> DataFrame:
    """``nodes`` with ``cells``: the own cell, then those to visit; of two cells only the lower visits."""
    count = nodes.count()
    codes = int(min(MAX_CODES, max(1, np.sqrt(count / CELL_ROWS))))
    sample = nodes.orderBy(F.xxhash64("vector"), "node").limit(FIT_ROWS).select("vector").toArrow()
    turn, half = rotation(size, 7), (size + 1) // 2

    def turned(column) -> np.ndarray:
        points = matrix(column, kind)
        return points / np.linalg.norm(points, axis=1, keepdims=True) @ turn

    def halves(column) -> list[np.ndarray]:
        points = turned(column)
        return [points[:, :half], points[:, half:]]

    books = [codebook(part, min(codes, len(part))) for part in halves(sample.column(0))]
    reach = 2 - 2 * cosine + 1e-9  # the squared length of the longest link, with room for rounding
    if measured and codes > 1:
        probes = turned(sample.column(0).slice(0, PROBES))
        reach = min(reach, _measured_reach(nodes, probes, books, turned, cosine) or reach)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            both = [margins(part, book) for part, book in zip(halves(batch.column(2)), books)]
            wide, cells = len(books[1]), []
            for first, second in zip(*both):
                own, *more = (i * wide + j for i, j in nearest_cells(first, second, reach))
                cells.append([own, *(c for c in more if c > own)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    return nodes.mapInArrow(run, "node long, copies long, vector binary, cells array<long>")


def _met(table: pa.Table, kind: str, cosine: float) -> pa.Table:
    """Links among the vectors of one cell part: ``a`` has ``n`` links there and belongs with ``b``."""
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    units = matrix(table["vector"].combine_chunks(), kind)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    visits, guest = table["visits"].to_numpy(zero_copy_only=False), table["guest"].to_numpy(zero_copy_only=False)
    members, visitors = np.flatnonzero(~visits), np.flatnonzero(visits)
    links, left, right = np.zeros(len(node), dtype=np.int64), [], []
    for at in range(0, len(visitors), 1024):
        some = visitors[at : at + 1024]
        row, column = np.nonzero(units[some] @ units[members].T >= cosine)
        a, b = some[row], members[column]
        a, b = a[node[a] != node[b]], b[node[a] != node[b]]
        np.add.at(links, a, copies[b])
        np.add.at(links, b[guest[a]], copies[a[guest[a]]])  # vectors of the cell itself visit each other both ways
        group = joined_groups(a, b, len(node)) if len(a) else np.arange(len(node))
        tied = np.flatnonzero(group != np.arange(len(node)))
        left.append(tied)
        right.append(group[tied])
    a, b = np.concatenate([*left, np.flatnonzero(links)]), np.concatenate([*right, np.flatnonzero(links)])
    n = np.concatenate([np.zeros(len(a) - np.count_nonzero(links), dtype=np.int64), links[links > 0]])
    return pa.table({"a": node[a], "b": node[b], "n": n})


def _in_cells(assigned: DataFrame) -> DataFrame:
    """A row for each vector in its cell and in those it visits; crowded cells are cut into parts that meet in pairs."""
    placed = assigned.select(
        "node", "copies", "vector", F.col("cells")[0].alias("own"), F.posexplode(F.concat(F.slice("cells", 1, 1), "cells")).alias("at", "cell")
    ).withColumn("visits", F.col("at") > 0)
    crowded = (
        placed.groupBy("cell").agg(F.count_if(~F.col("visits")).alias("members"), F.count_if("visits").alias("visitors"))
        .where(F.greatest("members", "visitors") > PART_ROWS)
        .select("cell", F.ceil(F.col("members") / PART_ROWS).alias("rows"), F.ceil(F.col("visitors") / PART_ROWS).alias("columns"))
    )
    rows, columns = F.greatest(F.coalesce("rows", F.lit(1)), F.lit(1)), F.greatest(F.coalesce("columns", F.lit(1)), F.lit(1))
    i_own, j_own = (F.pmod(F.xxhash64("node"), parts) for parts in (rows, columns))
    spread = F.when(
        F.col("visits"), F.transform(F.sequence(F.lit(0).cast("long"), rows - 1), lambda i: F.struct(i.alias("i"), j_own.alias("j")))
    ).otherwise(F.transform(F.sequence(F.lit(0).cast("long"), columns - 1), lambda j: F.struct(i_own.alias("i"), j.alias("j"))))
    return placed.join(crowded, "cell", "left").select(
        "node", "copies", "vector", "visits", (F.col("own") != F.col("cell")).alias("guest"), "cell", F.explode(spread).alias("part")
    )


def _links_of_size(usable: DataFrame, size: int, kind: str, cosine: float, measured: bool) -> DataFrame:
    """``id, n_links, component_id`` of vectors that all have ``size`` components."""
    nodes = usable.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).select("node", "copies", "vector").checkpoint()
    assigned = _assigned(nodes, size, kind, cosine, measured).checkpoint()
    met = (
        _in_cells(assigned).groupBy("cell", "part").applyInArrow(lambda table: _met(table, kind, cosine), "a long, b long, n long")
    ).checkpoint()
    labels = (
        nodes.join(met.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
        .join(connected_components(met.select("a", "b")), "node", "left")
        .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
        .checkpoint()
    )
    return usable.join(labels, "vector").select("id", "n_links", "component_id")


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE, measured: bool = True
) -> DataFrame:
    """``id, n_links, component_id`` for each vector of the table.

    Two vectors link if their cosine is at least ``cosine``.  ``n_links`` counts
    the other vectors linked directly; ``component_id`` is the smallest id that
    links lead to, the own included.  With ``measured``, vectors visit cells as far
    as the links of ``PROBES`` vectors reach, which finds nearly all links; without
    it, or if too few of those have links, they visit all cells that could hold
    one, which finds every link.  Vectors of different lengths never link.  Vectors that are null, zero or hold null or non-finite
    components, and rows without an id link with nothing.  Repeated rows (same
    id and vector) count once.  An empty table gives no rows; other columns are
    not read.
    """
    kind = element_type(vectors, vector_col)
    usable = usable_vectors(vectors, id_col, vector_col).distinct().checkpoint()
    found = [_links_of_size(usable.where(F.col("size") == size), size, kind, cosine, measured) for size in rows_by_size(usable)]
    ids = vectors.select(F.col(id_col).cast("long").alias("id")).distinct()
    if not found:
        return ids.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = reduce(DataFrame.union, found)
    alone = ids.join(found.select("id").distinct(), "id", "left_anti")
    return found.union(alone.select("id", F.lit(0).cast("long"), "id"))


def vector_components(vectors: DataFrame) -> DataFrame:
    """Links and component of each vector; the smallest id of a component is kept."""
    return linked_vectors(vectors).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors over the whole ``embeddings`` table."""
    return vector_components(read_table(spark, root, "embeddings"))
