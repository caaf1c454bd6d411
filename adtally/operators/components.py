"""Connected components of links, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(pairs: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, as a table of its own so that a hot node's join can be split."""
    return pairs.groupBy("a").agg(F.min("b").alias("m"))


def _step(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours, then its smaller ones, on the smallest it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest(both)
    large = (
        both.join(low, "a").where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).where("a != b").distinct()
    )
    low = _lowest(large)
    return (
        large.join(low, "a")
        .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        .select("l.a", "l.b").where("a != b").distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, its larger node first, without those from a node to itself."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _merges(links: DataFrame) -> DataFrame:
    """``node, low``: the smallest among each node and those it links to."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("low"))
    return ends.groupBy("node").agg(F.min("low").alias("low"))


def _merged(links: DataFrame, merges: DataFrame) -> DataFrame:
    """The links that are left between nodes once each is merged into its ``low``."""
    a, b = (merges.select(F.col("node").alias(end), F.col("low").alias(f"{end}_low")) for end in "ab")
    return _ordered(links.join(a, "a").join(b, "b").select(F.col("a_low").alias("a"), F.col("b_low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links(a, b)``; a component is named by its smallest node.

    Each round merges every node into the smallest it links to.  That settles
    most components at once, so later rounds handle only the few links left
    between merged nodes.  What two rounds leave are chains as a rule, which
    merging alone would follow node by node, so they are shortened first.  The
    tables of each round are written to the checkpoint folder, so a lost
    executor costs one round at most.
    Links from a node to itself and links with a null end join nothing.
    """
    links = _ordered(links).checkpoint()
    rounds = [_merges(links).checkpoint()]
    while not (links := _merged(links, rounds[-1]).checkpoint()).isEmpty():
        if len(rounds) > 1:
            links = _step(links).checkpoint()
        rounds.append(_merges(links).checkpoint())
    found = rounds.pop().select("node", F.col("low").alias("component"))
    for merges in reversed(rounds):
        above = found.withColumnRenamed("node", "low")
        found = merges.join(above, "low", "left").select("node", F.coalesce("component", "low").alias("component"))
    return found
