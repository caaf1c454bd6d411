"""Connected components against plain Python over the same links."""

from __future__ import annotations

import random

from adtally.operators import components


def components_of(links) -> dict:
    """Each linked node's smallest companion, by joining sets one link at a time."""
    group = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            joined = group.get(a, {a}) | group.get(b, {b})
            group |= dict.fromkeys(joined, joined)
    return {node: min(members) for node, members in group.items()}


def found(spark, links, kind="string"):
    rows = components.connected_components(spark.createDataFrame(links, f"a {kind}, b {kind}")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_random_links_of_every_density(spark):
    rng = random.Random(5)
    links = [(top + rng.randrange(60), top + rng.randrange(60)) for top in range(0, 600, 60) for _ in range(5 + top // 10)]
    assert found(spark, links, "long") == components_of(links)


def test_null_repeated_and_self_links(spark):
    links = [("b", "a"), ("a", "b"), ("b", "a"), ("c", "c"), (None, "a"), ("d", None), (None, None), ("", "e"), ("b", "b")]
    assert found(spark, links) == {"a": "a", "b": "a", "": "", "e": ""}
    assert found(spark, [("c", "c"), (None, "a")]) == {}


def test_stars_around_their_smallest_node_take_one_round(spark, monkeypatch):
    steps, step = [], components._step
    monkeypatch.setattr(components, "_step", lambda links: steps.append(1) or step(links))
    links = [(f"{hub}-{n}", hub) for hub in ("a", "b", "c") for n in range(9)]
    assert found(spark, links) == components_of(links) and not steps
    links += [("x", "a-3"), ("x", "b")]
    assert found(spark, links) == components_of(links) and steps


def test_only_chains_are_shortened(spark, monkeypatch):
    steps, step = [], components._step
    monkeypatch.setattr(components, "_step", lambda links: steps.append(1) or step(links))
    links = [(f"{hub}-{n}", hub) for hub in ("a", "b", "c") for n in range(9)] + [("x", "a"), ("x", "b")]
    assert found(spark, links) == components_of(links) and not steps
    chain = [(n + 1, n) for n in range(40)]
    assert found(spark, chain, "long") == components_of(chain) and 0 < len(steps) < 8
