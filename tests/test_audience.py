"""Devices, campaign reach and shared audiences against plain Python over the same requests."""

from __future__ import annotations

from collections import defaultdict

import pytest

from adtally.functions.time import local_date
from adtally.plans import audience
from adtally.schemas import LogType
from adtally.sources.tables import read_log

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def identifiers(request) -> list[str]:
    values = {kind: (request[kind] or "").strip(" ").translate(LOWER) for kind in audience.IDENTIFIERS}
    return [f"{kind}:{value}" for kind, value in values.items() if value.strip("0-:")]


def device_of(requests) -> dict[str, str]:
    """Each identifier's device, by joining sets one request at a time."""
    group: dict[str, set[str]] = {}
    for request in requests:
        found = identifiers(request)
        joined = set(found).union(*(group[i] for i in found if i in group))
        group |= dict.fromkeys(joined, joined)
    return {i: min(members, key=str.encode) for i, members in group.items()}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def log(request, spark):
    root = request.getfixturevalue(request.param)
    rows = read_log(spark, root, LogType.MEDIABID).select("status", "request", "response.cid", local_date("time").alias("date")).collect()
    return root, rows, device_of(r.request for r in rows)


def test_identifiers_seen_together_are_one_device(spark, log):
    root, _, known = log
    found = {f"{r.kind}:{r.value}": r.device for r in audience.device_identities(spark, root).collect()}
    assert found == known and len(set(known.values())) < len(known)


def test_reach_counts_every_device_once(spark, log):
    root, rows, known = log
    ads = defaultdict(list)
    for r in rows:
        if r.status == 200 and r.cid and r.date:
            ads[r.cid, r.date].append(next((known[i] for i in identifiers(r.request)), None))
    expected = set()
    for (cid, date), served in ads.items():
        today = set(served) - {None}
        earlier = {d for (c, other), s in ads.items() if c == cid and other < date for d in s} - {None}
        expected.add((cid, date, len(served), len(today), len(today - earlier), len(today | earlier)))
    found = audience.campaign_reach_daily(spark, root).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_ads_without_identifiers_are_looked_up_as_one_row_a_day(spark, sf001, tmp_path, monkeypatch):
    once = read_log(spark, sf001, LogType.MEDIABID)
    once.union(once).write.parquet(f"{tmp_path}/media_bids.parquet")
    looked_up, with_devices = [], audience.with_devices
    monkeypatch.setattr(audience, "with_devices", lambda rows, known: looked_up.append(rows) or with_devices(rows, known))
    audience.campaign_reach_daily(spark, str(tmp_path))
    unknown = looked_up[0].where("identifier is null").select("cid", "date", "ads").collect()
    assert len({(r.cid, r.date) for r in unknown}) == len(unknown) < sum(r.ads for r in unknown)


def test_overlap_of_every_pair_of_media(spark, log):
    root, rows, known = log
    seen = defaultdict(set)
    for r in rows:
        if r.request.mediaid is not None and identifiers(r.request):
            seen[r.request.mediaid].add(known[identifiers(r.request)[0]])
    expected = {
        (a, b, len(seen[a]), len(seen[b]), len(seen[a] & seen[b]), len(seen[a] & seen[b]) / len(seen[a] | seen[b]))
        for a in seen for b in seen if a < b and seen[a] & seen[b]
    }
    found = audience.media_audience_overlap(spark, root).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_identifiers_shown_alone_need_no_join(spark, capsys):
    # Made-up identifiers: a phone seen twice, once by its mac alone, one phone known by a single id, and rows without any.
    shown = [{"did": "B", "mac": "7"}, {"mac": "7"}, {"ifa": "x"}, {"ifa": "X "}, {"did": "0-0", "mac": ""}, {}]
    fields = ", ".join(f"{kind}: string" for kind in audience.IDENTIFIERS)
    rows = [({kind: ids.get(kind) for kind in audience.IDENTIFIERS},) for ids in shown]
    found = audience.devices(spark.createDataFrame(rows, f"request struct<{fields}>"))
    assert sorted(map(tuple, found.collect())) == [("did:b", "did:b"), ("ifa:x", "ifa:x"), ("mac:7", "did:b")]
    capsys.readouterr()
    found.explain()
    assert "Join" not in capsys.readouterr().out
