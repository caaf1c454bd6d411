"""Avro JSON schemas of the wire records, for Spark's native ``from_avro``.

Generated from the same field lists as the Python codec, so the two readers
cannot drift apart.  Optional fields are the union ``["null", T]`` with null
first; no field carries a default, because writer and reader schema are the
same and defaults never apply on read.
"""

from __future__ import annotations

import json

from adtally.schemas import Array, Optional, Record

NAMESPACE = "adtally.wire"


def _type(t, seen: set):
    if isinstance(t, Optional):
        return ["null", _type(t.inner, seen)]
    if isinstance(t, Array):
        return {"type": "array", "items": _type(t.item, seen)}
    if isinstance(t, Record):
        if t.name in seen:
            return f"{NAMESPACE}.{t.name}"
        seen.add(t.name)
        return {
            "type": "record",
            "name": t.name,
            "namespace": NAMESPACE,
            "fields": [{"name": n, "type": _type(ft, seen)} for n, ft in t.fields],
        }
    return t


def avro_schema(record: Record) -> dict:
    """The Avro schema of a record; a record type used twice is referenced by name the second time."""
    return _type(record, set())


def avro_schema_json(record: Record) -> str:
    """The record's Avro schema as compact JSON text, as ``from_avro`` takes it."""
    return json.dumps(avro_schema(record), separators=(",", ":"))
