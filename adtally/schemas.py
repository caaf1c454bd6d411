"""Wire schemas of the five exchange logs and their Spark equivalents.

Every message on a log topic is one bare binary Avro datum of a fixed record
schema: no container header, no registry prefix, writer schema equal to reader
schema.  The field lists below are that wire layout, in wire order.  They are
the single source for the Spark ``StructType`` of each log, the reader and
writer in :mod:`adtally.sources.wire`, the column-wise encoder in
:mod:`adtally.sources.wire_arrow` and the Avro schemas handed to native
``from_avro`` (:mod:`adtally.sources.avro_json`).

A type is one of the primitive names ``"int"``, ``"long"``, ``"float"``,
``"string"``; a :class:`Record`; ``Array(t)``; or ``Optional(t)``, the union
``["null", t]`` with null first.
"""

from __future__ import annotations

import enum
from dataclasses import dataclass

from pyspark.sql import types as T

INT, LONG, FLOAT, STRING = "int", "long", "float", "string"


@dataclass(frozen=True)
class Array:
    """An array of ``item``, written as blocks of items ending with a 0 count."""

    item: object


@dataclass(frozen=True)
class Optional:
    """The union ``["null", inner]``: index 0 is null, index 1 is followed by the value."""

    inner: object


@dataclass(frozen=True)
class Record:
    """A named record: its fields are written one after another in this order."""

    name: str
    fields: tuple  # ((field_name, type), ...) in wire order

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    def field_type(self, name: str):
        for n, t in self.fields:
            if n == name:
                return t
        raise KeyError(f"{self.name} has no field {name!r}")


def _record(name: str, spec: str) -> Record:
    """Build a record from ``"name:type name:type? ..."``; ``?`` marks an optional field."""
    fields = []
    for token in spec.split():
        fname, ftype = token.split(":")
        optional = ftype.endswith("?")
        ftype = ftype.rstrip("?")
        if ftype.startswith("array<"):
            inner = ftype[len("array<"):-1]
            t = Array(_NAMED.get(inner, inner))
        else:
            t = _NAMED.get(ftype, ftype)
        fields.append((fname, Optional(t) if optional else t))
    rec = Record(name, tuple(fields))
    _NAMED[name] = rec
    return rec


_NAMED: dict[str, object] = {}

# Wire layouts of the exchange's records, in field order.  "?" marks an
# optional field (union of null and the type, null first).
GEO = _record("Geo", "type:int lat:float lon:float")
TRACK = _record("Track", "startdelay:int url:string")
MONITOR = _record(
    "Monitor",
    "impurl:array<Track>? clkurl:array<string>? securl:array<string>? exptime:int exts:array<string>?",
)
MEDIA_REQUEST = _record(
    "MediaRequest",
    "bid:string? mediaid:long category:int type:int bundle:string? name:string? adspaceid:long "
    "adspacekey:string adtype:int w:int h:int did:string? didmd5:string? dpid:string? "
    "dpidmd5:string? mac:string? macmd5:string? ifa:string? carrier:int connectiontype:int "
    "devicetype:int dealid:string? geo:Geo? os:int osv:string? ip:string ua:string? make:string? "
    "model:string? cell:string? cellmd5:string? tags:array<string>? test:int bidfloor:int",
)
MEDIA_RESPONSE = _record(
    "MediaResponse",
    "dspid:long cid:string? crid:string? brand:string? layout:int price:int icon:string? "
    "cover:string? title:string? desc:string? content:string? duration:int adm:array<string>? "
    "dealid:string? lpgurl:string? acttype:int monitor:Monitor",
)
MEDIA_BID = _record(
    "MediaBid",
    "time:long ua:string? ip:string impid:string status:int bidfloor:int bidtype:int "
    "location:string request:MediaRequest response:MediaResponse?",
)
DSP_REQUEST = _record(
    "DSPRequest",
    "id:string? impid:string adtype:int layout:int tagid:string dealid:string? test:int "
    "bidfloor:int bidtype:int tmax:int",
)
DSP_RESPONSE = _record(
    "DSPResponse",
    "id:string? bidid:string? impid:string adid:string? cid:string? crid:string? brand:string? "
    "price:int nurl:string? icon:string? cover:string? title:string? desc:string? "
    "content:string? duration:int adm:array<string>? dealid:string? lpgurl:string? acttype:int "
    "monitor:Monitor",
)
DSP_BID = _record(
    "DSPBid",
    "time:long dspid:long policyid:long deliverytype:int mediaid:long adspaceid:long "
    "location:string status:int executetime:int winner:int request:DSPRequest "
    "response:DSPResponse?",
)
IMPRESSION_TRACK = _record(
    "ImpressionTrack",
    "time:long ua:string? ip:string status:int bid:string? impid:string mediaid:long "
    "adspaceid:long policyid:long bidtime:long invalid:int ext:string? dspid:long income:int "
    "cost:int location:string cid:string",
)
CLICK_TRACK = _record(
    "ClickTrack",
    "time:long ua:string? ip:string status:int bid:string? impid:string mediaid:long "
    "adspaceid:long policyid:long bidtime:long invalid:int url:string? ext:string? dspid:long "
    "income:int cost:int location:string cid:string",
)
WIN_NOTICE = _record(
    "WinNotice",
    "time:long status:int dspid:long impid:string mediaid:long adspaceid:long price:int "
    "location:string",
)


class LogType(enum.Enum):
    """The exchange's log kinds: topic, archived table name and wire record."""

    MEDIABID = ("adx.log.mediabid", "media_bids", MEDIA_BID)
    DSPBID = ("adx.log.dspbid", "dsp_bids", DSP_BID)
    IMPRESSION = ("adx.log.impression", "impression_tracks", IMPRESSION_TRACK)
    CLICK = ("adx.log.click", "click_tracks", CLICK_TRACK)
    WINNOTICE = ("adx.log.winnotice", "win_notices", WIN_NOTICE)

    def __init__(self, topic: str, table: str, record: Record):
        self.topic = topic
        self.table = table
        self.record = record

    @classmethod
    def parse(cls, name: str) -> "LogType":
        """Look a log type up by its exact (case-sensitive) name."""
        try:
            return cls[name]
        except KeyError:
            known = ", ".join(m.name for m in cls)
            raise ValueError(f"unknown log type {name!r}; expected one of {known}") from None

    @classmethod
    def for_topic(cls, topic: str) -> "LogType":
        for m in cls:
            if m.topic == topic:
                return m
        raise ValueError(f"no log type reads topic {topic!r}")


_PRIMITIVES = {
    INT: T.IntegerType(),
    LONG: T.LongType(),
    FLOAT: T.FloatType(),
    STRING: T.StringType(),
}


def spark_type(t) -> T.DataType:
    """Spark type of a wire type; optional wrappers become nullability."""
    if isinstance(t, Optional):
        return spark_type(t.inner)
    if isinstance(t, Array):
        return T.ArrayType(spark_type(t.item), True)
    if isinstance(t, Record):
        return T.StructType([T.StructField(n, spark_type(ft), True) for n, ft in t.fields])
    return _PRIMITIVES[t]


def spark_schema(record: Record) -> T.StructType:
    """The Spark schema of a log's rows (every field nullable, as the archived tables are)."""
    return spark_type(record)


# The archived message log: one row per topic message, as a Kafka source yields it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampNTZType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
