"""The wire codec against vectors written by the Avro Java library, and its rejection rules."""

from __future__ import annotations

import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.schemas import LogType
from adtally.sources.wire import make_decoder, make_encoder, make_validator

# Bare datums encoded by Apache Avro 1.12.1 from the wire layouts; every record has time 1704124800000.
VECTORS = {
    "MEDIABID": "80f086dc9863000000900300000000020000000204c3a91400000000000000000000000000000002000000fa410000"
    "f342000000000000000002040261026200000002ca0100000000000000000000000000000002020002750000000000",
    "DSPBID": "80f086dc9863ca010400000000900300020000000000000000000000",
    "IMPRESSION": "80f086dc9863000090030000021404000100ca010a060000",
    "CLICK": "80f086dc986300009003000002140400000000ca010a060000",
    "WINNOTICE": "80f086dc98639003ca010002140e00",
}


def test_vectors_decode_to_the_written_values():
    imp = make_decoder(LogType.IMPRESSION.record)(bytes.fromhex(VECTORS["IMPRESSION"]))
    assert imp == (1704124800000, None, "", 200, None, "", 1, 10, 2, 0, -1, None, 101, 5, 3, "", "")
    clk = make_decoder(LogType.CLICK.record)(bytes.fromhex(VECTORS["CLICK"]))
    assert clk[10:14] == (0, None, None, 101)
    win = make_decoder(LogType.WINNOTICE.record)(bytes.fromhex(VECTORS["WINNOTICE"]))
    assert win == (1704124800000, 200, 101, "", 1, 10, 7, "")
    dsp = make_decoder(LogType.DSPBID.record)(bytes.fromhex(VECTORS["DSPBID"]))
    assert (dsp[1], dsp[2], dsp[7], dsp[9], dsp[11]) == (101, 2, 200, 1, None)
    media = make_decoder(LogType.MEDIABID.record)(bytes.fromhex(VECTORS["MEDIABID"]))
    request, response = media[8], media[9]
    assert media[4] == 200
    assert (request[1], request[5], request[6]) == (1, "é", 10)
    assert request[22] == (0, 31.25, 121.5)
    assert request[31] == ["a", "b"]
    assert response[0] == 101 and response[16][0] == [(0, "u")]


def test_vectors_reencode_byte_for_byte():
    for name, hexed in VECTORS.items():
        record = LogType[name].record
        raw = bytes.fromhex(hexed)
        value, missing = make_encoder(record)(make_decoder(record)(raw))
        assert missing is None and value == raw, name


def test_rejections_and_acceptances():
    for name, hexed in VECTORS.items():
        record = LogType[name].record
        raw = bytes.fromhex(hexed)
        check = make_validator(record)
        decode = make_decoder(record)
        assert not check(None) and decode(None) is None
        assert not check(b"") and decode(b"") is None
        assert not check(raw[:-1]) and decode(raw[:-1]) is None, name
        assert check(raw + b"\x07\x01") and decode(raw + b"\x07\x01") is not None, name


def test_bad_union_index_and_negative_length():
    record = LogType.IMPRESSION.record
    raw = bytearray.fromhex(VECTORS["IMPRESSION"])
    # ua (field 2) is optional: index 0 is the byte after the 6-byte time varint.
    bad_union = bytes(raw[:6] + b"\x04" + raw[7:])
    assert make_decoder(record)(bad_union) is None
    # ip (field 3) is a required string: length -1 (zigzag 0x01) is negative.
    neg_len = bytes(raw[:7] + b"\x01" + raw[8:])
    assert make_decoder(record)(neg_len) is None


def test_negative_block_count_arrays():
    record = LogType.MEDIABID.record
    raw = bytes.fromhex(VECTORS["MEDIABID"])
    # tags ["a","b"] are one block: count 2 (0x04), "a", "b", end 0.  Rewrite as count -2 then its byte size 4.
    block = bytes.fromhex("0402610262") + b"\x00"
    assert raw.count(block) == 1
    alt = raw.replace(block, bytes.fromhex("03") + bytes.fromhex("08") + bytes.fromhex("02610262") + b"\x00")
    assert make_decoder(record)(alt)[8][31] == ["a", "b"]


def _i32():
    return st.integers(-(2**31), 2**31 - 1)


def _i64():
    return st.integers(-(2**63), 2**63 - 1)


_text = st.text(max_size=20)


@settings(max_examples=200, deadline=None)
@given(
    st.tuples(
        _i64(), st.none() | _text, _text, _i32(), st.none() | _text, _text, _i64(), _i64(), _i64(), _i64(),
        _i32(), st.none() | _text, st.none() | _text, _i64(), _i32(), _i32(), _text, _text,
    )
)
def test_click_round_trip(row):
    record = LogType.CLICK.record
    value, missing = make_encoder(record)(row)
    assert missing is None
    assert make_decoder(record)(value) == row


@settings(max_examples=100, deadline=None)
@given(st.binary(max_size=64))
def test_random_bytes_never_raise(raw):
    for lt in LogType:
        make_decoder(lt.record)(raw)
        make_validator(lt.record)(raw)


def test_missing_required_field_is_reported():
    record = LogType.WINNOTICE.record
    value, missing = make_encoder(record)((1, None, 101, "x", 1, 10, 7, "loc"))
    assert value is None and missing == "status"


def test_floats_are_little_endian():
    assert struct.pack("<f", 31.25) == bytes.fromhex("0000fa41")


def test_avro_json_schemas_name_every_field_in_wire_order():
    import json

    from adtally.sources.avro_json import avro_schema_json

    for lt in LogType:
        schema = json.loads(avro_schema_json(lt.record))
        assert [f["name"] for f in schema["fields"]] == lt.record.names
    media = json.loads(avro_schema_json(LogType.MEDIABID.record))
    response = [f for f in media["fields"] if f["name"] == "response"][0]["type"]
    assert response[0] == "null" and response[1]["name"] == "MediaResponse"
    dsp = json.loads(avro_schema_json(LogType.DSPBID.record))
    monitor = [f for f in dsp["fields"] if f["name"] == "response"][0]["type"][1]["fields"][-1]
    assert monitor["type"]["name"] == "Monitor"


def test_native_engine_is_absent_here_so_auto_uses_python(spark):
    from adtally.sources.decode import decode_log, native_avro_available

    assert native_avro_available(spark) is False
    df = spark.createDataFrame(
        [(0, 0, bytes.fromhex(VECTORS["WINNOTICE"]))], "kafka_partition int, kafka_offset long, value binary"
    )
    assert decode_log(df, LogType.WINNOTICE, ["price"]).first().price == 7


def test_column_encoder_equals_row_encoder_on_whole_tables(odd):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.arrow_values import to_values
    from adtally.sources.wire_arrow import encode_batch

    for lt in LogType:
        table = pq.read_table(os.path.join(odd, f"{lt.table}.parquet")).select(lt.record.names).combine_chunks()
        rows = pa.StructArray.from_arrays([c.chunk(0) for c in table.columns], names=table.column_names)
        values, missing = encode_batch(rows, lt.record)
        expected = [make_encoder(lt.record)(r) for r in to_values(rows)]
        assert values.to_pylist() == [v for v, _ in expected], lt
        assert missing.to_pylist() == [m for _, m in expected], lt
        assert any(m is not None for _, m in expected) or lt is LogType.CLICK


def test_column_encoder_on_slices_and_odd_values():
    import pyarrow as pa

    from adtally.sources.wire_arrow import encode_batch

    record = LogType.MEDIABID.record
    raw = bytes.fromhex(VECTORS["MEDIABID"])
    row = make_decoder(record)(raw)
    # Made-up extremes: largest and smallest longs, empty and null arrays, a null required array item.
    extreme = (2**63 - 1,) + row[1:4] + (-(2**31),) + row[5:8] + (row[8][:31] + ([], 0, 0),) + (None,)
    bad_item = row[:8] + (row[8][:31] + (["x", None], 0, 0),) + row[9:]
    from adtally.sources.decode import decoded_fields
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql import types as T

    st = to_arrow_type(T.StructType(decoded_fields(record)))
    arr = pa.array([row, extreme, bad_item, row], type=st).slice(1, 3)
    values, missing = encode_batch(arr, record)
    expected = [make_encoder(record)(r) for r in (extreme, bad_item, row)]
    assert values.to_pylist() == [v for v, _ in expected]
    assert missing.to_pylist() == [None, "request.tags[]", None]
