"""Binary wire format of the log topics: bare Avro datums of a fixed schema.

A message value is one datum read from byte 0 in field order: ints and longs
as zigzag varints, floats as 4 little-endian bytes, strings as a length then
UTF-8 bytes, optional fields as a union index (0 null, 1 value) then the value,
arrays as blocks of ``count`` items ending with a 0 count, where a negative
count is followed by the block's byte size.  Bytes after the datum are ignored.

This module holds the per-value codec only; the Spark jobs that run it over
partitions live in :mod:`adtally.sources.decode`.  The codec is compiled once
per record and field selection into nested closures, so a value is parsed
without any per-field schema lookups.  Fields that are not selected are
walked (Avro is positional) but never materialised.
"""

from __future__ import annotations

import struct

from adtally.schemas import FLOAT, INT, LONG, STRING, Array, Optional, Record

_MASK64 = (1 << 64) - 1
_MASK32 = (1 << 32) - 1


class WireError(ValueError):
    """The bytes are not a datum of the expected record."""


# Errors that mean "unreadable": a malformed or truncated datum.
UNREADABLE = (WireError, IndexError, struct.error)


def _varint(buf: bytes, pos: int, max_bytes: int):
    result = 0
    shift = 0
    limit = 7 * max_bytes
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7
        if shift >= limit:
            raise WireError("varint too long")


def read_long(buf: bytes, pos: int):
    """A zigzag varint long at ``pos``: ``(value, next position)``."""
    b = buf[pos]
    if b < 0x80:  # one-byte varint: most counts, lengths and union indexes
        return (b >> 1) ^ -(b & 1), pos + 1
    raw, pos = _varint(buf, pos, 10)
    raw &= _MASK64
    v = (raw >> 1) ^ -(raw & 1)
    return v, pos


def read_int(buf: bytes, pos: int):
    """A zigzag varint int (at most 5 bytes) at ``pos``: ``(value, next position)``."""
    b = buf[pos]
    if b < 0x80:
        return (b >> 1) ^ -(b & 1), pos + 1
    raw, pos = _varint(buf, pos, 5)
    raw &= _MASK32
    v = (raw >> 1) ^ -(raw & 1)
    return v, pos


def _read_float(buf: bytes, pos: int):
    return struct.unpack_from("<f", buf, pos)[0], pos + 4


def _skip_float(buf: bytes, pos: int):
    if pos + 4 > len(buf):
        raise WireError("truncated float")
    return None, pos + 4


def _string_span(buf: bytes, pos: int):
    b = buf[pos]
    if b < 0x80:
        if b & 1:
            raise WireError("negative length")
        end = pos + 1 + (b >> 1)
        if end > len(buf):
            raise WireError("truncated string")
        return pos + 1, end
    n, pos = read_long(buf, pos)
    if n < 0:
        raise WireError("negative length")
    end = pos + n
    if end > len(buf):
        raise WireError("truncated string")
    return pos, end


def _read_string(buf: bytes, pos: int):
    start, end = _string_span(buf, pos)
    # Invalid UTF-8 is replaced rather than rejected, as Avro's Java reader does.
    return buf[start:end].decode("utf-8", "replace"), end


def _skip_string(buf: bytes, pos: int):
    return None, _string_span(buf, pos)[1]


def _skip_long(buf: bytes, pos: int):
    if buf[pos] < 0x80:
        return None, pos + 1
    return None, _varint(buf, pos, 10)[1]


def _skip_int(buf: bytes, pos: int):
    if buf[pos] < 0x80:
        return None, pos + 1
    return None, _varint(buf, pos, 5)[1]


_READERS = {INT: read_int, LONG: read_long, FLOAT: _read_float, STRING: _read_string}
_SKIPPERS = {INT: _skip_int, LONG: _skip_long, FLOAT: _skip_float, STRING: _skip_string}


def compile_reader(t, select=True):
    """A function ``(buf, pos) -> (value, pos)`` for wire type ``t``.

    ``select`` is ``True`` (build the whole value), ``False`` (walk it and
    return None) or, for records, a dict from field name to a nested
    selection; the reader then returns a tuple of the selected fields only.
    """
    if isinstance(t, Optional):
        inner = compile_reader(t.inner, select)

        def read_optional(buf, pos):
            idx, pos = read_long(buf, pos)
            if idx == 0:
                return None, pos
            if idx == 1:
                return inner(buf, pos)
            raise WireError("bad union index")

        return read_optional

    if isinstance(t, Array):
        item = compile_reader(t.item, select)
        keep = select is not False

        def read_array(buf, pos):
            out = [] if keep else None
            while True:
                n, pos = read_long(buf, pos)
                if n == 0:
                    return out, pos
                if n < 0:
                    n = -n
                    _, pos = read_long(buf, pos)  # block size in bytes
                if n > len(buf) - pos:  # every item takes at least one byte
                    raise WireError("array count beyond payload")
                for _ in range(n):
                    v, pos = item(buf, pos)
                    if keep:
                        out.append(v)

        return read_array

    if isinstance(t, Record):
        if select is True:
            select = {n: True for n in t.names}
        elif select is False:
            select = {}
        steps = [(compile_reader(ft, select.get(n, False)), n in select) for n, ft in t.fields]
        if not select:

            def skip_record(buf, pos):
                for fn, _ in steps:
                    _, pos = fn(buf, pos)
                return None, pos

            return skip_record

        def read_record(buf, pos):
            vals = []
            for fn, keep in steps:
                v, pos = fn(buf, pos)
                if keep:
                    vals.append(v)
            return tuple(vals), pos

        return read_record

    return _READERS[t] if select is not False else _SKIPPERS[t]


def selection_from_paths(record: Record, paths) -> dict:
    """Turn field paths such as ``["time", "request.mediaid"]`` into a reader selection."""
    if paths is None:
        return {n: True for n in record.names}
    sel: dict = {}
    for p in paths:
        head, _, rest = p.partition(".")
        record.field_type(head)  # raises on unknown fields
        if not rest:
            sel[head] = True
            continue
        sub = sel.get(head)
        if sub is True:
            continue
        ft = record.field_type(head)
        ft = ft.inner if isinstance(ft, Optional) else ft
        if not isinstance(ft, Record):
            raise ValueError(f"{head} is not a record")
        nested = selection_from_paths(ft, [rest])
        if isinstance(sub, dict):
            for k, v in nested.items():
                sub[k] = True if v is True or sub.get(k) is True else {**(sub.get(k) or {}), **v}
        else:
            sel[head] = nested
    # Keep the record's own field order.
    return {n: sel[n] for n in record.names if n in sel}


def make_decoder(record: Record, paths=None):
    """``decode(value) -> tuple | None``: the selected fields, or None when unreadable."""
    read = compile_reader(record, selection_from_paths(record, paths))

    def decode(value):
        if not value:
            return None
        try:
            return read(value, 0)[0]
        except UNREADABLE:
            return None

    return decode


def make_validator(record: Record):
    """``check(value) -> bool``: whether the value is one complete datum, without building it."""
    walk = compile_reader(record, False)

    def check(value):
        if not value:
            return False
        try:
            walk(value, 0)
            return True
        except UNREADABLE:
            return False

    return check


# ---------------------------------------------------------------- encoding


class MissingField(ValueError):
    """A required field is null, so the row has no datum."""

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


def _write_varint(out: bytearray, u: int):
    while u > 0x7F:
        out.append((u & 0x7F) | 0x80)
        u >>= 7
    out.append(u)


def _write_long(out: bytearray, v: int):
    _write_varint(out, ((v << 1) ^ (v >> 63)) & _MASK64)


def _write_int(out: bytearray, v: int):
    _write_varint(out, ((v << 1) ^ (v >> 31)) & _MASK32)


def _write_float(out: bytearray, v: float):
    out += struct.pack("<f", v)


def _write_string(out: bytearray, v: str):
    b = v.encode("utf-8")
    _write_long(out, len(b))
    out += b


_WRITERS = {INT: _write_int, LONG: _write_long, FLOAT: _write_float, STRING: _write_string}


def compile_writer(t, path: str = ""):
    """A function ``(out, value)`` appending the datum of ``value`` (tuples in field order for records)."""
    if isinstance(t, Optional):
        inner = compile_writer(t.inner, path)

        def write_optional(out, v):
            if v is None:
                out.append(0)  # zigzag(0)
            else:
                out.append(2)  # zigzag(1)
                inner(out, v)

        return write_optional

    if isinstance(t, Array):
        item = compile_writer(t.item, path + "[]")

        def write_array(out, v):
            if v is None:
                raise MissingField(path)
            if len(v):
                _write_long(out, len(v))
                for x in v:
                    item(out, x)
            out.append(0)

        return write_array

    if isinstance(t, Record):
        steps = [compile_writer(ft, f"{path}.{n}" if path else n) for n, ft in t.fields]

        def write_record(out, v):
            if v is None:
                raise MissingField(path)
            for fn, x in zip(steps, v):
                fn(out, x)

        return write_record

    prim = _WRITERS[t]

    def write_required(out, v):
        if v is None:
            raise MissingField(path)
        prim(out, v)

    return write_required


def make_encoder(record: Record):
    """``encode(row) -> (bytes | None, first missing required field | None)``; ``row`` is a tuple in field order."""
    write = compile_writer(record)

    def encode(row):
        out = bytearray()
        try:
            write(out, row)
        except MissingField as e:
            return None, e.path
        return bytes(out), None

    return encode
