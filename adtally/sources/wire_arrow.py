"""Column-at-a-time encoder: Arrow arrays of log rows to bare wire datums.

Unlike decoding, encoding has a fixed layout per field, so a whole batch can
be encoded one field at a time with vectorised kernels: numpy computes the
zigzag varints of an int or long column, Arrow's element-wise binary join
concatenates the fields of a record, and ``binary_join`` concatenates the
items of an array.  No Python object is built per row.  The result is
byte-identical to :func:`adtally.sources.wire.make_encoder`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.schemas import FLOAT, INT, LONG, STRING, Array, Optional, Record

_EMPTY = pa.scalar(b"", pa.binary())


def _binary_from(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())


def varints(zigzagged: np.ndarray) -> pa.Array:
    """Base-128 varints of unsigned 64-bit values, one binary value each."""
    z = zigzagged.astype(np.uint64, copy=False)
    n = len(z)
    nbytes = np.ones(n, dtype=np.int64)
    for k in range(1, 10):
        nbytes += z >= np.uint64(1 << (7 * k))
    groups = np.empty((n, 10), dtype=np.uint8)
    for k in range(10):
        groups[:, k] = ((z >> np.uint64(7 * k)) & np.uint64(0x7F)).astype(np.uint8)
    cont = np.arange(10)[None, :] < (nbytes[:, None] - 1)
    groups |= (cont * 0x80).astype(np.uint8)
    keep = np.arange(10)[None, :] < nbytes[:, None]
    return _binary_from(groups[keep], nbytes)


def _zigzag(values: np.ndarray, bits: int) -> np.ndarray:
    v = values.astype(np.int64)
    if bits == 64:
        return ((v << 1) ^ (v >> 63)).view(np.uint64)
    return (((v << 1) ^ (v >> 31)) & 0xFFFFFFFF).astype(np.uint64)


def _numbers(arr: pa.Array, dtype) -> np.ndarray:
    return np.asarray(arr.fill_null(0).to_numpy(zero_copy_only=False), dtype=dtype)


def _constant(value: bytes, n: int) -> pa.Array:
    return pa.repeat(pa.scalar(value, pa.binary()), n)


def _join(parts) -> pa.Array:
    if len(parts) == 1:
        return parts[0]
    return pc.binary_join_element_wise(*parts, _EMPTY)


class _Missing:
    """First null required field per row, in wire order."""

    def __init__(self, n: int):
        self.paths = np.full(n, None, dtype=object)
        self.found = np.zeros(n, dtype=bool)

    def mark(self, rows: np.ndarray, path) -> None:
        """Record ``path`` (one name, or one per row) on ``rows`` that have no earlier missing field."""
        rows = rows & ~self.found
        if rows.any():
            self.paths[rows] = path if isinstance(path, str) else path[rows]
            self.found |= rows


def _encode(arr: pa.Array, t, path: str, missing: _Missing) -> pa.Array:
    """Encoded bytes of every row of ``arr``; rows with a missing field get some placeholder bytes."""
    if isinstance(t, Optional):
        nulls = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        inner_missing = _Missing(len(arr))
        inner = _encode(arr, t.inner, path, inner_missing)
        missing.mark(~nulls & inner_missing.found, inner_missing.paths)
        tagged = _join([_constant(b"\x02", len(arr)), inner])
        return pc.if_else(pa.array(nulls), _constant(b"\x00", len(arr)), tagged)

    nulls = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool) if arr.null_count else None
    if nulls is not None:
        missing.mark(nulls, path)

    if isinstance(t, Record):
        children = arr.flatten()
        parts = [
            _encode(child, ft, f"{path}.{name}" if path else name, missing)
            for child, (name, ft) in zip(children, t.fields)
        ]
        return _join(parts)

    if isinstance(t, Array):
        offsets = np.asarray(arr.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)
        values = arr.values
        item_missing = _Missing(len(values))
        items = _encode(values, t.item, path + "[]", item_missing)
        for item in np.flatnonzero(item_missing.found):  # in order, so the first bad item wins
            owner = int(np.searchsorted(offsets, item, side="right")) - 1
            if 0 <= owner < len(arr) and (nulls is None or not nulls[owner]):
                one = np.zeros(len(arr), dtype=bool)
                one[owner] = True
                missing.mark(one, item_missing.paths[item])
        rebased = offsets - offsets[0]
        window = items.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
        lists = pa.ListArray.from_arrays(pa.array(rebased, pa.int32()), window)
        joined = pc.binary_join(lists, _EMPTY)
        counts = np.diff(offsets)
        body = _join([varints(_zigzag(counts, 64)), joined, _constant(b"\x00", len(arr))])
        return pc.if_else(pa.array(counts > 0), body, _constant(b"\x00", len(arr)))

    if t == LONG:
        return varints(_zigzag(_numbers(arr, np.int64), 64))
    if t == INT:
        return varints(_zigzag(_numbers(arr, np.int64), 32))
    if t == FLOAT:
        data = _numbers(arr, np.float32).astype("<f4").view(np.uint8)
        return _binary_from(data, np.full(len(arr), 4, dtype=np.int64))
    if t == STRING:
        raw = arr.cast(pa.binary()).fill_null(b"")
        lengths = np.asarray(pc.binary_length(raw).to_numpy(zero_copy_only=False), dtype=np.int64)
        return _join([varints(_zigzag(lengths, 64)), raw])
    raise TypeError(f"unknown wire type {t!r}")


def encode_batch(rows: pa.StructArray, record: Record):
    """``(values, missing)`` for a struct array of rows in the record's field order.

    ``values`` holds each row's datum, null where a required field is null;
    ``missing`` names that first null required field, else null.
    """
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    missing = _Missing(len(rows))
    encoded = _encode(rows, record, "", missing)
    values = pc.if_else(pa.array(missing.found), pa.scalar(None, pa.binary()), encoded)
    return values, pa.array(missing.paths.tolist(), pa.string())
