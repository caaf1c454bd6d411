"""Arrow arrays to plain Python values, column by column, for comparing encoders.

``Array.to_pylist()`` builds a dict per struct value, which dominates the cost
of the codec on nested records.  Converting each leaf column once and zipping
the children into tuples (field order) is several times faster.
"""

from __future__ import annotations

import pyarrow as pa


def to_values(arr) -> list:
    """Python values of an Arrow array: tuples for structs, lists for lists, None for nulls."""
    if isinstance(arr, pa.ChunkedArray):
        out = []
        for chunk in arr.chunks:
            out.extend(to_values(chunk))
        return out
    t = arr.type
    if pa.types.is_struct(t):
        children = [to_values(c) for c in arr.flatten()]
        rows = list(zip(*children)) if children else [()] * len(arr)
        if arr.null_count:
            valid = arr.is_valid().to_pylist()
            rows = [r if ok else None for r, ok in zip(rows, valid)]
        return rows
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        offsets = arr.offsets.to_pylist()
        values = to_values(arr.values)
        rows = [values[offsets[i] : offsets[i + 1]] for i in range(len(arr))]
        if arr.null_count:
            valid = arr.is_valid().to_pylist()
            rows = [r if ok else None for r, ok in zip(rows, valid)]
        return rows
    return arr.to_pylist()
