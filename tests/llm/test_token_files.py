"""Token files against the tokenizer library, and their codec as an exact round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import token_files


@settings(deadline=None)
@given(st.lists(st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1 if bits else 0)), max_size=3_000))
def test_any_ids_come_back(values):
    ids = np.array(values, dtype=np.uint64)
    _, words, large = token_files.encode_ids(ids)
    assert np.array_equal(token_files.decode_ids(words, large), ids)


def test_small_ids_share_words():
    assert len(token_files.encode_ids(np.ones(60, dtype="<u4"))[1]) == 1
    assert len(token_files.encode_ids(np.full(60, 1023, dtype="<u4"))[1]) == 10
    assert token_files.encode_ids(np.array([2**60 - 1, 2**60], dtype=np.uint64))[2].tolist() == [2**60]


def test_a_stretch_is_read_from_its_blocks():
    documents = [np.arange(n, dtype="<u4").tobytes() for n in (5, 3_000, 1)]
    data = token_files.Segment.pack(7, 40, [1, None, -3], documents)
    segment = token_files.Segment(data + token_files.END.encode())
    assert (segment.shard, segment.before, segment.names.to_pylist(), segment.end) == (7, 40, [1, None, -3], len(data) + 8)
    everything = np.frombuffer(b"".join(documents), "<u4")
    for start, stop in ((0, None), (0, 0), (1_023, 1_025), (2_048, 2_049), (3_000, 9_999), (9_999, None)):
        assert np.array_equal(segment.ids(start, stop), everything[start:stop])
