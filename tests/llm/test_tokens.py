"""Byte-level BPE and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from adtally.llm import packing


def test_documents_go_where_the_sum_of_squares_stays_least():
    packer = packing.SumOfSquaresPacker(window=8)
    piece = lambda size: (1, 0, b"\0" * 4 * size, size)
    assert not list(packer.add(piece(5))) and not list(packer.add(piece(5)))
    assert packer.counts.tolist() == [0, 0, 0, 0, 0, 2, 0, 0, 0]
    assert len(list(packer.add(piece(3)))) == 1  # fills one of the two
    assert not list(packer.add(piece(1)))  # leaves level 5 for level 6 rather than opening a window
    assert packer.counts.tolist() in ([0, 0, 0, 0, 0, 0, 1, 0, 0], [0, 1, 0, 0, 0, 1, 0, 0, 0])
    assert sorted(sum(len(p[2]) // 4 for p in w) for w in packer.close()) in ([2, 4], [2, 4])
