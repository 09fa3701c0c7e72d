"""Vectorised text helpers against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import arrays
from tests.llm.rows import odd_rows

TEXTS = [t for _, t, _ in odd_rows()] + ["ab", "cd", "", "e", " f", "g "]


@pytest.mark.parametrize("most", [1, 50, 1 << 20])
def test_words_do_not_cross_texts(most):
    column = pa.array(["skipped", *TEXTS])[1:]
    got, hashes = [None] * len(TEXTS), {}
    for block in arrays.text_blocks(column, most):
        words = arrays.find_words(block)
        for k in range(block.first, block.last):
            a, b = words.first[k - block.first], words.first[k - block.first + 1]
            got[k] = [block.data[s:e].tobytes() for s, e in zip(words.starts[a:b], words.ends[a:b])]
            for word, h in zip(got[k], words.hashes[a:b]):
                assert hashes.setdefault(word, h) == h
    assert got == [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in TEXTS]
    assert len(set(hashes.values())) == len(hashes)


def test_equal_windows_share_seed_context_and_place():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 1 << 60, 40, dtype=np.uint64)
    texts = [rng.integers(0, 5, n, dtype=np.uint64) for n in (0, 9, 10, 11, 300, 1)]
    texts += [np.concatenate([t[:k], shared, t]) for k, t in enumerate(texts)]
    first = np.cumsum([0, *map(len, texts)])
    values = np.concatenate(texts)
    found = arrays.winnow(values, first, 10, 4)
    windows = {}
    for at, low, high, seed in zip(found.at, found.low, found.high, found.seed):
        for start in range(low, high + 1):
            assert start <= at and at + 4 <= start + 10
            mark = (seed, at - start)
            assert windows.setdefault(values[start:start + 10].tobytes(), mark) == mark
    inside = [s for a, b in zip(first, first[1:]) for s in range(a, b - 9)]
    assert sorted(s for a, b in zip(found.low, found.high) for s in range(a, b + 1)) == inside


def test_ranges_list_every_number():
    numbers, which = arrays.ranges(np.array([3, 9, 20]), np.array([5, 9, 21]))
    assert numbers.tolist() == [3, 4, 5, 9, 20, 21] and which.tolist() == [0, 0, 0, 1, 2, 2]
