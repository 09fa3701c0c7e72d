"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import random
import re

import pytest

from shoplens.llm.repeated_passages import drop_repeated_passages
from tests.llm.rows import corpus, odd_rows


def brute(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    rank = [float("inf") if i is None else i for i, _, _ in rows]
    first = {}
    for r, w in zip(rank, words):
        for k in range(len(w) - size + 1):
            key = tuple(w[k:k + size])
            first[key] = min(r, first.get(key, r))
    out = []
    for (i, _, _), r, w in zip(rows, rank, words):
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < r for j in range(size)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def passages():
    """Documents that share passages of all lengths with varied surroundings, some many times."""
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(4000)}"
    shared = [[word() for _ in range(n)] for n in (12, 19, 20, 21, 35, 80)]
    rows = []
    for i in range(120):
        text = []
        for _ in range(rng.randrange(5)):
            piece = rng.choice(shared)
            cut = rng.randrange(6)
            text += piece[cut:] + [word() for _ in range(rng.randrange(12))]
        rows.append((rng.randrange(10_000), " ".join(text), "a"))
    return rows


@pytest.mark.parametrize("rows", [passages(), odd_rows(), []], ids=["passages", "odd", "empty"])
def test_removed_words_match_brute_force(spark, rows):
    got = drop_repeated_passages(corpus(spark, rows), passage=20, seed=6).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=str) == brute(rows, 20)
    for r in got:
        assert sum(s.length for s in r.spans) == r.n_removed
        ends = [(s.start, s.start + s.length) for s in r.spans]
        assert all(a[1] < b[0] for a, b in zip(ends, ends[1:]))
