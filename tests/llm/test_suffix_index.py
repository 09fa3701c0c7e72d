"""Repeated byte strings against a brute-force search over all strings."""

from __future__ import annotations

import random

import pytest

from shoplens.llm.suffix_index import drop_repeated_strings
from tests.llm.rows import corpus, odd_rows


def brute(rows, size):
    texts = {i: (t or "").encode() for i, t, _ in rows}
    last = float("inf")
    first = {}
    for i in sorted(texts, key=lambda i: last if i is None else i):
        for k in range(len(texts[i]) - size + 1):
            first.setdefault(texts[i][k:k + size], (i, k))
    out = []
    for i, text in texts.items():
        gone = bytearray(len(text) + 1)
        for k in range(len(text) - size + 1):
            if first[text[k:k + size]] != (i, k):
                gone[k:k + size] = b"\1" * size
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(text)))
        out.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


def shared_strings():
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    pieces = [letters(n) for n in (10, 28, 30, 31, 45, 150)] + ["x" * 80]
    return [(i, "".join(rng.choice(pieces)[rng.randrange(5):] + letters(rng.randrange(20)) for _ in range(rng.randrange(6))), "a")
            for i in rng.sample(range(9999), 100)]


@pytest.mark.parametrize("rows", [shared_strings(), odd_rows(), []], ids=["shared", "odd", "empty"])
def test_removed_bytes_match_brute_force(spark, rows):
    got = drop_repeated_strings(corpus(spark, rows), least=30, seed=8).collect()
    assert len(got) == len(rows)
    once = {r.doc_id: (r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got}
    assert sorted(once.values(), key=str) == brute(rows, 30)


def test_long_strings_are_removed_whole(spark):
    rng = random.Random(3)
    shared = "".join(rng.choices("abcdefgh ", k=1500))
    rows = [(i, shared, "a") for i in range(12)] + [(50, "x" + shared[:399], "a"), (51, shared[700:1200] + "y", "a")]
    got = drop_repeated_strings(corpus(spark, rows), least=400).collect()
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got]
    assert sorted(found, key=str) == brute(rows, 400)
