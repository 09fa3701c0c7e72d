"""Toxicity: held-out accuracy from document labels, and the sentences found."""

from __future__ import annotations

import random

from shoplens.llm.toxicity import rate
from tests.llm.rows import corpus, odd_rows

# Made up for the test: words that stand for insults.
BAD = ["grumblewort", "snarkfist", "snarkling", "mudwump"]


def test_held_out_documents_and_their_sentences(spark):
    rng = random.Random(8)
    rows, labels, spot = [], [], {}
    for i in range(900):
        said = [" ".join(f"w{rng.randrange(800)}" for _ in range(rng.randrange(3, 12))) + "." for _ in range(rng.randrange(1, 40))]
        if i % 6 == 0:
            k = rng.randrange(len(said))
            said[k] = f"you {rng.choice(BAD)} {said[k]}"
            spot[i] = len(" ".join(said[:k]).encode()) + (k > 0)
        rows.append((i, " ".join(said), "a"))
        labels.append((i, int(i in spot)))
    odd = [(5000 + k, t, s) for k, (_, t, s) in enumerate(odd_rows())]
    labels = spark.createDataFrame([*labels, (None, 1), (5000, None), (7777, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in rate(corpus(spark, rows + odd), labels).collect()}
    assert len(got) == len(rows) + len(odd)
    held = [i for i, _, _ in rows if got[i].held_out]
    assert sum(got[i].predicted == (i in spot) for i in held) >= 0.97 * len(held)
    found = [i for i in spot if got[i].predicted]
    assert sum(spot[i] in [s.start for s in got[i].sentences] for i in found) >= 0.95 * len(found)
    assert got[5000].score == got[5001].score == 0
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in got.values())


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.predicted == 0 for r in rate(corpus(spark, odd_rows()), none).collect())
    assert rate(corpus(spark, []), none).count() == 0
