"""Spelling variants against a comparison of all words; the misspelled words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from shoplens.llm import spelling
from shoplens.llm.spelling import variant_groups, words_of


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(words, least=5, times=5):
    n = {w: k for w, k in Counter(w for w in words if w).items() if k >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def found(spark, words):
    rows = spark.createDataFrame([(w, 1, "x", "y") for w in words], "word string, n int, own string, root string")
    return sorted(tuple(r) for r in variant_groups(rows).collect())


def misspelled(rng, word):
    k = rng.randrange(len(word) + 1)
    return word[:k] + rng.choice(["", "a", "b", "é", "ÿ"]) + word[k + rng.choice([0, 1]):]


def test_neighbours_and_roots_match_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcé") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    base += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "abababab", "babababa", "international", "internationals"]
    words = []
    for word in base:
        words += [word] * rng.choice([5, 30, 150, 900])
        for _ in range(3):
            near = misspelled(rng, word)
            words += [near] * rng.choice([4, 5, 25]) + [misspelled(rng, near)] * 5 if near else []
    assert found(spark, words) == expected(words)


def test_long_words_nulls_and_no_rows(spark):
    long = "xyz" * 20_000
    words = [long] * 30 + [long[:70] + long[71:]] * 5 + [None, ""] * 9 + ["lonely"] * 5
    assert found(spark, words) == expected(words)
    assert found(spark, []) == [] == found(spark, ["rare"])


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straße STRASSEN don't À-la-CARTE abcdefÿ1ghijklm", "", None, "Ünïcode " * 50_000]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    got = Counter(r.word for r in words_of(docs).collect())
    want = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in w)
                   for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    assert got == want


def test_first_letters_are_not_all_tried(spark, monkeypatch):
    # Made-up words that differ in many places: an edit of the first letters must not be tried against every branch.
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("abcdefghij") for _ in range(10)) for _ in range(2000)})
    sizes, keep = [], spelling.stored

    def counted(df, purpose):
        kept = keep(df, purpose)
        if purpose == "frontier":
            sizes.append(kept.count())
        return kept
    monkeypatch.setattr(spelling, "stored", counted)
    rows = spark.createDataFrame(list(enumerate(words)), "own bigint, word string")
    assert sorted(map(tuple, spelling.neighbours(rows).collect())) == sorted(
        (i, j) for i, a in enumerate(words) for j, b in enumerate(words) if a[:5] == b[:5] or a[5:] == b[5:] if one_edit(a, b))
    assert max(sizes) < 4 * len(words)
