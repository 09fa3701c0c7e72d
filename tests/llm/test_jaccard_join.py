"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shoplens.llm import jaccard_join
from tests.llm.rows import corpus, odd_rows


def brute(rows, size, percent):
    sets = {}
    for i, text, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets.items())


def edited(seed, sizes, copies):
    """Texts of all lengths with copies of which a few words were changed, added or dropped."""
    rng = random.Random(seed)
    rows = []
    for n in sizes:
        text = [f"w{rng.randrange(3000)}" for _ in range(n)]
        for _ in range(copies):
            new = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 3, n // 20])):
                at = rng.randrange(len(new))
                new[at:at + rng.randrange(2)] = [f"W{rng.randrange(3000)}"] * rng.randrange(2)
                new = new or ["last"]
            rows.append((rng.randrange(1 << 40), " ".join(new), "a"))
    return rows


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (3, 70), (2, 60), (3, 50)])
def test_groups_match_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard_join, "REGION_BLOCK", 8)   # the larger regions take several blocks
    rows = edited(1, [1, 2, 3, 5, 9, 10, 11, 12, 13, 14, 20, 21, 22, 40, 90, 200, 700], 12)
    rows += [r for r in dict((r[0], r) for r in odd_rows()).values() if r[0] is not None]
    got = jaccard_join.near_copies(corpus(spark, rows), size, percent).collect()
    assert sorted(map(tuple, got)) == brute(rows, size, percent)


def test_only_the_first_of_equal_sets_is_cut_into_parts(spark, monkeypatch):
    sent, dealt = [], jaccard_join.shards.dealt
    monkeypatch.setattr(jaccard_join.shards, "dealt", lambda packed: sent.append(packed) or dealt(packed))
    text = " ".join(f"w{k}" for k in range(100))
    got = jaccard_join.near_copies(corpus(spark, [(k, text, "a") for k in range(1, 9)]), 3, 90).collect()
    assert {r.component_id for r in got} == {1} and len(got) == 8
    assert {n for r in sent[0].collect() for n in np.frombuffer(r.node, np.int64)} == {1}


def test_one_document_of_each_group_stays(spark):
    rows = odd_rows()
    docs = corpus(spark, rows)
    left = jaccard_join.drop_near_copies(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert len(ids) == len(set(ids)) and {None, 1, 2, 3, 10} <= set(ids)
    assert not {50 + i for i in range(8)} & set(ids)
    assert jaccard_join.drop_near_copies(corpus(spark, [])).count() == 0
