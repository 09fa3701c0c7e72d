"""Repair of conversations against a search over all edits; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from shoplens.llm.turn_repair import STRETCH, repair, repair_plans, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cells string, place string, part int, audit int"
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def search(turns):
    """Faults and the cheapest edits, found by visiting lists of edits in order of cost and letters."""
    seen, faults, judged = set(), [0, 0, 0], []
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        kind = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        if kind is not None:
            faults[kind] += 1
        judged.append((role, text, kind in (0, 1), kind == 2))
        seen.add((role, text))
    queue, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(turns) and state in (0, 3):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        edits = [(5, "I", 0, name, "") for name in ("user", "assistant")]
        if at < len(turns):
            role, text, gone, cut = judged[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, state, out))
            if not gone:
                edits += [(5 * cut, "K", 1, role, text)]
                edits += [(1 + 5 * cut, "R", 1, name, text) for name in ("user", "assistant")]
        for price, letter, used, role, text in edits:
            if state in NEXT.get(role[:1], ()):
                heapq.heappush(queue, (cost + price, audit + letter, at + used, NEXT[role[0]][state],
                                       (*out, f"{role}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    def order(turn):
        return turn[0] is not None, turn[0] or 0, turn[1], hashlib.sha256(turn[2].encode()).digest()
    return {c: search(sorted(turns, key=order)) for c, turns in conversations.items()}


def found(spark, rows):
    turns = spark.createDataFrame([(*row, "c", "p", 1, 2) for row in rows], SCHEMA)
    return {r[0]: tuple(r[1:]) for r in repair(turns).collect()}


def made_up(rng, conv_id, turns):
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Well. ", "é?", "..", "so"]
    return [(conv_id, rng.choice([None, i, i, i, i + 2]),
             rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             rng.choice([None, *texts, *(f"{i}." for _ in range(9))])) for i in range(turns)]


def test_edits_are_the_cheapest(spark):
    rng = random.Random(3)
    rows = [row for c in range(300) for row in made_up(rng, c, rng.randint(1, 12))] + made_up(rng, None, 6)
    rows += rows[:40]
    assert found(spark, rows) == expected(rows)


def test_long_conversations_are_joined_from_their_parts(spark):
    rng = random.Random(4)
    rows = made_up(rng, 1, 5 * STRETCH) + made_up(rng, 2, 3) + made_up(rng, 3, 2 * STRETCH)
    rows += [(3, 7, "user", "again.")] * (3 * STRETCH)
    assert found(spark, rows) == expected(rows)


def test_very_long_text_and_no_rows(spark):
    rows = [(1, 0, "user", "word " * 400_000 + "end."), (1, 1, "assistant", "x" * 3_000_000)]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == {}


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi there."), (2, 0, "user", " ")]
    turns = spark.createDataFrame([(*row, "c", "p", 1, 2) for row in rows], SCHEMA)
    left = [tuple(r) for r in repaired_turns(turns, repair_plans(turns)).orderBy("conv_id", "place").collect()]
    assert left == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hi there.")]


@pytest.mark.parametrize("slices", [1, 7])
def test_any_partitioning_gives_the_same_plans(spark, slices):
    rng = random.Random(5)
    rows = made_up(rng, 1, 300) + made_up(rng, 2, 300)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(slices))
    try:
        assert found(spark, rows) == expected(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
