"""Repair conversations so that their turns alternate, by the cheapest edits.

A whole conversation has the role initials ``(s?(ua)+)?``: perhaps a system turn, then pairs of user
and assistant turns.  Edits are Delete, Insert, Keep and Rerole.  Every state of the pattern holds one
integer: its high digits are the cost of the cheapest edits from here to the end, its low digits those
edits' letters, first letter highest, zeros behind the last.  The smaller integer is then the cheaper
list of edits, and of equally cheap ones the first in ASCII order, so a plain minimum decides both.

Conversations have no maximum length.  Turns are range-partitioned in order, so a very long
conversation is spread over many tasks; each sends a table of its cheapest edits from every state to
every other, and the tables of one conversation are joined end to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import stored

SPACES = " \t\n\v\f\r"
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
UNFINISHED = 5                  # extra cost of a truncated turn that stays
LETTERS = "DIKR"                # codes 1 to 4, in ASCII order
# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
MISSING = {0: 2, 1: 2, 2: 3, 3: 2}      # where an inserted or reroled turn leads
WHOLE = (0, 3)
LEGAL = {"su", "ua", "au"}
# Turns whose letters share one integer; its length, and so the work per turn, stays bounded.
STRETCH = 256

PLANS = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
         "cost bigint, audit string")
PARTS = ("conv_id bigint, part int, nth bigint, low bigint, high bigint, distinct_turns bigint, "
         "first_initial string, last_initial string, blank bigint, duplicate bigint, truncated bigint, "
         "illegal bigint, cells array<struct<start:int,end:int,cost:bigint,audit:string>>")
TURNS = "conv_id bigint, place bigint, role string, text string"


def cheapest(turns: list[tuple[str, bool, bool]], ends: tuple[int, ...], whole: bool) -> list[tuple[int, str] | None]:
    """From each state, cost and letters of the cheapest edits of ``turns`` that end in one of ``ends``.

    A turn is its role's initial, whether it must go, and whether it is truncated.  ``whole`` allows
    insertions behind the last turn.  None where the end cannot be reached.
    """
    width = 3 * (2 * len(turns) + 8)
    letters, never = (1 << width) - 1, 1 << (width + 62)

    def ahead(letter: str, value: int, more: int = 0) -> int:
        cost = (value >> width) + COSTS[letter] + more
        return cost << width | (LETTERS.index(letter) + 1) << (width - 3) | (value & letters) >> 3

    def with_insertions(best: list[int]) -> list[int]:
        for _ in range(2):      # a third in a row leads back to a state already passed
            best = [min(best[s], ahead("I", best[MISSING[s]])) for s in range(4)]
        return best

    best = [0 if s in ends else never for s in range(4)]
    if whole:
        best = with_insertions(best)
    for initial, must_go, truncated in reversed(turns):
        after, best = best, []
        for s in range(4):
            value = ahead("D", after[s])
            if not must_go:
                more = UNFINISHED * truncated
                value = min(value, ahead("R", after[MISSING[s]], more))
                if s in AFTER.get(initial, ()):
                    value = min(value, ahead("K", after[AFTER[initial][s]], more))
            best.append(value)
        best = with_insertions(best)

    def read(value: int) -> tuple[int, str] | None:
        if value >= never:
            return None
        codes = (value & letters).to_bytes(-(-width // 8) + 1, "big")
        digits = f"{int.from_bytes(codes, 'big'):0{width // 3}o}".rstrip("0")
        return value >> width, digits.translate(str.maketrans("1234", LETTERS))

    return [read(value) for value in best]


def chained(first: dict, second: dict) -> dict:
    """Cheapest edits ``{(start, end): (cost, letters)}`` of two neighbouring stretches.

    Lists of equal cost for the same turns are never the start of one another, so the smaller of two
    stays the smaller whatever follows.
    """
    out: dict = {}
    for (start, middle), (cost, audit) in first.items():
        for (begin, end), (more, rest) in second.items():
            if begin == middle:
                found = (cost + more, audit + rest)
                out[start, end] = min(found, out.get((start, end), found))
    return out


def cells_of(turns: list[tuple[str, bool, bool]]) -> dict:
    """Cheapest edits of ``turns`` from every state to every other."""
    return {(s, end): found for end in range(4)
            for s, found in enumerate(cheapest(turns, (end,), False)) if found}


class Part:
    """What is known of a stretch of one conversation's turns."""

    def __init__(self, conv_id):
        self.conv_id, self.low, self.high, self.distinct = conv_id, None, None, 0
        self.first, self.last = None, None
        self.faults, self.illegal = [0, 0, 0], 0
        self.turns: list = []
        self.cells: dict | None = None

    def see_turns(self, low, high, distinct) -> None:
        if low is not None:
            self.distinct += distinct - (self.high == low)
            self.low, self.high = low if self.low is None else self.low, high

    def see_initials(self, first: str, last: str) -> None:
        self.illegal += self.last is not None and self.last + first not in LEGAL
        self.first, self.last = first if self.first is None else self.first, last

    def extend(self, cells: dict) -> None:
        self.cells = chained(self.cells, cells) if self.cells else cells

    def close_stretch(self) -> None:
        if self.turns:
            self.extend(cells_of(self.turns))
            self.turns = []

    def add(self, turn, role: str, blank: bool, truncated: bool, is_first: bool, times: int) -> None:
        """Add ``times`` equal rows, of which only the first can be the first of its kind."""
        self.see_turns(turn, turn, 1)
        initial = role[:1]
        self.see_initials(initial, initial)
        self.illegal += (times - 1) * (2 * initial not in LEGAL)
        copies = 0 if blank else times - is_first
        self.faults[0] += times * blank
        self.faults[1] += copies
        self.faults[2] += truncated and not blank and is_first
        gone = times if blank else copies
        if gone < times:
            self.turns.append((initial, False, truncated))
        if gone <= STRETCH:
            self.turns += [(initial, True, False)] * gone
        else:
            self.close_stretch()
            self.extend({(s, s): (COSTS["D"] * gone, "D" * gone) for s in range(4)})
        if len(self.turns) >= STRETCH:
            self.close_stretch()

    def settled(self) -> tuple[int, str]:
        """Cost and letters for the conversation as a whole."""
        if self.cells is None:
            return cheapest(self.turns, WHOLE, True)[0]
        self.close_stretch()
        ends = {(s, s): found for s, found in enumerate(cheapest([], WHOLE, True))}
        return min(found for (start, _), found in chained(self.cells, ends).items() if start == 0)


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: one row for each conversation's turns in a sorted partition."""
    number, out = TaskContext.get().partitionId(), []
    nth, current = 0, None

    def row(part: Part, whole: bool) -> dict:
        if whole:
            cells = [{"start": 0, "end": -1, "cost": part.settled()[0], "audit": part.settled()[1]}]
        else:
            part.close_stretch()
            cells = [{"start": s, "end": e, "cost": c, "audit": a} for (s, e), (c, a) in part.cells.items()]
        return {"conv_id": part.conv_id, "part": number, "nth": nth, "low": part.low, "high": part.high,
                "distinct_turns": part.distinct, "first_initial": part.first, "last_initial": part.last,
                "blank": part.faults[0], "duplicate": part.faults[1], "truncated": part.faults[2],
                "illegal": part.illegal, "cells": cells}

    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:         # the first and last conversation may go on elsewhere
                    out.append(row(current, nth > 0))
                    nth += 1
                current = Part(conv_id)
            current.add(*turn)
        if len(out) > 1000:
            yield pa.RecordBatch.from_pylist(out, PARTS_ARROW)
            out = []
    if current is not None:
        out.append(row(current, False))
    yield pa.RecordBatch.from_pylist(out, PARTS_ARROW)


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: join the parts of each conversation, which arrive in order."""
    current, out = None, []

    def row(part: Part, found: tuple[int, str]) -> dict:
        gaps = 0 if part.low is None else part.high - part.low + 1 - part.distinct
        return {"conv_id": part.conv_id, "gaps": min(gaps, (1 << 63) - 1),
                "blank": part.faults[0], "duplicate": part.faults[1], "truncated": part.faults[2],
                "illegal": part.illegal, "cost": found[0], "audit": found[1]}

    for batch in batches:
        for r in batch.to_pylist():
            if current is not None and r["conv_id"] != current.conv_id:
                out.append(row(current, whole or current.settled()))
                current = None
            current = current or Part(r["conv_id"])
            current.see_turns(r["low"], r["high"], r["distinct_turns"])
            current.see_initials(r["first_initial"], r["last_initial"])
            current.illegal += r["illegal"]
            current.faults = [a + r[k] for a, k in zip(current.faults, ("blank", "duplicate", "truncated"))]
            cells = {(c["start"], c["end"]): (c["cost"], c["audit"]) for c in r["cells"]}
            whole = cells.get((0, -1))
            if not whole:
                current.extend(cells)
        if len(out) > 1000:
            yield pa.RecordBatch.from_pylist(out, PLANS_ARROW)
            out = []
    if current is not None:
        out.append(row(current, whole or current.settled()))
    yield pa.RecordBatch.from_pylist(out, PLANS_ARROW)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    cell = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    return pa.schema([(name, kinds.get(kind, cell)) for name, kind in
                      (column.strip().split(" ", 1) for column in schema.split(", "))])


PARTS_ARROW, PLANS_ARROW, TURNS_ARROW = _arrow(PARTS), _arrow(PLANS), _arrow(TURNS)


def _clean(turns: DataFrame) -> DataFrame:
    """The columns in use, without nulls in role and text, and the text's digest."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("digest"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults of each conversation in ``turns (conv_id, turn, role, text)``, and the edits that mend it.

    Turns are in order of ``turn``, nulls first, then role and digest of the text.  A turn is ``blank``
    without a sign that is no space, else ``duplicate`` if an earlier one has its role and text, else
    ``truncated`` if it does not end in ``.``, ``!`` or ``?``; blank and duplicate turns must be
    deleted.  ``gaps`` counts the numbers missing between the turns, ``illegal`` the neighbours whose
    roles do not follow one another.  ``audit`` has one letter for each edit, in order.

    Null role and text count as empty, a null ``conv_id`` as a conversation of its own.  Repeated rows are
    duplicates, counted before they are shuffled.  Very long texts are only digested here.  No rows
    give no plans; other columns are ignored.
    """
    rows = _clean(turns)
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    kinds = stored(rows.select("conv_id", "turn", "role", "digest", (last == "").alias("blank"),
                               (~last.isin(".", "!", "?")).alias("truncated"))
                   .groupBy("conv_id", "turn", "role", "digest", "blank", "truncated")
                   .agg(F.count("*").alias("times")), "turns")
    # Where a text recurs in a conversation, its first turn; few rows, however often it does.
    first = kinds.groupBy("conv_id", "role", "digest").agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("turns")).filter("turns > 1").select(
        F.struct("conv_id", "role", "digest").alias("of"), "first")
    marked = kinds.join(first, F.struct("conv_id", "role", "digest") == F.col("of"), "left")
    is_first = F.col("of").isNull() | (F.col("first") == F.struct("turn"))
    order = ["conv_id", "turn", "role", "digest"]
    parts = (marked.select(*order, "blank", "truncated", is_first.alias("is_first"), "times")
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .select("conv_id", "turn", "role", "blank", "truncated", "is_first", "times").mapInArrow(summarise, PARTS))
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "nth").mapInArrow(settle, PLANS)


def apply_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: edit the turns of conversations, each after its plan, row by row."""
    names, out, size = {"u": "user", "a": "assistant"}, [], 0
    state, audit, at, place, conv_id = 0, "", 0, 0, None

    def put(role: str, text: str) -> None:
        nonlocal state, place, size
        state = AFTER[role[:1]][state]
        out.append({"conv_id": conv_id, "place": place, "role": role, "text": text})
        place, size = place + 1, size + len(text)

    def missing() -> str:
        return names["a" if state == 2 else "u"]

    def insertions() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            put(missing(), "")
            at += 1

    for batch in batches:
        for now, plan, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if plan is not None:
                state, audit, at, place, conv_id = 0, plan, 0, 0, now
                insertions()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                put(role if edit == "K" else missing(), text)
            insertions()
            if size > 1 << 22 or len(out) > 5000:
                yield pa.RecordBatch.from_pylist(out, TURNS_ARROW)
                out, size = [], 0
    yield pa.RecordBatch.from_pylist(out, TURNS_ARROW)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that ``plans`` leave: ``conv_id, place, role, text``, inserted ones with empty text.

    A conversation's turns stand together in a partition, in order, and are edited as they pass.
    """
    order = ["conv_id", "is_turn", "turn", "role", "digest"]
    rows = _clean(turns).select("*", F.lit(True).alias("is_turn"), F.lit(None).cast("string").alias("audit"))
    heads = plans.select("conv_id", "audit", F.lit(False).alias("is_turn"))
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "audit", "role", "text").mapInArrow(apply_plans, TURNS))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from ``repaired_turns`` as they pass."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, current = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    done += [(current, running.hexdigest())] if running else []
                    running, current = hashlib.sha256(), conv_id
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()),
                                              pa.array([d for _, d in done], pa.string())], ["conv_id", "repaired_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([running.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])
    return repaired.mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def repair(turns: DataFrame) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, the digest of the conversation as repaired."""
    plans = stored(repair_plans(turns), "repair-plans")
    digests = transcript_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "of")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
