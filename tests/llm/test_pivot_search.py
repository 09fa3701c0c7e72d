"""Highest inner products against a comparison of every query with every row."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shoplens.llm import pivot_search
from shoplens.llm.pivot_search import highest_products

SCHEMA = "vec_id bigint, embedding array<double>, row string, pivot string, distance string"


def expected(rows, n=5):
    numbered = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
                if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for own, (query, q) in enumerate(numbered):
        if query % 50 == 0:
            others = sorted((-sum(a * b for a, b in zip(q, v)), i) for k, (i, v) in enumerate(numbered) if k != own)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(others[:n], 1)]
    return sorted(out)


def found(spark, rows, **more):
    vectors = spark.createDataFrame([(*row, "r", "p", "d") for row in rows], SCHEMA)
    return sorted(tuple(r) for r in highest_products(vectors, F.col("vec_id") % 50 == 0, **more).collect())


def test_lists_match_a_full_comparison(spark, monkeypatch):
    rng = random.Random(1)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(3000)]
    rows += [(5000 + i, list(rows[7][1])) for i in range(400)]          # one very common vector
    monkeypatch.setattr(pivot_search, "ANNULUS", 100)
    monkeypatch.setattr(pivot_search, "SHARE", 5)
    assert found(spark, rows) == expected(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (50, None), (100, [1.0, None]), (150, [nan, 1.0]), (200, [inf, 1.0]), (None, [9.0, 9.0]),
            (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, []), (250, [3.0]), (-50, [-1e6, 3e6]), (4, [1e6, 1e6, 1e6]),
            (300, [1.0, 1.0]), (300, [1.0, 1.0])]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows[:1]) == [] == found(spark, [])
    assert found(spark, rows, n=2) == expected(rows, 2)
