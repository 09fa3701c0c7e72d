"""Small corpora that the tests build; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "size bigint, row string, component string, kept string, line string")


def corpus(spark, rows):
    """Documents from ``(doc_id, text, source)``, with extra columns whose names operators also use."""
    full = [(i, t, "en", s, len(t or ""), -1, "r", "c", "k", "l") for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows():
    """Nulls, empty and very long texts, repeated rows, ties and copies."""
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "été", "Über", "x", "#$%", "don't", "12"]
    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (None, text(60), "a"),
            (5, text(30_000), "b")]
    rows += [(10 + i, text(rng.choice([5, 40, 300])), rng.choice(["a", "b", None])) for i in range(30)]
    rows += [(50 + i, rows[10 + i][1], "c") for i in range(8)]
    return rows + [rows[12], rows[12]]
