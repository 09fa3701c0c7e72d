"""Language identification: held-out accuracy on made-up languages, and rows without letters."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplens.llm import language_id
from shoplens.llm.common import hashed_sample
from shoplens.llm.language_id import WINDOW, identify, keep_identified, train
from tests.llm.rows import SCHEMA, corpus, odd_rows

SYLLABLES = {"aa": "ka lo mi tu ren sha vo".split(), "bb": "été oux quel ain eur ique".split(),
             "cc": "schlo über ung keit zw pf".split()}


def labelled(spark, n=400):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 200)))
        rows.append((i, text, lang if i % 7 else None, "s", len(text), -1, lang, "c", "k", "l"))
    odd = [(1000 + k, t, None, s, 0, -1, "", "c", "k", "l") for k, (_, t, s) in enumerate(odd_rows())]
    return spark.createDataFrame(rows + odd, SCHEMA), {r[0]: r[6] for r in rows}


def test_held_out_texts_get_their_language(spark):
    docs, truth = labelled(spark)
    got = {r.doc_id: r for r in identify(docs).collect()}
    assert len(got) == docs.count()
    held = [i for i in truth if got[i].held_out]
    assert 0.1 < len(held) / len(truth) < 0.3
    assert sum(got[i].lang_pred == truth[i] for i in held) >= 0.97 * len(held)
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3    # null, empty, white space
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rows_without_language_go(spark):
    docs, truth = labelled(spark, 60)
    left = keep_identified(docs)
    assert left.columns == docs.columns and left.dtypes == docs.dtypes
    rows = {r.doc_id: r for r in left.collect()}
    assert not {1000, 1001, 1002} & set(rows) and set(truth) <= set(rows)
    assert all(r.lang for r in rows.values())


def test_without_labels_nothing_is_named(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify(docs).collect()] == ["und"]
    assert identify(docs.limit(0)).count() == 0


def test_an_id_repeated_often_leaves_its_group_in_the_sample(spark):
    rows = [(i, "text", "a") for i in range(40)] + [(7, "text", "a")] * 5000
    got = hashed_sample(corpus(spark, rows), "source", 100).collect()
    assert len(got) == 100


def test_windows_score_alike_however_many_are_held_at_once(monkeypatch):
    net = train(["kalomi tu " * 40, "schlo zw " * 40], ["aa", "cc"])
    windows = np.random.default_rng(3).integers(0, 256, (23, WINDOW), np.uint8)
    whole = net.predict(windows)
    # The plain sum over filters, bytes and places that the batched arithmetic stands for.
    peaks = [max(sum(table[k][window[place + k]][f] for k in range(len(table))) for place in range(WINDOW - len(table) + 1))
             for window in windows[:2] for table in net.filters for f in range(table.shape[2])]
    scores = np.exp(np.maximum(np.reshape(peaks, (2, -1)) + net.bias, 0) @ net.weights + net.offset)
    assert whole[:2] == pytest.approx(scores / scores.sum(1, keepdims=True), rel=1e-3)
    monkeypatch.setattr(language_id, "AT_ONCE", 5)
    assert net.predict(windows) == pytest.approx(whole, rel=1e-5)
    assert net.predict(windows[:0]).shape == (0, 2)
