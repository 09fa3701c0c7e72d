"""Licence phrases against plain Python, and notices with words changed."""

from __future__ import annotations

import re

from shoplens.llm.license_scan import NOTICES, PHRASES, scan
from tests.llm.rows import corpus, odd_rows


def phrases(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = sorted((k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split())
    places = [k for k, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_and_notices(spark):
    rows = [(i, t, s) for i, (_, t, s) in enumerate(odd_rows())]
    rows += [(100, "MIT License. Apache-License CC BY; mit LICENSE gnu general public license", "a"), (101, "cc", "a"), (102, "by mit", "a"),
             (103, "license", "a")]
    rows += [(200 + k, f"Intro words here.\n{text}.\nMore text follows.", "a") for k, text in enumerate(NOTICES.values())]
    broken = NOTICES["BSD"].replace("binary forms", "binary forms, so to say,").replace("permitted", "allowed")
    rows += [(300, broken, "a"), (301, "Redistribution and use in source", "a")]
    got = {r.doc_id: r for r in scan(corpus(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrases(text), i
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    for k, name in enumerate(NOTICES):
        assert name in got[200 + k].labels.split(",") and got[200 + k].score == 1
    assert got[300].labels == "BSD" and got[301].labels == "" and got[301].score == 0
    assert scan(corpus(spark, [])).count() == 0


def test_words_that_decide_the_licence(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
              "option) any later version.")
    cases = [(header.format("", 3), {"GPL-3.0-or-later", "gpl"}), (header.format("", 2), {"GPL-2.0-or-later", "gpl"}),
             (header.format("Lesser ", 3), set()),
             ("This work is licensed under the GNU General Public License, version 2", {"gpl"}),
             ("This work is licensed under the GNU General Public License, version 3. 2 more", {"GPL-3.0", "gpl"}),
             ("Licensed under CC BY-NC-SA 4.0", {"CC-BY-NC-SA-4.0", "cc-by"}),
             ("Licensed under CC BY-SA 4.0", {"CC-BY-SA-4.0", "cc-by"})]
    got = {r.doc_id: r.labels for r in scan(corpus(spark, [(k, t, "a") for k, (t, _) in enumerate(cases)])).collect()}
    for k, (text, labels) in enumerate(cases):
        assert set(filter(None, got[k].split(","))) == labels, text
