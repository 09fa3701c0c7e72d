"""Exact copies, source mixing and line quality against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from shoplens.llm.exact_copies import drop_copies, mark_copies
from shoplens.llm.line_quality import judge
from shoplens.llm.source_mix import mix, source_targets, with_copies
from tests.llm.rows import corpus, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_copies_keep_the_largest_id(spark):
    rows = odd_rows() + [(1000 + i, "very frequent text", "a") for i in range(200)]
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    got = mark_copies(corpus(spark, rows)).collect()
    assert len(got) == len(rows)
    by_text = defaultdict(list)
    for r in got:
        by_text[r.text_sha256].append(r)
    for text, ids in groups.items():
        marked = by_text[hashlib.sha256(text.encode()).hexdigest()]
        best = max((i for i in ids if i is not None), default=None)
        assert [r.doc_id for r in marked if r.kept] == [best]
        assert {(r.keep_id, r.group_size) for r in marked} == {(best, len(ids))}


def test_dropping_copies_leaves_one_row_of_each_text(spark):
    docs = corpus(spark, odd_rows())
    left = drop_copies(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({t or "" for _, t, _ in odd_rows()})


def test_an_empty_table_has_no_copies_mix_or_verdicts(spark):
    none = corpus(spark, [])
    assert mark_copies(none).count() == drop_copies(none).count() == mix(none).count() == judge(none).count() == 0


def water_fill(sizes, weights, most):
    """Share the total by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, "d": 3, None: 40}, {"a": 7}, {"x": 0, "y": 5, None: 0}, {"a": 0},
    {f"s{i}": (i * 37) % 101 for i in range(40)}])
def test_targets_share_what_limits_cut_off(spark, sizes):
    sized = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in source_targets(sized).collect()}
    assert got == pytest.approx(water_fill(sizes, (5, 2, 1), 3), rel=1e-9)


def test_mix_takes_each_source_near_its_target(spark):
    rows = [(i, "word " * (i % 17 + 1), "abcd"[min(i % 10, 3)]) for i in range(8000)] + odd_rows()[:4]
    docs = corpus(spark, rows)
    got = with_copies(docs).select("doc.doc_id", "doc.source", "size", "target", "copies").collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len(WORD.findall(t or ""))) for i, t, _ in rows)
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    for s in "abcd":
        assert taken[s] == pytest.approx(target[s], rel=0.1)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    times = Counter()
    for r in got:
        times[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in mixed.collect()) == +times


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_plain_python(spark):
    rows = odd_rows() + [(900, "a b c d e a b c d e a b c d e", "a"), (901, "a a a a a a a", "b")]
    got = judge(corpus(spark, rows)).collect()
    assert (sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                    for r in got), key=str)
            == sorted(((i, *measures(t)) for i, t, _ in rows), key=str))
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_documents_made_of_boilerplate_lines_are_rejected(spark):
    menu = "home about contact imprint terms privacy sitemap login register help"
    own = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(40)]
    rows = [(i, f"{menu}\n{own[i]}", "a") for i in range(30)]                 # keep most words
    rows += [(100 + i, f"{menu}\n{menu.upper()}\nonly{i}", "a") for i in range(9)]  # keep one word
    rows += [(200, f"{menu}\nonly here", "b")]                                # another host
    got = {r.doc_id: r for r in judge(corpus(spark, rows), least_texts=20).collect()}
    assert all(got[i].kept for i in range(30)) and got[200].kept
    assert not any(got[100 + i].kept for i in range(9))
    assert got[0].n_boilerplate_words == 0 and got[1].n_boilerplate_words == 10
    copies = [(i, menu + "\n" + own[0], "a") for i in range(50)]              # copies are one text
    assert all(r.kept for r in judge(corpus(spark, copies), least_texts=20).collect())


@pytest.mark.parametrize("share, least", [(0.05, 10), (0.2, 2), (0.1, 1)])
def test_verdicts_match_plain_python(spark, share, least):
    rng = random.Random(least)
    # Made-up pages: some lines common on every host, others on one, and a few whole copies.
    lines = [" ".join(f"l{i}w{k}" for k in range(rng.randrange(4, 12))) for i in range(60)]
    rows = [(i, "\n".join(sorted({rng.choice(lines[:rng.choice((3, 20, 60))]) for _ in range(rng.randrange(1, 5))})),
             rng.choice(["a", "a", "b", None])) for i in range(300)]
    rows += [(300 + k, *rows[7 * k][1:]) for k in range(20)]
    texts = {(source, text): i for i, text, source in reversed(rows)}
    holders = defaultdict(list)
    for (source, text), i in texts.items():
        for line in set(text.split("\n")):
            holders[source, line].append(i)
    sizes = Counter(source for source, _ in texts)
    expected = {}
    for i, text, source in rows:
        lost = sum(len(line.split()) for line in text.split("\n")
                   if len(holders[source, line]) >= max(least, share * sizes[source]) and i != min(holders[source, line]))
        n = len(text.split())
        expected[i] = (lost, n >= 10 and n - lost >= 0.2 * n)
    got = {r.doc_id: (r.n_boilerplate_words, r.kept) for r in judge(corpus(spark, rows), share, least).collect()}
    assert got == expected
    assert any(lost for lost, _ in got.values()) and len({kept for _, kept in got.values()}) == 2
