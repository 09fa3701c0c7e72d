"""Randomised inputs checked against small sequential Python models of each rule."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shoplens.operators.patterns import consecutive_pairs, followed_by
from shoplens.operators.reconcile import reconcile
from pyspark.sql import functions as F


def _model_pairs(rows, within):
    by_key = defaultdict(list)
    for seq, key, kind, t in rows:
        by_key[key].append((t, seq, kind))
    out = set()
    for key, evs in by_key.items():
        evs.sort()
        for (t1, s1, k1), (t2, s2, k2) in zip(evs, evs[1:]):
            if k1 == "fail" and k2 == "fail" and t2 - t1 < within:
                out.add((key, s1, s2))
    return out


def _model_followed(rows, within):
    by_key = defaultdict(list)
    for seq, key, kind, t in rows:
        by_key[key].append((t, seq, kind))
    out = set()
    for key, evs in by_key.items():
        evs.sort()
        for i, (t, s, k) in enumerate(evs):
            if k != "create":
                continue
            nxt = next((e for e in evs[i + 1:] if e[2] == "pay"), None)
            paid = nxt is not None and nxt[0] - t < within
            out.add((key, s, nxt[0] if paid else None))
    return out


def _random_rows(rng, n, keys, kinds, span):
    return [(i, rng.randrange(keys), rng.choice(kinds), rng.randrange(span)) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_consecutive_pairs_match_model(spark, seed):
    rng = random.Random(seed)
    rows = _random_rows(rng, 600, 4, ["fail", "fail", "success"], 400)
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, kind string, event_time bigint")
    for bucket in (10, 25):
        fail = F.col("kind") == "fail"
        got = {(r.user_id, r.first_seq, r.second_seq) for r in
               consecutive_pairs(df, "user_id", fail, fail, 10, bucket=bucket).collect()}
        assert got == _model_pairs(rows, 10)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_followed_by_matches_model(spark, seed):
    rng = random.Random(seed)
    rows = _random_rows(rng, 600, 6, ["create", "pay", "other", "pay"], 2000)
    df = spark.createDataFrame(rows, "seq bigint, order_id bigint, kind string, event_time bigint")
    for bucket in (30, 100):
        got = {(r.order_id, r.start_seq, r.end_time) for r in followed_by(
            df, "order_id", F.col("kind") == "create", F.col("kind") == "pay", 30,
            bucket=bucket).collect()}
        assert got == _model_followed(rows, 30)


def _model_reconcile(pays, receipts, tol):
    """Sequential pairing: one waiting event per id, events taken in order."""
    by_tx = defaultdict(list)
    for seq, tx, t in pays:
        by_tx[tx].append((t, 0, seq))
    for seq, tx, t in receipts:
        by_tx[tx].append((t, 1, seq))
    out = set()
    for tx, evs in by_tx.items():
        evs.sort()
        waiting = None
        for ev in evs:
            if waiting is None:
                waiting = ev
                continue
            close = ev[0] - waiting[0] <= tol
            if close and ev[1] != waiting[1]:
                pay, rec = (waiting, ev) if waiting[1] == 0 else (ev, waiting)
                out.add(("matched", pay[2], rec[2]))
                waiting = None
                continue
            status = "superseded" if close else (
                "unmatched_payment" if waiting[1] == 0 else "unmatched_receipt")
            out.add((status,) + ((waiting[2], None) if waiting[1] == 0 else (None, waiting[2])))
            waiting = ev
        if waiting is not None:
            status = "unmatched_payment" if waiting[1] == 0 else "unmatched_receipt"
            out.add((status,) + ((waiting[2], None) if waiting[1] == 0 else (None, waiting[2])))
    return out


@pytest.mark.parametrize("seed", [7, 8, 9, 10])
def test_reconcile_matches_sequential_model(spark, seed):
    rng = random.Random(seed)
    pays = [(i, f"t{rng.randrange(8)}", rng.randrange(120)) for i in range(300)]
    receipts = [(1000 + i, f"t{rng.randrange(8)}", rng.randrange(120)) for i in range(300)]
    p = spark.createDataFrame([(s, 1, "pay", tx, t) for s, tx, t in pays],
                              "seq bigint, order_id bigint, event_type string, tx_id string, "
                              "event_time bigint")
    r = spark.createDataFrame([(s, tx, "card", t) for s, tx, t in receipts],
                              "seq bigint, tx_id string, pay_channel string, event_time bigint")
    got = {(x.status, x.pay_seq, x.receipt_seq) for x in reconcile(p, r, 3).collect()}
    assert got == _model_reconcile(pays, receipts, 3)


@pytest.mark.parametrize("seed", [11, 12, 13])
@pytest.mark.parametrize("bucket", [4, 7, 50])
def test_bucketed_reconcile_matches_model_across_edges(spark, seed, bucket):
    rng = random.Random(seed)
    # Dense alternating runs so that linked runs cross many bucket edges.
    pays = [(i, f"t{rng.randrange(3)}", rng.randrange(200)) for i in range(400)]
    receipts = [(1000 + i, f"t{rng.randrange(3)}", rng.randrange(200)) for i in range(400)]
    p = spark.createDataFrame([(s, 1, "pay", tx, t) for s, tx, t in pays],
                              "seq bigint, order_id bigint, event_type string, tx_id string, "
                              "event_time bigint")
    r = spark.createDataFrame([(s, tx, "card", t) for s, tx, t in receipts],
                              "seq bigint, tx_id string, pay_channel string, event_time bigint")
    got = [(x.status, x.pay_seq, x.receipt_seq) for x in reconcile(p, r, 3, bucket).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _model_reconcile(pays, receipts, 3)


@pytest.mark.parametrize("seed", [21, 22])
def test_pairs_within_matches_brute_force(spark, seed):
    from shoplens.operators.reconcile import pairs_within
    rng = random.Random(seed)
    pays = [(i, f"t{rng.randrange(5)}", rng.randrange(60)) for i in range(150)]
    receipts = [(1000 + i, f"t{rng.randrange(5)}", rng.randrange(60)) for i in range(150)]
    receipts.append((5000, None, 10))
    p = spark.createDataFrame([(s, 1, "pay", tx, t) for s, tx, t in pays],
                              "seq bigint, order_id bigint, event_type string, tx_id string, "
                              "event_time bigint")
    r = spark.createDataFrame([(s, tx, "card", t) for s, tx, t in receipts],
                              "seq bigint, tx_id string, pay_channel string, event_time bigint")
    got = [(x.status, x.pay_seq, x.receipt_seq) for x in pairs_within(p, r, 3).collect()]
    pairs = {("matched", ps, rs) for ps, ptx, pt in pays for rs, rtx, rt in receipts
             if ptx == rtx and abs(rt - pt) <= 3}
    lonely_p = {("unmatched_payment", ps, None) for ps, _, _ in pays
                if not any(x[1] == ps for x in pairs)}
    lonely_r = {("unmatched_receipt", None, rs) for rs, _, _ in receipts
                if not any(x[2] == rs for x in pairs)}
    assert len(got) == len(set(got))
    assert set(got) == pairs | lonely_p | lonely_r
