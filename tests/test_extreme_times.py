"""Event times at the limits of 64 bits must not disturb the rows beside them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shoplens.operators.lateness import late_rows
from shoplens.operators.reconcile import pairs_within, reconcile
from shoplens.operators.windows import sliding_counts, sliding_top_n
from shoplens.plans.logins import failure_warnings
from shoplens.plans.merges import OrderOutcomesTable
from shoplens.plans.orders import daily_counts, outcomes, paid
from shoplens.plans.payments import status_counts_of

LOW, HIGH = -2 ** 63, 2 ** 63 - 1
# Ordinary times, and neighbours at both ends of the range.
TIMES = [0, 3, 595, 600, 603, 1_772_409_600, 1_772_409_605, LOW, LOW + 2, LOW + 900, HIGH, HIGH - 2, HIGH - 700]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_login_warnings(spark):
    rng = random.Random(1)
    rows = [(i, i % 3, rng.choice(["fail", "fail", "success"]), rng.choice(TIMES)) for i in range(120)]
    logins = spark.createDataFrame(rows, "seq bigint, user_id bigint, event_type string, event_time bigint")
    want = []
    for user in range(3):
        mine = sorted((t, s, kind) for s, u, kind, t in rows if u == user)
        want += [(user, a[1], b[1], a[0], b[0]) for a, b in zip(mine, mine[1:])
                 if a[2] == b[2] == "fail" and b[0] - a[0] < 10]
    assert rows_of(failure_warnings(logins).drop("warning_msg")) == sorted(want, key=str)


def orders(spark):
    rng = random.Random(2)
    rows = [(i, i % 4, rng.choice(["create", "pay"]), rng.choice(TIMES)) for i in range(80)]
    want = []
    for seq, order, kind, t in rows:
        later = sorted((u, s) for s, o, k, u in rows if o == order and k == "pay" and (u, s) > (t, seq))
        if kind == "create":
            in_time = bool(later) and later[0][0] - t < 900
            want.append((order, seq, t, later[0][0] if in_time else None, "pay successfully" if in_time else "timeout"))
    return spark.createDataFrame(rows, "seq bigint, order_id bigint, event_type string, event_time bigint"), sorted(want, key=str)


def test_order_outcomes(spark):
    events, want = orders(spark)
    found = outcomes(events)
    assert rows_of(found) == want
    assert sum(r.creates for r in daily_counts(found).selectExpr("creates").collect()) == len(want)
    assert paid(found).where("pay_delay < 0 or pay_delay >= 900").isEmpty()


def test_order_outcomes_table(spark, tmp_path):
    events, want = orders(spark)
    table = OrderOutcomesTable(spark, str(tmp_path / "outcomes"))
    table.apply(events.where("seq < 40"))
    table.apply(events.where("seq >= 40"))
    assert rows_of(table.read()) == want


@pytest.mark.parametrize("extreme", [LOW, HIGH])
def test_reconciliation(spark, extreme):
    near = extreme + (2 if extreme < 0 else -2)
    pays = [(1, 1, "pay", "a", extreme), (2, 2, "pay", "b", 598), (3, 3, "pay", "c", 1000), (4, 4, "pay", "d", extreme)]
    receipts = [(1, "a", "card", near), (2, "b", "card", 601), (3, "d", "card", 5), (4, None, "card", extreme)]
    p = spark.createDataFrame(pays, "seq bigint, order_id bigint, event_type string, tx_id string, event_time bigint")
    r = spark.createDataFrame(receipts, "seq bigint, tx_id string, pay_channel string, event_time bigint")
    want = [("matched", 1, 1), ("matched", 2, 2), ("unmatched_payment", 3, None), ("unmatched_payment", 4, None),
            ("unmatched_receipt", None, 3), ("unmatched_receipt", None, 4)]
    for result in (reconcile(p, r), pairs_within(p, r)):
        assert rows_of(result.select("status", "pay_seq", "receipt_seq")) == sorted(want, key=str)
    assert sum(n.row_count for n in status_counts_of(reconcile(p, r)).selectExpr("row_count").collect()) == 6


def test_windows_and_lateness(spark):
    rows = [(i, i % 2, t) for i, t in enumerate(TIMES + [100])]
    events = spark.createDataFrame(rows, "seq bigint, item_id bigint, event_time bigint")
    want = Counter()
    for _, item, t in rows:
        for k in range(1, 13):
            end = (t // 300 + k) * 300
            if end <= HIGH:
                want[end, item] += 1
    got = {(r.window_end, r.item_id): r.view_count for r in sliding_counts(events, "item_id").collect()}
    assert got == want
    tops = {(r.window_end, r.item_id) for r in sliding_top_n(events, "item_id", 2, prune_from=1).collect()}
    assert tops == set(want)
    late = {r.seq: (r.max_earlier_time, r.closed_windows) for r in late_rows(events, 3600, 300, 1).collect()}
    expected = {}
    for seq, _, t in rows[1:]:
        newest = max(u for s, _, u in rows if s < seq)
        closed = sum((t // 300 + k) * 300 <= min(newest - 1, HIGH) for k in range(1, 13))
        if closed:
            expected[seq] = (newest, closed)
    assert late == expected
