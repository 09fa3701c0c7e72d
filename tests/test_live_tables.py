"""Live jobs that carry small tables between micro-batches: corrected rankings and joined payments.

All events are made up for the tests.
"""

from __future__ import annotations

import os
import random

from shoplens.operators.reconcile import RESULT_COLUMNS, pairs_within
from shoplens.operators.windows import sliding_top_n
from shoplens.sources.lines import behavior_events, payment_events
from shoplens.streaming import pairs
from shoplens.streaming.keyed import LAST_SECOND
from shoplens.streaming.pairs import start_pairs
from shoplens.streaming.sinks import read_batches
from shoplens.streaming.sources import LINE_SCHEMA, ORDER_SCHEMA, RECEIPT_SCHEMA, file_feed
from shoplens.streaming.windows import latest_rankings, start_hot_items


def add_file(spark, folder, rows, schema, number):
    """Land ``rows`` as one Parquet file, later than those before it."""
    made = f"{folder}-made-{number}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(made)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(made):
        if name.endswith(".parquet"):
            os.rename(os.path.join(made, name), os.path.join(folder, f"{number:03d}.parquet"))
            os.utime(os.path.join(folder, f"{number:03d}.parquet"), (1_700_000_000 + number, 1_700_000_000 + number))


def rows_of(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_corrected_rankings_equal_the_batch_job(spark, tmp_path):
    rng = random.Random(1)
    base = 1_772_409_600
    times = sorted(rng.randrange(base, base + 9000) for _ in range(150))
    times[20], times[90], times[110], times[140] = base - 50_000, -2**63, 2**63 - 1, base + 10     # late, and no times
    rows = [(i, f"1,{rng.randint(1, 5)},1,{rng.choice(['pv', 'pv', 'buy'])},{t}") for i, t in enumerate(times)]
    rows.append((len(rows), f"0,0,0,end,{LAST_SECOND}"))
    feed, ranking, checkpoint = (str(tmp_path / n) for n in ("feed", "ranking", "checkpoint"))
    parts = [rows[:1], rows[1:60], rows[60:61], rows[61:120], rows[120:]]
    for start in (0, 3):            # the job stops after three files and goes on later
        for k, part in list(enumerate(parts))[start:start + 3]:
            add_file(spark, feed, part, LINE_SCHEMA, k)
        start_hot_items(file_feed(spark, f"{feed}/*.parquet", files_per_batch=1), ranking, checkpoint,
                        repair=True).awaitTermination()
    events = behavior_events(spark.createDataFrame(rows, LINE_SCHEMA)).where("behavior = 'pv'")
    columns = ["window_end", "rank", "item_id", "view_count"]
    assert rows_of(latest_rankings(spark, ranking), columns) == rows_of(sliding_top_n(events, "item_id", 3), columns)


def live_pairs(spark, tmp_path, orders, receipts, idle=None):
    folders = [str(tmp_path / n) for n in ("orders", "receipts")]
    out = {n: str(tmp_path / n) for n in ("results", "dropped", "checkpoint")}
    cuts = max(len(orders), len(receipts))
    for start, stop in ((0, cuts // 2), (cuts // 2, cuts)):
        for k in range(start, stop):
            for folder, parts, schema in zip(folders, (orders, receipts), (ORDER_SCHEMA, RECEIPT_SCHEMA)):
                if k < len(parts) and parts[k]:
                    add_file(spark, folder, parts[k], schema, k)
        streams = [file_feed(spark, f"{f}/*.parquet", s, files_per_batch=1)
                   for f, s in zip(folders, (ORDER_SCHEMA, RECEIPT_SCHEMA))]
        start_pairs(*streams, out["results"], out["dropped"], out["checkpoint"], idle=idle).awaitTermination()
    return read_batches(spark, out["results"]), read_batches(spark, out["dropped"])


def test_live_pairs_equal_the_batch_join(spark, tmp_path):
    rng = random.Random(2)
    orders = [(i, i, rng.choice(["pay", "other"]), rng.choice(["a", "b", f"t{i}", f"t{i}", None, ""]), 1000 + i // 2 - rng.choice([0, 0, 1, 9]))
              for i in range(60)] + [(60, 1, "pay", "top", 2**63 - 1)]
    receipts = [(i, rng.choice(["a", f"t{i}", f"t{i}", ""]), "card", 1000 + i // 2 + rng.choice([0, 1, -1])) for i in range(60)]
    receipts += [(60, "top", "card", 2**63 - 3), (61, "low", "card", -2**63)]
    ends = [(99, 0, "end", "", LAST_SECOND)], [(99, "end-of-input", "none", LAST_SECOND)]
    results, dropped = live_pairs(spark, tmp_path, [orders[:13], orders[13:15], orders[15:], ends[0]],
                                  [receipts[:30], receipts[30:31], receipts[31:], ends[1]])
    gone = {tuple(r) for r in dropped.select("feed", "seq").collect()}
    newest = {pairs.PAY: 0, pairs.RECEIPT: 0}
    for feed, rows in ((pairs.PAY, orders), (pairs.RECEIPT, receipts)):
        for row in rows:
            assert (feed, row[0]) not in gone or row[-1] < newest[feed] - 1
            newest[feed] = max(newest[feed], row[-1])
    left = [[r for r in rows + end if (feed, r[0]) not in gone] for feed, rows, end in
            ((pairs.PAY, orders, ends[0]), (pairs.RECEIPT, receipts, ends[1]))]
    want = pairs_within(payment_events(spark.createDataFrame(left[0], ORDER_SCHEMA)),
                        spark.createDataFrame(left[1], RECEIPT_SCHEMA))
    assert rows_of(results, RESULT_COLUMNS) == rows_of(want, RESULT_COLUMNS)


def test_payments_appear_while_no_receipts_arrive(spark, tmp_path):
    orders = [[(1, 1, "pay", "a", 1000)], [(2, 2, "pay", "b", 1500)], [(3, 3, "pay", "c", 2000)], [(4, 4, "pay", "d", 2001)]]
    receipts = [[(1, "z", "card", 1000)], [], [], [(2, "d", "card", 1999)]]
    results, dropped = live_pairs(spark, tmp_path, orders, receipts, idle=60)
    assert rows_of(results, ["status", "pay_seq", "receipt_seq"]) == [
        ("matched", 4, 2), ("unmatched_payment", 1, None), ("unmatched_payment", 2, None), ("unmatched_receipt", None, 1)]
    assert dropped.isEmpty()
