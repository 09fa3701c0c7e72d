"""Live keyed jobs use every row that is on time and report every other row, however batches are cut."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.streaming.keyed import LAST_SECOND
from shoplens.streaming.patterns import start_login_warnings, start_order_outcomes
from shoplens.streaming.reconcile import start_reconcile
from shoplens.streaming.sinks import read_batches
from shoplens.streaming.sources import LINE_SCHEMA, ORDER_SCHEMA, RECEIPT_SCHEMA, file_feed

# All rows, log-ins and addresses are made up for the tests.  FAR ends the input.
FAR = LAST_SECOND - 60


def land(spark, rows, schema):
    """One file, and so one micro-batch, for each row."""
    folder = tempfile.mkdtemp()
    for k, row in enumerate(rows):
        path = os.path.join(folder, f"{k:03d}")
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(folder, f"{k:03d}.parquet"))
                os.utime(os.path.join(folder, f"{k:03d}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))
    return file_feed(spark, os.path.join(folder, "*.parquet"), schema, files_per_batch=1)


@pytest.fixture
def out():
    folder = tempfile.mkdtemp()
    return lambda name: os.path.join(folder, name)


def test_orders_of_one_second_in_many_batches(spark, out):
    rows = [(1, 1, "create", None, 1000), (2, 2, "create", None, 1000), (3, 3, "create", None, 1000),
            (4, 1, "pay", "t", 1000), (5, 9, "create", None, 5000), (6, 8, "create", None, 3500),
            (7, 7, "create", None, (1 << 63) - 1), (8, 99, "other", None, FAR), (9, 99, "other", None, FAR + 1)]
    start_order_outcomes(land(spark, rows, ORDER_SCHEMA), out("paid"), out("late"), out("dropped"), out("ck")).awaitTermination()
    assert [r.create_seq for r in read_batches(spark, out("paid")).collect()] == [1]
    assert sorted(r.create_seq for r in read_batches(spark, out("late")).collect()) == [2, 3, 5, 7]
    assert sorted(tuple(r[c] for c in ("seq", "order_id", "event_type", "event_time"))
                  for r in read_batches(spark, out("dropped")).collect()) == [
        (6, 8, "create", 3500)]


def test_a_login_at_the_limit_counts(spark, out):
    top, low = 2**63 - 1, -2**63
    rows = [(-1, f"8,1.1.1.1,fail,{low}"), (0, f"8,1.1.1.1,fail,{low + 1}"), (1, "5,1.1.1.1,fail,1000"), (2, "6,1.1.1.1,success,1002"), (3, "5,1.1.1.1,fail,1001"), (4, "6,1.1.1.1,fail,900"),
            (7, f"9,1.1.1.1,fail,{top}"), (8, f"9,1.1.1.1,fail,{top - 9}"), (9, f"9,1.1.1.1,fail,{top - 30}"),
            (5, f"7,1.1.1.1,success,{FAR}"), (6, f"7,1.1.1.1,success,{FAR + 9}")]
    start_login_warnings(land(spark, rows, LINE_SCHEMA), out("warned"), out("dropped"), out("ck")).awaitTermination()
    assert sorted((r.first_seq, r.last_seq) for r in read_batches(spark, out("warned")).collect()) == [(-1, 0), (1, 3), (8, 7)]
    assert [(r.feed, r.seq) for r in read_batches(spark, out("dropped")).collect()] == [(None, 4)]


def test_large_order_ids_come_back_whole(spark, out):
    big = 9007199254740993
    orders = [(1, big, "pay", "a", 1002), (2, big + 2, "pay", "b", 1001), (3, 1, "other", None, FAR), (4, 1, "other", None, FAR + 9)]
    receipts = [(1, "a", "card", 1002), (2, "b", "card", 1001), (3, "z", "card", FAR), (4, "z", "card", FAR + 9)]
    paths = {s: out(s) for s in ("matched", "unmatched_payment", "unmatched_receipt", "superseded")}
    start_reconcile(land(spark, orders, ORDER_SCHEMA), land(spark, receipts, RECEIPT_SCHEMA), paths,
                    out("dropped"), out("ck")).awaitTermination()
    assert sorted(r.order_id for r in read_batches(spark, paths["matched"]).collect()) == [big, big + 2]
