"""Live orders and payments hold back only what a later row can change, and then give the results of the batch jobs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplens.operators.reconcile import RESULT_COLUMNS, reconcile
from shoplens.plans.orders import OUTCOME_COLUMNS, outcomes
from shoplens.streaming.patterns import open_creations, settled_outcomes, start_order_outcomes
from shoplens.streaming.reconcile import PAY, RECEIPT, settled_pairs, waiting_events
from shoplens.streaming.settling import ENDED
from shoplens.streaming.sinks import batch_folder, read_batches
from shoplens.streaming.sources import ORDER_SCHEMA, file_feed


def test_only_open_creations_wait_between_batches(spark, tmp_path):
    # Made-up orders, one a minute, each paid after 30 s; the last 15 creations without a payment are still open.
    rows = [(2 * k, k, "create", None, 60 * k) for k in range(1, 200)]
    rows += [(2 * k + 1, k, "pay", "t", 60 * k + 30) for k in range(1, 180)]
    spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing"))
    paths = [str(tmp_path / name) for name in ("paid", "late", "dropped", "ck")]
    start_order_outcomes(file_feed(spark, str(tmp_path / "landing"), ORDER_SCHEMA), *paths).awaitTermination()
    assert read_batches(spark, paths[0]).count() == 179
    assert sorted(r.order_id for r in read_batches(spark, paths[1]).collect()) == [180, 181, 182, 183, 184]
    waiting = spark.read.parquet(batch_folder(f"{paths[3]}-waiting", 0))
    assert sorted(r.order_id for r in waiting.collect()) == list(range(185, 200))


def test_a_small_batch_is_written_as_few_files(spark, tmp_path):
    # Made-up orders, one a minute, each paid after 30 s.
    rows = [(2 * k, k, "create", None, 60 * k) for k in range(1, 200)] + [(2 * k + 1, k, "pay", "t", 60 * k + 30) for k in range(1, 200)]
    spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing"))
    paths = [str(tmp_path / name) for name in ("paid", "late", "dropped", "ck")]
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start_order_outcomes(file_feed(spark, str(tmp_path / "landing"), ORDER_SCHEMA), *paths).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    paid = read_batches(spark, paths[0])
    assert paid.count() == 198 and len(paid.inputFiles()) == 1      # the clock stands at the last payment


def test_a_creation_held_back_is_settled_by_its_later_payment(spark):
    events = "seq bigint, order_id bigint, event_type string, event_time bigint, feed string"
    rows = [(1, 1, "create", 100, "order_log"), (2, 2, "create", 100, "order_log"), (3, 1, "create", None, "order_log"),
            (4, 1, "pay", 999, "order_log"), (5, 2, "pay", 1000, "order_log")]
    first = settled_outcomes(spark.createDataFrame(rows[:3], events), 500)
    assert [r.create_seq for r in first.where("not open").collect()] == [3]
    rest = open_creations(first.where("open")).unionByName(spark.createDataFrame(rows[3:], events))
    last = settled_outcomes(rest, 1001)
    assert last.where("open").isEmpty()
    found = first.where("not open").unionByName(last).select(*OUTCOME_COLUMNS)
    assert sorted(map(str, found.collect())) == sorted(map(str, outcomes(
        spark.createDataFrame(rows, events)).select(*OUTCOME_COLUMNS).collect()))


def test_payments_cut_into_batches_pair_as_in_one_run(spark):
    # Made-up payments and receipts of two ids: long runs, repeats and gaps around the 3 s limit.
    rng = random.Random(5)
    schema = "feed string, seq bigint, tx_id string, order_id bigint, event_type string, pay_channel string, event_time bigint"
    rows = [(rng.choice([PAY, RECEIPT]), k, rng.choice("ab"), None, None, None, rng.randrange(500, 700)) for k in range(150)]
    held, got, before = [], [], -1
    for now in (560, 601, 603, ENDED):
        new = [row for row in rows if before <= row[6] < now]
        found = settled_pairs(spark.createDataFrame(held + new, schema), now).persist()
        got += found.where("not open").select(*RESULT_COLUMNS).collect()
        held, before = [tuple(r[c] for c in ("feed", "seq", "tx_id", "order_id", "event_type", "pay_channel", "event_time"))
                        for r in waiting_events(found.where("open")).collect()], now
        assert len(held) <= 2                   # one for each id
    whole = spark.createDataFrame(rows, schema)
    exp = reconcile(whole.where(F.col("feed") == PAY), whole.where(F.col("feed") == RECEIPT)).select(*RESULT_COLUMNS)
    assert not held and sorted(map(str, got)) == sorted(map(str, exp.collect()))
