"""Compaction under readers, outputs of one run, visitor estimates, and what the connectors send and print."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from shoplens.plans import items
from shoplens.plans.connectors import labelled_console_echo
from shoplens.plans.payments import deliver_payment_outputs
from shoplens.sources.lines import behavior_events
from shoplens.sources.tables import read_lines
from shoplens.streaming.compaction import compact, live_folders, read_live
from shoplens.streaming.sinks import records, write_batch
from shoplens.streaming.sources import numbered_records
from tests.conftest import data_dir


def seqs(spark, path):
    return sorted(r.seq for r in read_live(spark, path).collect())


def test_compaction_keeps_every_row_once(spark, tmp_path):
    path = str(tmp_path / "feed")
    def land(batch):
        write_batch(spark.range(batch * 10, batch * 10 + 10).selectExpr("id as seq", "'x' as value"), path, batch)
    for batch in range(6):
        land(batch)
    early = read_live(spark, path)                              # a reader that started before
    os.makedirs(os.path.join(path, "_merging-broken-off"))      # what an interrupted compaction leaves
    spark.range(3).selectExpr("id as seq", "'x' as value").write.parquet(os.path.join(path, "_merging-broken-off", "a"))
    compact(spark, path, "seq", file_rows=25)
    assert len(live_folders(spark, path)) == 1 and seqs(spark, path) == list(range(60))
    assert early.count() == 60
    land(6)
    assert seqs(spark, path) == list(range(70))
    for _ in range(2):
        compact(spark, path, "seq")
        assert len(live_folders(spark, path)) == 1 and seqs(spark, path) == list(range(70))


def test_outputs_of_one_run_appear_together(spark, tmp_path):
    path = str(tmp_path / "outputs")
    deliver_payment_outputs(spark, data_dir("sf0.001"), path)
    assert {"status=matched", "status=unmatched_payment", "status=unmatched_receipt"} <= set(os.listdir(path))
    with pytest.raises(FileExistsError):
        deliver_payment_outputs(spark, data_dir("sf0.001"), path)
    assert [n for n in os.listdir(tmp_path) if n != "outputs"] == []


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_visitor_estimates_stay_within_bounds(spark, dataset):
    users = defaultdict(set)
    events = behavior_events(read_lines(spark, data_dir(dataset), "behavior_log")).where("behavior = 'pv'")
    for r in events.select("user_id", "item_id", "event_time").collect():
        for k in range(1, 13):
            users[(r.event_time // 300 + k) * 300, r.item_id].add(r.user_id)
    got = {(r.window_end, r.item_id): r.visitors for r in
           items.approx_item_window_visitors(spark, data_dir(dataset)).collect()}
    assert got.keys() == users.keys()
    assert all(abs(got[k] - len(users[k])) <= max(1, 0.05 * len(users[k])) for k in got)


def test_many_visitors_are_estimated_closely(spark):
    views = spark.range(400_000).selectExpr("id as user_id", "id % 2 as item_id", "id % 3000 as event_time")
    counts = [r.visitors for r in items.window_visitors(views).where("window_end = 3000").collect()]
    assert len(counts) == 2 and all(abs(n - 200_000) < 10_000 for n in counts)


def test_messages_hold_the_line_and_its_place(spark):
    lines = spark.createDataFrame([(1, "1,2,3,pv,5"), (2, "café ✓"), (3, "")], "seq bigint, value string")
    sent = records(lines)
    assert sent.columns == ["value"] and [bytes(r.value) for r in sent.collect()] == [b"1,2,3,pv,5", "café ✓".encode(), b""]
    got = spark.createDataFrame([(0, 7, bytearray("é".encode())), (3, 7, bytearray(b"x"))], "partition int, offset bigint, value binary")
    assert [tuple(r) for r in numbered_records(got).collect()] == [(7, "é"), ((3 << 40) + 7, "x")]


def test_feeds_are_printed_under_their_names(spark, capsys):
    labelled_console_echo(spark, data_dir("sf0.001"), rows=2)
    shown = capsys.readouterr().out
    assert all(name in shown for name in ("behavior_log", "access_log", "login_log", "order_log", "receipt_log"))
