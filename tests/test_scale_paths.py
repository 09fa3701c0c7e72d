"""Busy keys over long times, times at the edge of 64 bits, arrival order of files, touched days only."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from shoplens.operators.windows import sliding_counts, sliding_top_n
from shoplens.plans import merges, payments
from shoplens.sources.tables import read_text_feed
from tests.conftest import data_dir

SIZE, SLIDE = 60, 20


def _counts(events):
    """Window counts by putting every event into each of its windows."""
    found = Counter()
    for key, t in events:
        for end in range(t - t % SLIDE + SLIDE, t - t % SLIDE + SIZE + 1, SLIDE):
            found[key, end] += 1
    return dict(found)


def test_counts_cross_time_slices(spark):
    rng = random.Random(5)
    edge = 64 * SIZE
    times = [edge * k + d for k in (-1, 0, 1, 2) for d in (-61, -60, -21, -20, -1, 0, 1, 19, 20, 59)]
    events = [("a", t) for t in times] + [(rng.choice("ab"), rng.randrange(-edge, 3 * edge)) for _ in range(300)]
    df = spark.createDataFrame(events, "k string, event_time bigint")
    found = {(r.k, r.window_end): r.view_count for r in sliding_counts(df, "k", size=SIZE, slide=SLIDE).collect()}
    assert found == _counts(events)


def test_times_at_the_limits_stop_nothing(spark):
    events = [("a", 100), ("a", 2**63 - 1), ("b", -(2**63))]
    df = spark.createDataFrame(events, "k string, event_time bigint")
    for prune_from in (1, 32):
        top = sliding_top_n(df, "k", 2, size=SIZE, slide=SLIDE, prune_from=prune_from)
        lowest = -(2**63) // SLIDE * SLIDE      # the pane of "b"; windows after the last of "a" have no name
        assert sorted((r.window_end, r["rank"], r.k, r.view_count) for r in top.collect()) == [
            *((lowest + SLIDE * k, 1, "b", 1) for k in (1, 2, 3)), (120, 1, "a", 1), (140, 1, "a", 1), (160, 1, "a", 1)]


def test_text_lines_are_numbered_in_arrival_order(spark, tmp_path):
    for name, when, lines in (("z", 1000, 3), ("b", 2000, 400), ("a", 3000, 20)):
        (tmp_path / name).write_text("".join(f"{when + i}\n" for i in range(lines)))
        os.utime(tmp_path / name, (when, when))
    rows = read_text_feed(spark, str(tmp_path)).collect()
    assert len({r.seq for r in rows}) == 423
    values = [int(r.value) for r in sorted(rows, key=lambda r: r.seq)]
    assert values == sorted(values)


def test_order_batch_leaves_other_days_alone(spark, tmp_path):
    day = 86400
    table = merges.OrderOutcomesTable(spark, str(tmp_path))
    schema = "seq bigint, order_id bigint, event_type string, event_time bigint"
    table.apply(spark.createDataFrame([
        (1, 1, "create", day + 5), (2, 2, "create", 2 * day - 100), (3, 3, "create", 5 * day),
        (4, 1, "create", 3 * day - 10)], schema))
    files = lambda d: sorted(os.listdir(tmp_path / "outcomes" / f"day={d}"))
    before = {d: files(d) for d in (1, 2, 5)}
    table.apply(spark.createDataFrame([(5, 1, "pay", 3 * day + 20)], schema))
    assert files(1) == before[1] and files(5) == before[5] and files(2) != before[2]
    assert sorted((r.create_seq, r.pay_time) for r in table.read().collect() if r.pay_time) == [(4, 3 * day + 20)]
    assert table.read().count() == 4


def test_reconciliation_shuffles_its_input_once(spark):
    result = payments.payment_reconciliation(spark, data_dir("sf0.001"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*order_id", plan)) == 1
