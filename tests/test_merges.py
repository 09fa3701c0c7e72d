"""Incremental tables end equal to the batch result, whatever the cut points."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.plans import items, merges, orders
from shoplens.sources.tables import read_table
from tests.conftest import data_dir


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _slices(df, edges):
    bounds = [None, *edges, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        yield part


@pytest.mark.parametrize("edges", [[], [40000], [5000, 100000, 250000]])
def test_hot_items_table_matches_batch(spark, edges):
    folder = data_dir("sf0.001")
    table = merges.HotItemsTable(spark, os.path.join(tempfile.mkdtemp(), "hot"))
    lines = read_table(spark, folder, "behavior_log").select("seq", "value")
    for part in _slices(lines, edges):
        table.apply(part)
        table.apply(part)
    expected = items.hot_items(spark, folder)
    assert _sorted(table.read()) == _sorted(expected.select(*table.read().columns))


def test_hot_items_table_replaces_only_touched_windows(spark):
    folder = data_dir("sf0.001")
    table = merges.HotItemsTable(spark, os.path.join(tempfile.mkdtemp(), "hot"))
    lines = read_table(spark, folder, "behavior_log").select("seq", "value")
    first, second = _slices(lines, [200000])
    table.apply(first)
    before = {tuple(r) for r in table.read().collect()}
    touched_ends = {r[0] for r in items.hot_items_of(
        items.page_views(items.behavior_events(second))).select("window_end").collect()}
    table.apply(second)
    after = {tuple(r) for r in table.read().collect()}
    assert {r for r in before if r[0] not in touched_ends} <= after


@pytest.mark.parametrize("edges", [[], [60000], [10000, 150000, 300000]])
def test_order_outcomes_table_matches_batch(spark, edges):
    folder = data_dir("odd")
    table = merges.OrderOutcomesTable(spark, os.path.join(tempfile.mkdtemp(), "orders"))
    rows = read_table(spark, folder, "order_log").select("seq", "order_id", "event_type",
                                                         "event_time")
    for part in _slices(rows, edges):
        table.apply(part)
        table.apply(part)
    expected = orders.order_timeout_outcomes(spark, folder)
    assert _sorted(table.read()) == _sorted(expected)


def test_registered_merges(spark):
    folder = data_dir("sf0.001")
    assert _sorted(merges.hot_items_merge(spark, folder)) == _sorted(items.hot_items(spark, folder))
    assert _sorted(merges.order_outcomes_merge(spark, folder)) == _sorted(
        orders.order_timeout_outcomes(spark, folder))


def test_hot_items_table_recovers_from_a_failed_commit(spark, monkeypatch):
    folder = data_dir("sf0.001")
    table = merges.HotItemsTable(spark, os.path.join(tempfile.mkdtemp(), "hot"))
    lines = read_table(spark, folder, "behavior_log").select("seq", "value")
    first, second = _slices(lines, [150000])
    table.apply(first)

    def lost(*args, **kwargs):
        raise RuntimeError("driver lost before the batch was logged")

    monkeypatch.setattr(merges, "record_batch", lost)
    with pytest.raises(RuntimeError):
        table.apply(second)
    monkeypatch.undo()
    table.apply(second)
    expected = items.hot_items(spark, folder)
    assert _sorted(table.read()) == _sorted(expected.select(*table.read().columns))


def test_a_batch_of_lines_is_read_twice_at_most(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up page views, one a minute.
    lines = spark.range(500).selectExpr("id as seq", "concat('1,', id % 5, ',1,pv,', 1700000000 + id * 60) as value")
    merges.HotItemsTable(spark, os.path.join(tempfile.mkdtemp(), "hot")).apply(lines.mapInArrow(counted, lines.schema))
    assert read.value <= 2 * 500        # once for the range of seq, once for the counts
