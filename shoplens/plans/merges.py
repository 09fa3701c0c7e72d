"""Incremental jobs that keep result tables current as feed batches arrive.

* :class:`HotItemsTable` keeps the hot items ranking.  Its state is the
  page-view count per item and 5-minute pane; a batch adds its pane counts,
  and only the windows whose panes changed are re-ranked and replaced.
* :class:`OrderOutcomesTable` keeps one outcome per order creation.  Its
  state is every create and pay row seen; a batch re-evaluates only the
  orders it mentions, on the days it can affect, and replaces their outcomes.

Both tables are partitioned by day and rewritten one touched day at a time.  Applying a batch twice changes nothing: rows
at or below the logged high-water mark of ``seq`` are skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.fields import floor_div, shifted
from shoplens.operators.windows import pane_counts, top_n_per_window, window_ends
from shoplens.plans.items import ITEM_SLIDE, ITEM_TOP_N, ITEM_WINDOW
from shoplens.plans.orders import OUTCOME_COLUMNS, PAY_WITHIN, outcomes
from shoplens.session import scratch_path, stored
from shoplens.sources.lines import behavior_events, page_views
from shoplens.sources.partitioned import high_water_mark, read_or_none, record_batch, replace_rows
from shoplens.sources.tables import read_table

DAY = 86400


def _day(col):
    return floor_div(col, DAY)


def _order_day(col):
    """Day of an order event; events without a time are kept with day 0."""
    return F.coalesce(_day(col), F.lit(0).cast("bigint"))


def _fresh(batch: DataFrame, mark: int | None) -> DataFrame:
    return batch if mark is None else batch.where(F.col("seq") > F.lit(mark))


def _seq_range(df: DataFrame) -> tuple[int | None, int | None]:
    row = df.agg(F.min("seq"), F.max("seq")).first()
    return row[0], row[1]


class HotItemsTable:
    """A hot items ranking table (``window_end, rank, item_id, view_count``) kept current."""

    def __init__(self, spark: SparkSession, path: str, n: int = ITEM_TOP_N,
                 size: int = ITEM_WINDOW, slide: int = ITEM_SLIDE):
        self.spark, self.path, self.n, self.size, self.slide = spark, path, n, size, slide
        self.ranking_path = os.path.join(path, "ranking")
        self.panes_path = os.path.join(path, "panes")
        self.log_path = os.path.join(path, "applied")

    def read(self) -> DataFrame:
        table = read_or_none(self.spark, self.ranking_path)
        if table is None:
            return self.spark.createDataFrame(
                [], "window_end bigint, rank int, item_id bigint, view_count bigint")
        return table.select("window_end", "rank", "item_id", "view_count")

    def apply(self, lines: DataFrame) -> None:
        """Merge one batch of raw behaviour lines (``seq, value``)."""
        mark = high_water_mark(self.spark, self.log_path)
        fresh = _fresh(lines, mark)
        low, high = _seq_range(fresh)
        if high is None:
            return
        staging = os.path.join(self.path, "_staging", f"{low}-{high}")
        delta = pane_counts(page_views(behavior_events(fresh)), "item_id", slide=self.slide)
        # The batch is parsed once; all that follows reads these few rows.
        delta = stored(delta.withColumn("day", _day(F.col("pane"))), "hot-items-batch")
        # Pane state: each touched (item, pane) gets its old count plus the batch's.
        touched_panes = delta.select("item_id", "pane", "day")
        old_panes = read_or_none(self.spark, self.panes_path)
        merged = delta if old_panes is None else old_panes.join(
            touched_panes, ["item_id", "pane", "day"], "left_semi").unionByName(delta)
        merged = merged.groupBy("item_id", "pane", "day").agg(F.sum("n").alias("n"))
        replace_rows(self.spark, self.panes_path, os.path.join(staging, "panes"), merged,
                     touched_panes, ["item_id", "pane"], "day")
        # Re-rank the windows whose panes changed, from the updated pane state.
        windows = (delta.select(F.explode(window_ends(F.col("pane"), self.size, self.slide))
                                .alias("window_end")).distinct()
                   .withColumn("day", _day(F.col("window_end"))))
        panes = self.spark.read.parquet(self.panes_path)
        first = shifted(F.col("window_end"), -self.size)
        needed = panes.join(windows.select(_day(first).alias("day")).union(
            windows.select("day")).distinct(), "day", "left_semi")
        spread = needed.select("item_id", "n", F.explode(window_ends(F.col("pane"), self.size,
                                                                     self.slide)).alias("window_end"))
        counts = (spread.join(windows.select("window_end"), "window_end", "left_semi")
                  .groupBy("window_end", "item_id").agg(F.sum("n").alias("view_count")))
        ranked = top_n_per_window(counts, "item_id", self.n).withColumn(
            "day", _day(F.col("window_end")))
        replace_rows(self.spark, self.ranking_path, os.path.join(staging, "ranking"),
                     ranked.select("window_end", "rank", "item_id", "view_count", "day"),
                     windows, ["window_end"], "day")
        record_batch(self.spark, self.log_path, low, high)


class OrderOutcomesTable:
    """An order outcome table (one row per create, keyed by ``create_seq``) kept current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.outcomes_path = os.path.join(path, "outcomes")
        self.events_path = os.path.join(path, "events")
        self.log_path = os.path.join(path, "applied")

    def read(self) -> DataFrame:
        table = read_or_none(self.spark, self.outcomes_path)
        if table is None:
            return self.spark.createDataFrame(
                [], "order_id bigint, create_seq bigint, create_time bigint, pay_time bigint, "
                    "result_msg string")
        return table.select(*OUTCOME_COLUMNS)

    def apply(self, orders: DataFrame) -> None:
        """Merge one batch of order events (``seq, order_id, event_type, event_time``)."""
        mark = high_water_mark(self.spark, self.log_path)
        fresh = _fresh(orders, mark)
        low, high = _seq_range(fresh)
        if high is None:
            return
        staging = os.path.join(self.path, "_staging", f"{low}-{high}")
        relevant = (fresh.where(F.col("event_type").isin("create", "pay"))
                    .select("seq", "order_id", "event_type", "event_time")
                    .withColumn("day", _order_day(F.col("event_time"))))
        replace_rows(self.spark, self.events_path, os.path.join(staging, "events"), relevant,
                     relevant.select("seq", "day"), ["seq"], "day")
        # A payment decides creations of its own day and, just after midnight, of the day before.
        earliest = _order_day(shifted(F.col("event_time"), -PAY_WITHIN))
        touched = relevant.select("order_id", F.explode(F.array("day", earliest)).alias("day")).distinct()
        needed = touched.select("order_id", F.explode(F.array("day", F.col("day") + 1)).alias("day")).distinct()
        events = self.spark.read.parquet(self.events_path).join(
            needed, ["order_id", "day"], "left_semi").drop("day")
        updated = outcomes(events).withColumn("day", _order_day(F.col("create_time"))).join(
            touched, ["order_id", "day"], "left_semi")
        replace_rows(self.spark, self.outcomes_path, os.path.join(staging, "outcomes"),
                     updated.select(*OUTCOME_COLUMNS, "day"), touched, ["order_id"], "day")
        record_batch(self.spark, self.log_path, low, high)


def _batches(df: DataFrame, cuts: int) -> list[DataFrame]:
    """Consecutive slices of ``df`` by ``seq``, cut at approximate quantiles."""
    edges = sorted(set(df.approxQuantile("seq", [i / cuts for i in range(1, cuts)], 0.01)))
    bounds = [None, *edges, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col("seq") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("seq") <= F.lit(hi))
        out.append(part)
    return out


def hot_items_merge(spark: SparkSession, root: str, cuts: int = 4) -> DataFrame:
    """Replay the behaviour feed in ``cuts`` batches into a hot items table; return the table.

    The second batch is applied twice to show that re-applying changes nothing.
    """
    table = HotItemsTable(spark, scratch_path(spark, "hot-items-merge"))
    lines = read_table(spark, root, "behavior_log").select("seq", "value")
    batches = _batches(lines, cuts)
    for i, batch in enumerate(batches):
        table.apply(batch)
        if i == 1:
            table.apply(batch)
    return table.read()


def order_outcomes_merge(spark: SparkSession, root: str, cuts: int = 4) -> DataFrame:
    """Replay the order feed in ``cuts`` batches into an outcome table; return the table."""
    table = OrderOutcomesTable(spark, scratch_path(spark, "order-outcomes-merge"))
    orders = read_table(spark, root, "order_log").select("seq", "order_id", "event_type",
                                                          "event_time")
    batches = _batches(orders, cuts)
    for i, batch in enumerate(batches):
        table.apply(batch)
        if i == 1:
            table.apply(batch)
    return table.read()
