"""Live window jobs: sliding-window counts, per-window top-N and leaderboard reports.

A micro-batch first sums its events per key and *pane* (one slide long) and adds these few rows to a
table.  When event time passes the end of windows, their counts are summed from the panes they span,
with the operators of the batch jobs, and written once.  So an event is never copied into the 12
or 120 windows that hold it, and a busy key costs one row per pane.

Event time is that of the newest parsed event, of whatever kind, less the allowance.  An event that
comes late still counts in those of its windows that are open.  With ``repair`` it counts in all:
windows already published are ranked again and replaced.

What a job knows lies in small tables beside its checkpoint, written under the id of the
micro-batch.  A batch repeated after a stop reads what the one before it left and replaces its own rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import floor_div
from shoplens.functions.reports import item_report, url_report
from shoplens.operators.windows import (
    expand_stretches, pane_start, stretches_from_panes, top_n_from_stretches, top_n_per_window, window_ends)
from shoplens.plans.items import ITEM_DELAY, ITEM_SLIDE, ITEM_TOP_N, ITEM_WINDOW
from shoplens.plans.urls import URL_DELAY, URL_SLIDE, URL_TOP_N, URL_WINDOW
from shoplens.sources.lines import access_events, behavior_events
from shoplens.streaming.keyed import LAST_SECOND
from shoplens.streaming.sinks import batch_folder, publish_batch, write_batch

CLOCK = "newest bigint, recent array<struct<batch:bigint,last:bigint>>"


def pane_sums(events: DataFrame, key: str, slide: int) -> DataFrame:
    """``key, pane, n`` of the events that ``counts``, each with the newest event time behind it.

    Events that do not count share a row without key; times that no clock reaches do not advance it.
    """
    counts = F.coalesce("counts", F.lit(False))
    return (events.select(F.when(counts, F.col(key)).alias(key), counts.alias("counts"),
                          F.when(counts, pane_start(F.col("event_time"), slide)).alias("pane"),
                          F.when(F.col("event_time") <= LAST_SECOND, F.col("event_time")).alias("newest"))
            .groupBy(key, "pane").agg(F.count_if("counts").alias("n"), F.max("newest").alias("newest")))


def start_windows(events: DataFrame, key: str, size: int, slide: int, delay: int, checkpoint: str,
                  publish: Callable[[DataFrame, DataFrame | None, int], None], repair: bool = False,
                  trigger: dict | None = None):
    """Run a window job over a stream of ``key, event_time, counts``.

    For every micro-batch, ``publish`` gets the stretches of constant count of the windows that it closes and,
    with ``repair``, the counts of closed windows that late events changed.
    """
    panes_path, clock_path = f"{checkpoint}-panes", f"{checkpoint}-clock"
    lowest, reach = -2 ** 63 // slide - 1, size // slide

    def closed(newest: int | None) -> int:
        """Number of the last window that event time has passed; all have, once the input has ended."""
        if newest is None:
            return lowest
        return 2 ** 63 // slide + reach if newest >= LAST_SECOND else (newest - delay) // slide

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(pane_sums(batch, key, slide), panes_path, batch_id)
        new = spark.read.parquet(batch_folder(panes_path, batch_id))
        seen = new.agg(F.max("newest"), F.max("pane")).first()
        before, recent = None, []
        if batch_id:
            before, recent = spark.read.parquet(batch_folder(clock_path, batch_id - 1)).first()
        newest = max((t for t in (before, seen[0]) if t is not None), default=None)
        first, last = closed(before) + 1, closed(newest)
        if seen[1] is not None:
            recent = [*recent, (batch_id, seen[1])]
        # Batches with a pane that reaches a window still open.
        recent = [(b, pane) for b, pane in recent if pane // slide + reach >= first]
        panes = spark.read.schema(new.schema).parquet(*[batch_folder(panes_path, b) for b, _ in recent]) if recent else new
        start = max((first - reach) * slide, -2 ** 63)
        sums = panes.where(F.col("pane") >= F.lit(start)).groupBy(key, "pane").agg(F.sum("n").alias("n"))
        closing = stretches_from_panes(sums, [key], size, slide).select(
            key, F.greatest("_at", F.lit(first)).alias("_at"), F.least("_until", F.lit(last + 1)).alias("_until"),
            "_level").where(F.col("_until") > F.col("_at"))
        publish(closing, repaired_counts(new, panes_path, key, size, slide, first) if repair else None, batch_id)
        write_batch(spark.createDataFrame([(newest, recent)], CLOCK).coalesce(1), clock_path, batch_id)

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def repaired_counts(new: DataFrame, panes_path: str, key: str, size: int, slide: int, first_open: int) -> DataFrame | None:
    """Counts of the windows before ``first_open`` that the panes ``new`` belong to, over all panes so far."""
    ends = F.filter(window_ends(F.col("pane"), size, slide), lambda end: floor_div(end, slide) < F.lit(first_open))
    windows = new.select(F.explode(ends).alias("window_end")).distinct()
    low, high = windows.agg(F.min("window_end"), F.max("window_end")).first()
    if low is None:
        return None
    near = new.sparkSession.read.schema(new.schema).parquet(panes_path).where(
        F.col("pane").between(max(low - size, -2 ** 63), high))
    sums = near.groupBy(key, "pane").agg(F.sum("n").alias("n"))
    return (sums.select(key, "n", F.explode(window_ends(F.col("pane"), size, slide)).alias("window_end"))
            .join(windows, "window_end", "left_semi").groupBy("window_end", key).agg(F.sum("n").alias("view_count")))


def start_counts(events: DataFrame, key: str, size: int, slide: int, delay: int, counts_path: str, checkpoint: str,
                 trigger: dict | None = None):
    """Write every window's counts once, when it closes: ``window_end, key, view_count``."""
    def publish(closing: DataFrame, late: DataFrame | None, batch_id: int) -> None:
        counts = expand_stretches(closing, [key], slide, "view_count")
        write_batch(counts.select("window_end", key, "view_count"), counts_path, batch_id)
    return start_windows(events, key, size, slide, delay, checkpoint, publish, trigger=trigger)


def start_top_n(events: DataFrame, key: str, n: int, size: int, slide: int, delay: int, ranking_path: str,
                checkpoint: str, report=None, report_path: str | None = None, repair: bool = False,
                trigger: dict | None = None):
    """Write every window's top ``n`` (and report) when it closes.

    Reports of one micro-batch are written sorted by ``window_end``; windows close in increasing order of
    their end, so reports arrive in window order.  With ``repair``, read the rankings with
    :func:`latest_rankings`.
    """
    def publish(closing: DataFrame, late: DataFrame | None, batch_id: int) -> None:
        columns = ["window_end", "rank", key, "view_count"]
        ranked = top_n_from_stretches(closing, key, n, size, slide).select(*columns)
        if late is not None:
            ranked = ranked.unionByName(top_n_per_window(late, key, n).select(*columns))
        publish_batch(ranked, ranking_path, batch_id)
        if report is not None and report_path:
            written = closing.sparkSession.read.parquet(batch_folder(ranking_path, batch_id))
            write_batch(report(written).orderBy("window_end"), report_path, batch_id)
    return start_windows(events, key, size, slide, delay, checkpoint, publish, repair, trigger)


def latest_rankings(spark, ranking_path: str) -> DataFrame:
    """The rankings as last corrected: of each window, the rows of the newest micro-batch that ranked it.

    A micro-batch's rows appear all at once, so no window is ever seen half or twice.
    """
    rows = spark.read.parquet(ranking_path)
    newest = rows.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["window_end", "batch"], "left_semi").drop("batch")


def page_view_stream(lines: DataFrame) -> DataFrame:
    """Behaviour events of which the page views count; every parsed line advances event time."""
    return behavior_events(lines).select("item_id", "event_time", (F.col("behavior") == F.lit("pv")).alias("counts"))


def request_stream(lines: DataFrame) -> DataFrame:
    """Requests, all of which count."""
    return access_events(lines).select("url", "event_time", F.lit(True).alias("counts"))


def start_item_counts(lines: DataFrame, counts_path: str, checkpoint: str, trigger: dict | None = None):
    """Page views per item and window from a stream of raw behaviour lines."""
    return start_counts(page_view_stream(lines), "item_id", ITEM_WINDOW, ITEM_SLIDE, ITEM_DELAY, counts_path,
                        checkpoint, trigger)


def start_url_counts(lines: DataFrame, counts_path: str, checkpoint: str, trigger: dict | None = None):
    """Hits per URL and window from a stream of raw access-log lines."""
    return start_counts(request_stream(lines), "url", URL_WINDOW, URL_SLIDE, URL_DELAY, counts_path, checkpoint, trigger)


def start_hot_items(lines: DataFrame, ranking_path: str, checkpoint: str,
                    report_path: str | None = None, n: int = ITEM_TOP_N,
                    delay: int = ITEM_DELAY, repair: bool = False, trigger: dict | None = None):
    """The live hot items job: the top ``n`` of every closed window, plus its report."""
    return start_top_n(page_view_stream(lines), "item_id", n, ITEM_WINDOW, ITEM_SLIDE, delay, ranking_path, checkpoint,
                       item_report, report_path, repair, trigger)


def start_hot_urls(lines: DataFrame, ranking_path: str, checkpoint: str,
                   report_path: str | None = None, n: int = URL_TOP_N,
                   delay: int = URL_DELAY, repair: bool = False, trigger: dict | None = None):
    """The live hot URLs job: the top ``n`` of every closed window, plus its report."""
    return start_top_n(request_stream(lines), "url", n, URL_WINDOW, URL_SLIDE, delay, ranking_path, checkpoint,
                       url_report, report_path, repair, trigger)
