"""Arrival-order lateness: how far an event trails the feed's newest earlier event.

A feed replayed in arrival order (ascending ``seq``) advances event time
as the largest ``event_time`` seen so far.  A streaming job with a lateness
allowance ``delay`` closes a window ending at ``e`` once that maximum reaches
``e + delay``; an event arriving afterwards misses the window.

The running maximum is a prefix scan over the whole feed.  Instead of one
global ordered window (a single task), rows are cut into fixed blocks of
``seq``: each block computes its own running maximum in parallel, a per-block
maximum table (one row per block) supplies the carry from all earlier blocks,
and the two meet in a join on the block id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import floor_div, shifted
from shoplens.session import cut_lineage


def with_max_earlier(events: DataFrame, order_col: str = "seq", time_col: str = "event_time",
                     out_col: str = "max_earlier_time", block_rows: int = 1 << 18,
                     materialize: bool = True) -> DataFrame:
    """Add ``out_col``: the largest ``time_col`` among rows with a smaller ``order_col``.

    NULL for the first row.  ``order_col`` must be unique.  The events are
    read twice (running maxima and block maxima); with ``materialize`` they
    are first written once to the shared checkpoint folder, so an expensive
    upstream step such as parsing raw lines runs once.
    """
    if materialize:
        events = cut_lineage(events)
    blocked = events.withColumn("_block", floor_div(F.col(order_col), block_rows))
    running = Window.partitionBy("_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local_max", F.max(time_col).over(running))
    per_block = blocked.groupBy("_block").agg(F.max(time_col).alias("_block_max"))
    # One row per block: the ordered scan below is over block maxima only.
    carried = per_block.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry"))
    joined = local.join(carried, "_block", "left")
    return joined.withColumn(out_col, F.greatest("_local_max", "_carry")).drop(
        "_block", "_local_max", "_carry")


def closed_window_count(time_col: Column, max_earlier: Column, size: int, slide: int,
                        delay: int) -> Column:
    """How many of an event's windows were already closed when it arrived.

    The event's windows end at the multiples of ``slide`` in
    ``(t, t + size]``; a window ending at ``e`` is closed once
    ``e <= max_earlier - delay``.
    """
    # An end beyond 64 bits is null, which least() leaves out: no clock gets there.
    limit = F.least(F.try_add(time_col, F.lit(size)), shifted(max_earlier, -delay))
    closed = floor_div(limit, slide) - floor_div(time_col, slide)
    return F.greatest(closed, F.lit(0)).cast("int")


def late_rows(events: DataFrame, size: int, slide: int, delay: int,
              keep: Column | None = None, order_col: str = "seq",
              time_col: str = "event_time") -> DataFrame:
    """Rows that arrive after at least one of their windows has closed.

    Adds ``max_earlier_time`` and ``closed_windows`` (1 to ``size/slide``).
    The running maximum is taken over all of ``events``; ``keep`` then
    restricts which rows are reported (e.g. page views only).
    """
    scanned = with_max_earlier(events, order_col, time_col)
    closed = closed_window_count(F.col(time_col), F.col("max_earlier_time"), size, slide, delay)
    scanned = scanned.withColumn("closed_windows", closed)
    late = scanned.where(F.col("max_earlier_time").isNotNull() & (F.col("closed_windows") > 0))
    return late if keep is None else late.where(keep)
