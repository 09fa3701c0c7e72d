"""Sliding-window counts and per-window rankings.

A sliding window of ``size`` seconds starting every ``slide`` seconds is
named by its exclusive end ``e`` (a multiple of ``slide``) and holds the
events with ``e - size <= t < e``; each event therefore lies in
``size / slide`` windows.

Rather than copying every event into each of its windows (Spark's
``F.window`` expands the raw rows), events are first counted per key and
*pane* (the slide-long slice they fall in).  The pane step runs a map-side
partial aggregation, so a key that holds a large share of all events -- one
hot item or URL -- reaches the shuffle as one row per pane and task, not as
its raw rows.  Window counts are then derived from the pane counts without
a second aggregation (see :func:`sliding_counts`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import floor_div
from shoplens.session import cut_lineage

# Windows per time slice: one task holds a key's change points of one slice.
SLICE_WINDOWS = 64


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def pane_start(time_col: Column, slide: int) -> Column:
    """Start of the ``slide``-long pane holding ``time_col``; the lowest pane starts where 64 bits do."""
    start = F.try_subtract(time_col, F.pmod(time_col, F.lit(slide).cast("bigint")))
    return F.when(time_col.isNotNull(), F.coalesce(start, F.lit(-2 ** 63)))


def window_ends(pane: Column, size: int, slide: int) -> Column:
    """Array of the ends of every window that contains the pane starting at ``pane``, as far as 64 bits hold them."""
    number = floor_div(pane, slide)
    ends = F.transform(F.sequence(number + F.lit(1), number + F.lit(size // slide)),
                       lambda end: F.try_multiply(end, F.lit(slide).cast("bigint")))
    return F.filter(ends, lambda end: end.isNotNull())


def pane_counts(events: DataFrame, key: str | Sequence[str], time_col: str = "event_time",
                slide: int = 300) -> DataFrame:
    """Events per key and pane: columns ``key..., pane, n``."""
    keys = _keys(key)
    return (events
            .select(*keys, pane_start(F.col(time_col), slide).alias("pane"))
            .groupBy(*keys, "pane")
            .agg(F.count(F.lit(1)).alias("n")))


def _stretches(events: DataFrame, keys: list[str], time_col: str, size: int,
               slide: int) -> DataFrame:
    """Per key, the stretches ``[_at, _until)`` of windows with a constant count ``_level``.

    Panes and windows are numbered: pane ``p`` starts, and window ``p`` ends, at ``p * slide``.  Numbers
    exist for every 64-bit time.  Pane ``p`` counts in ``size / slide`` windows from ``p + 1`` on.  So
    per key the window count only changes where a pane's events enter and where they leave; a running sum over each key's change points, in time order,
    gives the count between consecutive change points.  Only two rows per
    pane are shuffled, and a key's change points number at most two per
    pane, however many events it has.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    return stretches_from_panes(pane_counts(events, keys, time_col, slide), keys, size, slide)


def stretches_from_panes(panes: DataFrame, keys: list[str], size: int, slide: int,
                         value_cols: tuple[str, ...] = ("n",)) -> DataFrame:
    """Stretches of constant windowed sums from per-pane values ``keys..., pane, n``.

    With several ``value_cols`` each gets its own running sum (``_level``
    for the first, ``_level_<col>`` for the others); a stretch is kept while
    the first sum is positive.

    The sums run per key and *time slice* (``SLICE_WINDOWS`` windows long), so
    the history of one busy key is spread over many tasks.  A pane whose
    windows reach into the next slice changes the sums of both, and stretches
    end at slice edges.
    """
    length = size // slide
    span = F.lit(SLICE_WINDOWS * length).cast("bigint")
    first, rest = value_cols[0], value_cols[1:]
    begin = F.col("pane") + F.lit(1)
    end = begin + F.lit(length)
    last = end - F.lit(1)
    slices = F.sequence(begin - F.pmod(begin, span), last - F.pmod(last, span), span)
    sliced = panes.withColumn("pane", floor_div(F.col("pane"), slide)).select(
        *keys, "pane", *value_cols, F.explode(slices).alias("_slice"))
    enter = F.struct(F.greatest(begin, "_slice").alias("_at"), F.col(first).alias("_delta"),
                     *[F.col(c).alias(f"_d_{c}") for c in rest])
    leave = F.struct(F.least(end, F.col("_slice") + span).alias("_at"),
                     (-F.col(first)).alias("_delta"),
                     *[(-F.col(c)).alias(f"_d_{c}") for c in rest])
    changes = sliced.select(*keys, "_slice", F.inline(F.array(enter, leave)))
    by_time = Window.partitionBy(*keys, "_slice").orderBy("_at")
    upto = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    extra = [F.sum(f"_d_{c}").over(upto).alias(f"_level_{c}") for c in rest]
    levels = changes.select(*keys, "_at", F.sum("_delta").over(upto).alias("_level"), *extra,
                            F.lead("_at").over(by_time).alias("_until"))
    return levels.where((F.col("_level") > 0) & (F.col("_until") > F.col("_at")))


def expand_stretches(stretches: DataFrame, keys: list[str], slide: int, count_col: str) -> DataFrame:
    """One row for each key and window of the stretches, named by the window's end."""
    ends = F.sequence(F.col("_at"), F.col("_until") - F.lit(1))
    spread = stretches.select(*keys, F.explode(ends).alias("_number"), F.col("_level").alias(count_col))
    # Times at the upper limit lie in windows that end beyond it; those have no name.
    return spread.select(*keys, F.try_multiply("_number", F.lit(slide).cast("bigint")).alias("window_end"),
                         count_col).where(F.col("window_end").isNotNull())


def sliding_counts(events: DataFrame, key: str | Sequence[str], time_col: str = "event_time",
                   size: int = 3600, slide: int = 300,
                   count_col: str = "view_count") -> DataFrame:
    """Count events per key in every sliding window that holds at least one.

    Returns ``key..., window_end, <count_col>``.  ``size`` must be a
    multiple of ``slide``.  Windows without events give no rows.  Counts
    come from per-key stretches of constant count (see :func:`_stretches`),
    expanded into their window ends by a generator after the last shuffle,
    instead of copying every pane into ``size / slide`` windows and
    aggregating them again.
    """
    keys = _keys(key)
    return expand_stretches(_stretches(events, keys, time_col, size, slide), keys, slide, count_col)


def sliding_top_n(events: DataFrame, key: str, n: int, time_col: str = "event_time",
                  size: int = 3600, slide: int = 300, count_col: str = "view_count",
                  rank_col: str = "rank", prune_from: int = 32) -> DataFrame:
    """The ``n`` keys with the highest counts in every sliding window.

    Returns ``window_end, rank, key, <count_col>`` like
    :func:`top_n_per_window` over :func:`sliding_counts`, without expanding
    every key into every window.  Window ends are grouped into chunks of
    about ``sqrt(size / slide)`` windows.  In each chunk the ``n``-th highest
    count among the stretches spanning the *whole* chunk is a floor that
    every window of the chunk reaches ``n`` times; a stretch below it can
    never enter that chunk's top ``n`` and is dropped before expansion.
    The pruning pays off when a pane spans many windows (at least
    ``prune_from``); with fewer, every stretch is expanded directly.
    """
    stretches = _stretches(events, [key], time_col, size, slide)
    return top_n_from_stretches(stretches, key, n, size, slide, count_col, rank_col, prune_from)


def top_n_from_stretches(stretches: DataFrame, key: str, n: int, size: int, slide: int,
                         count_col: str = "view_count", rank_col: str = "rank",
                         prune_from: int = 32) -> DataFrame:
    """Top ``n`` keys per window from per-key stretches (see :func:`sliding_top_n`)."""
    if size // slide < prune_from:
        top = top_n_per_window(expand_stretches(stretches, [key], slide, count_col), key, n, count_col,
                               rank_col=rank_col)
        return top.select("window_end", rank_col, key, count_col)
    windows_per_chunk = max(1, round(math.sqrt(size // slide)))
    width = F.lit(windows_per_chunk).cast("bigint")
    first = F.col("_at") - F.pmod(F.col("_at"), width)
    last = (F.col("_until") - F.lit(1)) - F.pmod(F.col("_until") - F.lit(1), width)
    pieces = stretches.select(key, "_at", "_until", "_level",
                              F.explode(F.sequence(first, last, width)).alias("_chunk"))
    spans = (F.col("_at") <= F.col("_chunk")) & (F.col("_until") >= F.col("_chunk") + width)
    best = Window.partitionBy("_chunk").orderBy(F.col("_level").desc())
    floors = (pieces.where(spans).withColumn("_r", F.row_number().over(best))
              .where(F.col("_r") <= n).groupBy("_chunk")
              .agg(F.max(F.when(F.col("_r") == n, F.col("_level"))).alias("_floor")))
    kept = (pieces.join(floors, "_chunk", "left")
            .where(F.col("_floor").isNull() | (F.col("_level") >= F.col("_floor"))))
    clipped = kept.select(key, F.greatest("_at", "_chunk").alias("_at"),
                          F.least("_until", F.col("_chunk") + width).alias("_until"), "_level")
    counts = expand_stretches(clipped, [key], slide, count_col)
    top = top_n_per_window(counts, key, n, count_col, rank_col=rank_col)
    return top.select("window_end", rank_col, key, count_col)


def rank_in_window(counts: DataFrame, key: str, count_col: str = "view_count",
                   window_col: str = "window_end", rank_col: str = "rank",
                   pieces: int | None = None) -> DataFrame:
    """Number the keys of each window 1, 2, ... by count descending, ties by key ascending.

    A window may hold very many keys, so the ranking is not done in one
    task per window.  Rows are range-partitioned in rank order into
    ``pieces`` slices (default: the shuffle partition count); each slice
    numbers its rows per window, and a small table of piece sizes (one row
    per slice and window) supplies the offset of every piece within its
    window.
    """
    spark = counts.sparkSession
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(window_col), F.col(count_col).desc(), F.col(key).asc()]
    # Stored once: both uses below must see the same slices, whatever Spark recomputes.
    sliced = cut_lineage(counts.repartitionByRange(pieces, *order).withColumn(
        "_piece", F.spark_partition_id()))
    local = Window.partitionBy("_piece", window_col).orderBy(F.col(count_col).desc(),
                                                             F.col(key).asc())
    numbered = sliced.withColumn("_local", F.row_number().over(local))
    sizes = sliced.groupBy("_piece", window_col).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(window_col).orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("_piece", window_col,
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(offsets, ["_piece", window_col])
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_piece", "_local", "_offset")


def top_n_per_window(counts: DataFrame, key: str, n: int, count_col: str = "view_count",
                     window_col: str = "window_end", rank_col: str = "rank") -> DataFrame:
    """The ``n`` highest-ranked keys of every window (fewer when a window has fewer).

    ``row_number() <= n`` lets Spark insert a group limit on both sides of
    the shuffle, so each task forwards at most ``n`` rows per window and a
    window's final ranking sorts at most ``n`` rows per task.
    """
    order = Window.partitionBy(window_col).orderBy(F.col(count_col).desc(), F.col(key).asc())
    ranked = counts.withColumn(rank_col, F.row_number().over(order))
    return ranked.where(F.col(rank_col) <= n)
