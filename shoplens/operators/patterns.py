"""Event patterns over each key's events in (event time, seq) order.

Two patterns are supported, both as batch DataFrame plans:

* :func:`consecutive_pairs` -- two neighbouring events of a key (nothing in
  between) that satisfy a first and a second predicate, less than ``within``
  seconds apart.
* :func:`followed_by` -- for every start event, the first later end event
  of the same key, with other events allowed in between; the pattern holds
  when that end comes less than ``within`` seconds after the start.

Both need each key's events in order.  Partitioning by key alone would put
a key that holds a large share of the feed (a brute-forced account, say)
into one task.  Instead rows are partitioned by key *and time bucket*
(``bucket`` seconds, at least ``within``).  An event in the first ``within``
seconds of a bucket is also copied, as a *ghost*, into the bucket before it.
A pattern that crosses a bucket boundary therefore completes inside the
earlier bucket, and a pattern can never reach further, because any event
beyond the ghosts is at least ``within`` seconds away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import floor_div


def default_bucket(within: int) -> int:
    """Bucket length for a pattern limit: wide enough that ghosts stay a small share."""
    return max(600, 8 * within)


def _bucketed(rows: DataFrame, time_col: str, bucket: int, within: int,
              ghost_rows: Column | None = None) -> DataFrame:
    """``rows`` with ``_bucket`` and ``_ghost``, plus ghost copies in the previous bucket.

    Both copies come from one pass over the input (a generator), not a union.
    """
    t = F.col(time_col)
    number = floor_div(t, bucket)
    near_start = F.pmod(t, F.lit(bucket).cast("bigint")) < F.lit(within)
    if ghost_rows is not None:
        near_start = near_start & ghost_rows
    copies = F.filter(F.array(
        F.struct(number.alias("_bucket"), F.lit(False).alias("_ghost"), F.lit(True).alias("_ok")),
        F.struct((number - F.lit(1)).alias("_bucket"), F.lit(True).alias("_ghost"),
                 near_start.alias("_ok"))), lambda c: c["_ok"])
    return rows.select("*", F.inline(copies)).drop("_ok")


def consecutive_pairs(events: DataFrame, key: str, first: Column, second: Column,
                      within: int, time_col: str = "event_time", seq_col: str = "seq",
                      bucket: int | None = None) -> DataFrame:
    """Neighbouring event pairs of one key matching ``first`` then ``second``.

    Events are ordered per key by ``(time_col, seq_col)``.  Returns one row
    per pair: ``key, first_seq, second_seq, first_time, second_time``.  An
    event between two candidates breaks the pair; overlapping pairs (three
    matching events in a row) each give a row.
    """
    bucket = bucket or default_bucket(within)
    if bucket < within:
        raise ValueError("bucket must be at least the pattern limit")
    rows = events.select(key, F.col(seq_col).alias("_seq"), F.col(time_col).alias("_t"),
                         F.coalesce(first, F.lit(False)).alias("_first"),
                         F.coalesce(second, F.lit(False)).alias("_second"))
    spread = _bucketed(rows, "_t", bucket, within)
    order = Window.partitionBy(key, "_bucket").orderBy("_t", "_seq")
    nxt = spread.select(
        key, "_seq", "_t", "_first", "_ghost",
        F.lead("_seq").over(order).alias("_next_seq"),
        F.lead("_t").over(order).alias("_next_t"),
        F.lead("_second").over(order).alias("_next_second"))
    hits = nxt.where(~F.col("_ghost") & F.col("_first") & F.col("_next_second")
                     & ((F.col("_next_t") - F.col("_t")) < F.lit(within)))
    return hits.select(key, F.col("_seq").alias("first_seq"),
                       F.col("_next_seq").alias("second_seq"),
                       F.col("_t").alias("first_time"), F.col("_next_t").alias("second_time"))


def followed_by(events: DataFrame, key: str, start: Column, end: Column, within: int,
                time_col: str = "event_time", seq_col: str = "seq",
                bucket: int | None = None) -> DataFrame:
    """For every start event, the first later end event of its key, if soon enough.

    Returns one row per start event: ``key, start_seq, start_time,
    end_time, matched``.  ``end_time`` is the time of the first end event
    after the start in ``(time_col, seq_col)`` order when it comes less than
    ``within`` seconds later; otherwise it is NULL and ``matched`` is false.
    Events that are neither start nor end cannot affect the result and are
    dropped before the shuffle.
    """
    bucket = bucket or default_bucket(within)
    if bucket < within:
        raise ValueError("bucket must be at least the pattern limit")
    rows = (events
            .select(key, F.col(seq_col).alias("_seq"), F.col(time_col).alias("_t"),
                    F.coalesce(start, F.lit(False)).alias("_start"),
                    F.coalesce(end, F.lit(False)).alias("_end"))
            .where(F.col("_start") | F.col("_end")))
    spread = _bucketed(rows, "_t", bucket, within, ghost_rows=F.col("_end"))
    # Walk each bucket backwards: the frame before a row holds the events
    # after it, and the last end seen there is the nearest later end.  A
    # running frame keeps this linear in the bucket size.
    later = (Window.partitionBy(key, "_bucket").orderBy(F.col("_t").desc(), F.col("_seq").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    nearest = F.last(F.when(F.col("_end"), F.col("_t")), ignorenulls=True).over(later)
    found = spread.select(key, "_seq", "_t", "_start", "_ghost", nearest.alias("_end_t"))
    starts = found.where(F.col("_start") & ~F.col("_ghost"))
    matched = F.col("_end_t").isNotNull() & ((F.col("_end_t") - F.col("_t")) < F.lit(within))
    return starts.select(key, F.col("_seq").alias("start_seq"), F.col("_t").alias("start_time"),
                         F.when(matched, F.col("_end_t")).alias("end_time"),
                         matched.alias("matched"))
