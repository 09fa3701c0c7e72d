"""Runs of linked events: visits, streaks and other chains of any length.

A key's events, in (time, seq) order, form runs: an event continues the run of the event just before
it when that came less than ``gap`` seconds earlier and, if asked for, satisfies a condition.

A run has no maximum length and a key can hold a large share of the feed, so neither is kept in one
task.  :func:`mark_runs` deals the events by key *and time bucket* and names the run of each
event as far as its bucket shows it.  The caller sums up every run's part in a bucket, and
:func:`join_runs` links the few parts that touch the edges of buckets, at most two per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What mark_runs adds; group by these to sum up the parts of runs.
PART = ["_bucket", "_edge", "_run"]


def mark_runs(events: DataFrame, keys: list[str], gap: int, links: Column | None = None,
              bucket: int | None = None, before: str | None = None) -> DataFrame:
    """``events`` with the columns ``PART``.

    ``events`` holds ``seq``, ``event_time`` and ``keys``, none of them null.  ``_run`` is the time and seq of
    the run's first event, null if that lies in an earlier bucket.  ``links`` must hold for an event that
    another is to continue.  Events of a bucket's last ``gap`` seconds are copied to the next one.
    With ``before``, ``_before`` holds that column of the event that each one continues, null at a run's start.
    """
    bucket = bucket or max(600, 8 * gap)
    if bucket < gap:
        raise ValueError("bucket must be at least the gap")
    # try_subtract: times at the lower end of the range share the null bucket.
    number = F.expr(f"try_subtract(event_time, pmod(event_time, {bucket}L)) div {bucket}L")
    late = F.expr(f"pmod(event_time, {bucket}L)") > F.lit(bucket - gap)
    copies = F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    link = F.lit(True) if links is None else F.coalesce(links, F.lit(False))
    spread = (events.select("*", link.alias("_link"), number.alias("_number"), F.explode(copies).alias("_copy"))
              .withColumn("_bucket", F.col("_number") + F.col("_copy")).drop("_number"))
    order = Window.partitionBy(*keys, "_bucket").orderBy("event_time", "seq")
    near = (F.col("event_time") - F.lag("event_time").over(order)) < F.lit(gap)
    continues = F.coalesce(near & F.lag("_link").over(order), F.lit(False))
    if before is not None:
        spread = spread.withColumn("_before", F.when(continues, F.lag(before).over(order)))
    own = (spread.withColumn("_start", F.when(~continues, F.struct("event_time", "seq")))
           .where(F.col("_copy") == 0))
    whole = Window.partitionBy(*keys, "_bucket")
    named = own.withColumn("_run", F.last("_start", ignorenulls=True).over(order))
    latest = F.max("_start").over(whole)
    return (named.withColumn("_edge", F.col("_run").isNull() | (F.col("_run") == latest))
            .drop("_link", "_copy", "_start"))


def join_runs(parts: DataFrame, keys: list[str]) -> DataFrame:
    """``parts``, grouped by ``keys`` and ``PART``, with ``_run`` filled in from earlier buckets."""
    inner = F.when(~F.col("_edge"), F.col("_bucket"))
    order = (Window.partitionBy(*keys, "_edge", inner)
             .orderBy("_bucket", F.col("_run").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return parts.withColumn("_run", F.last("_run", ignorenulls=True).over(order))
