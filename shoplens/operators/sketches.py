"""Heavy hitters per sliding window with bounded state (Misra-Gries summaries).

Exact window counts need one counter per key and pane.  Here each task
keeps, per pane, a Misra-Gries summary of at most ``capacity`` counters:
when a pane's summary grows past ``capacity``, the ``capacity+1``-th
largest counter value ``d`` is subtracted from all counters and only the
top ``capacity`` are kept (a counter that reaches zero may stay as a
witness of a key that occurred).  Each reduction removes at least
``(capacity+1) * d`` of counted mass while lowering any one key by at most
``d``, so a key's total shortfall is at most ``removed / (capacity+1)``.

Summaries of all tasks and panes of a window are summed by Spark, from
per-key change points as in :mod:`shoplens.operators.windows`.  With
``N`` the window's event count and ``S`` the sum of its counters, the
estimate ``v = counter + floor((N - S) / (capacity + 1))`` satisfies
``c <= v <= c + N / (capacity + 1)`` for the true count ``c``, whatever the
number of distinct keys.  A key missing from all summaries has
``c <= floor((N - S) / (capacity + 1))``, so it can never beat a listed key.

The per-task summaries run in ``mapInPandas`` (vectorised pandas over Arrow
batches); panes, windows, summation and ranking are Spark aggregations.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.windows import (
    pane_start, stretches_from_panes, top_n_from_stretches, window_ends)


# Ship this module's task-side functions by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: pd.DataFrame, key: str, capacity: int) -> pd.DataFrame:
    """Apply the Misra-Gries reduction to every pane holding more than ``capacity`` keys."""
    sizes = counts.groupby("pane")["cnt"].transform("size")
    small = counts[sizes <= capacity]
    large = counts[sizes > capacity].sort_values(["pane", "cnt"], ascending=[True, False])
    if large.empty:
        return counts
    rank = large.groupby("pane").cumcount()
    cut = large[rank == capacity].set_index("pane")["cnt"]
    kept = large[rank < capacity].copy()
    kept["cnt"] = kept["cnt"] - kept["pane"].map(cut)
    return pd.concat([small, kept], ignore_index=True)


def _compact(parts: list[pd.DataFrame], key: str, capacity: int) -> pd.DataFrame:
    merged = pd.concat(parts, ignore_index=True).groupby(["pane", key], as_index=False,
                                                         sort=False)["cnt"].sum()
    return _reduce(merged, key, capacity)


def pane_summaries(key: str, capacity: int):
    """``mapInPandas`` function: one Misra-Gries summary per pane for the task's rows.

    Emits ``pane, key, cnt`` counter rows plus, per pane, one row with a
    NULL key whose ``cnt`` is the exact number of events the task saw.
    """
    def summarise(batches):
        state = None
        pending: list[pd.DataFrame] = []
        pending_rows = 0
        totals: list[pd.Series] = []
        for batch in batches:
            if batch.empty:
                continue
            counts = batch.groupby(["pane", key], as_index=False, sort=False).size()
            counts = counts.rename(columns={"size": "cnt"})
            totals.append(counts.groupby("pane", sort=False)["cnt"].sum())
            pending.append(counts)
            pending_rows += len(counts)
            state_rows = 0 if state is None else len(state)
            if pending_rows > max(100_000, 2 * state_rows):
                state = _compact(([state] if state is not None else []) + pending, key, capacity)
                pending, pending_rows = [], 0
                totals = [pd.concat(totals).groupby(level=0).sum()]
        if pending or state is not None:
            state = _compact(([state] if state is not None else []) + pending, key, capacity)
            yield state[["pane", key, "cnt"]].astype({"pane": "int64", "cnt": "int64"})
        if totals:
            per_pane = pd.concat(totals).groupby(level=0).sum()
            yield pd.DataFrame({"pane": per_pane.index.astype("int64"),
                                key: pd.Series([None] * len(per_pane), dtype="object"),
                                "cnt": per_pane.to_numpy(dtype="int64")})
    return summarise


def approx_top_n_per_window(events: DataFrame, key: str, n: int, size: int, slide: int,
                            capacity: int = 1000, time_col: str = "event_time") -> DataFrame:
    """Top ``n`` keys per sliding window by estimated count: ``window_end, rank, key, view_count``.

    ``view_count`` over-estimates the true count by at most
    ``N / (capacity + 1)``, ``N`` being the window's event count.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    if capacity < n:
        raise ValueError("capacity must be at least n")
    key_type = events.schema[key].dataType
    schema = T.StructType([T.StructField("pane", T.LongType()),
                           T.StructField(key, key_type),
                           T.StructField("cnt", T.LongType())])
    rows = events.select(key, pane_start(F.col(time_col), slide).alias("pane"))
    summaries = rows.mapInPandas(pane_summaries(key, capacity), schema)
    # Counters per key and pane, summed over tasks; ``rows`` marks the key as
    # present even where its counter is zero.
    counters = (summaries.where(F.col(key).isNotNull()).groupBy(key, "pane")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("cnt").alias("n")))
    stretches = stretches_from_panes(counters, [key], size, slide, ("rows", "n")).select(
        key, "_at", "_until", F.col("_level_n").alias("_level"))
    top = top_n_from_stretches(stretches, key, n, size, slide)
    # Events and counter mass per window, from one row per pane.
    panes = summaries.groupBy("pane").agg(
        F.sum(F.when(F.col(key).isNull(), F.col("cnt"))).alias("_n"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("cnt"))), F.lit(0)).alias("_s"))
    per_window = (panes.select(F.explode(window_ends(F.col("pane"), size, slide))
                               .alias("window_end"), "_n", "_s")
                  .groupBy("window_end").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    slack = F.floor((F.col("_n") - F.col("_s")) / F.lit(capacity + 1))
    return (top.join(per_window, "window_end")
            .select("window_end", "rank", key,
                    (F.col("view_count") + slack.cast("bigint")).alias("view_count")))
