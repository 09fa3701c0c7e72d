"""Hot items: the most viewed items in every one-hour window sliding by 5 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.reports import item_report
from shoplens.operators.lateness import late_rows
from shoplens.operators.sketches import approx_top_n_per_window
from shoplens.operators.windows import pane_start, rank_in_window, sliding_counts, sliding_top_n, window_ends
from shoplens.plans.ingest import BEHAVIOR_EVENTS_SQL, PAGE_VIEWS_SQL
from shoplens.sources.lines import behavior_events, page_views
from shoplens.sources.tables import read_lines

ITEM_WINDOW = 3600      # seconds in one item window
ITEM_SLIDE = 300        # seconds between window starts
ITEM_TOP_N = 3          # items per leaderboard
ITEM_DELAY = 1          # lateness allowance of the live job, seconds


def _views(spark: SparkSession, root: str) -> DataFrame:
    lines = read_lines(spark, root, "behavior_log")
    return page_views(behavior_events(lines))


def item_window_counts_of(views: DataFrame, size: int = ITEM_WINDOW,
                          slide: int = ITEM_SLIDE) -> DataFrame:
    """Page views per item and window: ``window_end, item_id, view_count``."""
    counts = sliding_counts(views, "item_id", size=size, slide=slide)
    return counts.select("window_end", "item_id", "view_count")


def hot_items_of(views: DataFrame, n: int = ITEM_TOP_N, size: int = ITEM_WINDOW,
                 slide: int = ITEM_SLIDE) -> DataFrame:
    """Top ``n`` items per window: ``window_end, rank, item_id, view_count``."""
    return sliding_top_n(views, "item_id", n, size=size, slide=slide)


def item_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page views per item in every window that has any."""
    return item_window_counts_of(_views(spark, root))


def item_window_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every item of every window with its rank (count descending, id ascending)."""
    ranked = rank_in_window(item_window_counts_of(_views(spark, root)), "item_id")
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hot_items(spark: SparkSession, root: str) -> DataFrame:
    """The 3 most viewed items of every window."""
    return hot_items_of(_views(spark, root))


def hot_items_report(spark: SparkSession, root: str) -> DataFrame:
    """The hot items leaderboard text of every window."""
    return item_report(hot_items(spark, root))


def approx_hot_items(spark: SparkSession, root: str, capacity: int = 1000) -> DataFrame:
    """Top 3 items per window by estimated views, with bounded state per window.

    Each estimate exceeds the true count by at most 1/(capacity+1) of the
    window's page views.
    """
    return approx_top_n_per_window(_views(spark, root), "item_id", ITEM_TOP_N, ITEM_WINDOW,
                                   ITEM_SLIDE, capacity)


def window_visitors(views: DataFrame, size: int = ITEM_WINDOW, slide: int = ITEM_SLIDE, precision: int = 15) -> DataFrame:
    """Estimated distinct ``user_id`` per ``item_id`` and sliding window.

    Each pane (one slide long) keeps a mergeable sketch of its users, so a view is hashed once and not
    copied into its windows.  Sketches of few users are exact but for hash collisions; the standard error of large ones
    is about ``1 / sqrt(2 ** precision)``, 0.6 % by default, and their size at most ``2 ** precision`` bytes.
    """
    panes = views.groupBy("item_id", pane_start(F.col("event_time"), slide).alias("pane")).agg(
        F.hll_sketch_agg("user_id", precision).alias("users"))
    spread = panes.select("item_id", "users", F.explode(window_ends(F.col("pane"), size, slide)).alias("window_end"))
    return spread.groupBy("window_end", "item_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("visitors"))


def approx_item_window_visitors(spark: SparkSession, root: str) -> DataFrame:
    """How many different users viewed each item in every window, within a small error."""
    return window_visitors(page_views(behavior_events(read_lines(spark, root, "behavior_log"))))


def late_behavior_rows(spark: SparkSession, root: str) -> DataFrame:
    """Page views arriving after one of their windows closed under the 1 s allowance."""
    lines = read_lines(spark, root, "behavior_log")
    events = behavior_events(lines).select("seq", "item_id", "behavior", "event_time")
    late = late_rows(events, ITEM_WINDOW, ITEM_SLIDE, ITEM_DELAY,
                     keep=F.col("behavior") == F.lit("pv"))
    return late.select("seq", "item_id", "event_time", "max_earlier_time", "closed_windows")


# Result SQL (DuckDB), an independent statement of each result.  Windows
# are enumerated per event (each view joined to its 12 window ends), unlike
# the pane plan above.

ITEM_WINDOW_COUNTS_SQL = f"""
SELECT w.window_end, v.item_id, count(*) AS view_count
FROM ({PAGE_VIEWS_SQL}) v,
     LATERAL (SELECT unnest(generate_series(1, 12)) AS k) g,
     LATERAL (SELECT (v.event_time - ((v.event_time % 300) + 300) % 300) + 300 * g.k AS window_end) w
GROUP BY w.window_end, v.item_id
"""

ITEM_WINDOW_RANKS_SQL = f"""
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM ({ITEM_WINDOW_COUNTS_SQL})
"""

HOT_ITEMS_SQL = f"SELECT * FROM ({ITEM_WINDOW_RANKS_SQL}) WHERE rank <= 3"

HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end,
       repeat('=', 20) || chr(10) || '时间: ' || strftime(to_timestamp(window_end) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No.' || rank || ': 商品ID=' || item_id || '浏览量=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 30) || chr(10) AS report
FROM ({HOT_ITEMS_SQL})
GROUP BY window_end
"""

LATE_BEHAVIOR_ROWS_SQL = f"""
SELECT seq, item_id, event_time, max_earlier_time, closed_windows FROM (
  SELECT seq, item_id, behavior, event_time, m AS max_earlier_time,
         CAST((SELECT count(*) FROM generate_series(1, 12) g(k)
               WHERE (event_time - ((event_time % 300) + 300) % 300) + 300 * k <= m - 1) AS INTEGER) AS closed_windows
  FROM (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
        FROM ({BEHAVIOR_EVENTS_SQL})))
WHERE behavior = 'pv' AND max_earlier_time IS NOT NULL AND closed_windows > 0
"""
