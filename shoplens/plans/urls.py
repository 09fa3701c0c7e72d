"""Hot URLs: the most requested URLs in every 10-minute window sliding by 5 seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.reports import url_report
from shoplens.operators.lateness import late_rows
from shoplens.operators.sketches import approx_top_n_per_window
from shoplens.operators.windows import rank_in_window, sliding_counts, sliding_top_n
from shoplens.plans.ingest import ACCESS_EVENTS_SQL
from shoplens.sources.lines import access_events
from shoplens.sources.tables import read_lines

URL_WINDOW = 600        # seconds in one URL window
URL_SLIDE = 5           # seconds between window starts
URL_TOP_N = 5           # URLs per leaderboard
URL_DELAY = 60          # lateness allowance of the live job, seconds


def _hits(spark: SparkSession, root: str) -> DataFrame:
    lines = read_lines(spark, root, "access_log")
    return access_events(lines)


def url_window_counts_of(hits: DataFrame, size: int = URL_WINDOW,
                         slide: int = URL_SLIDE) -> DataFrame:
    """Hits per URL and window: ``window_end, url, view_count``."""
    counts = sliding_counts(hits, "url", size=size, slide=slide)
    return counts.select("window_end", "url", "view_count")


def hot_urls_of(hits: DataFrame, n: int = URL_TOP_N, size: int = URL_WINDOW,
                slide: int = URL_SLIDE) -> DataFrame:
    """Top ``n`` URLs per window: ``window_end, rank, url, view_count``."""
    return sliding_top_n(hits, "url", n, size=size, slide=slide)


def url_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hits per URL in every window that has any."""
    return url_window_counts_of(_hits(spark, root))


def url_window_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every URL of every window with its rank (count descending, URL ascending)."""
    ranked = rank_in_window(url_window_counts_of(_hits(spark, root)), "url")
    return ranked.select("window_end", "rank", "url", "view_count")


def hot_urls(spark: SparkSession, root: str) -> DataFrame:
    """The 5 most requested URLs of every window."""
    return hot_urls_of(_hits(spark, root))


def hot_urls_report(spark: SparkSession, root: str) -> DataFrame:
    """The hot URLs leaderboard text of every window."""
    return url_report(hot_urls(spark, root))


def approx_hot_urls(spark: SparkSession, root: str, capacity: int = 1000) -> DataFrame:
    """Top 5 URLs per window by estimated hits, with bounded state per window.

    Each estimate exceeds the true count by at most 1/(capacity+1) of the
    window's hits.
    """
    return approx_top_n_per_window(_hits(spark, root), "url", URL_TOP_N, URL_WINDOW, URL_SLIDE,
                                   capacity)


def late_access_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Requests arriving after one of their windows closed under the 60 s allowance."""
    events = _hits(spark, root).select("seq", "url", "event_time")
    late = late_rows(events, URL_WINDOW, URL_SLIDE, URL_DELAY)
    return late.select("seq", "url", "event_time", "max_earlier_time", "closed_windows")


# Result SQL (DuckDB): each hit joined to its 120 window ends.
URL_WINDOW_COUNTS_SQL = f"""
SELECT w.window_end, h.url, count(*) AS view_count
FROM ({ACCESS_EVENTS_SQL}) h,
     LATERAL (SELECT unnest(generate_series(1, 120)) AS k) g,
     LATERAL (SELECT (h.event_time - ((h.event_time % 5) + 5) % 5) + 5 * g.k AS window_end) w
GROUP BY w.window_end, h.url
"""

URL_WINDOW_RANKS_SQL = f"""
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, url) AS INTEGER) AS rank,
       url, view_count
FROM ({URL_WINDOW_COUNTS_SQL})
"""

HOT_URLS_SQL = f"SELECT * FROM ({URL_WINDOW_RANKS_SQL}) WHERE rank <= 5"

HOT_URLS_REPORT_SQL = f"""
SELECT window_end,
       repeat('=', 23) || chr(10) || '时间: ' || strftime(to_timestamp(window_end) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ':  URL=' || url || '  流量=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 36) || chr(10) AS report
FROM ({HOT_URLS_SQL})
GROUP BY window_end
"""

LATE_ACCESS_LOG_ROWS_SQL = f"""
SELECT seq, url, event_time, max_earlier_time, closed_windows FROM (
  SELECT seq, url, event_time, m AS max_earlier_time,
         CAST((SELECT count(*) FROM generate_series(1, 120) g(k)
               WHERE (event_time - ((event_time % 5) + 5) % 5) + 5 * k <= m - 60) AS INTEGER) AS closed_windows
  FROM (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
        FROM ({ACCESS_EVENTS_SQL})))
WHERE max_earlier_time IS NOT NULL AND closed_windows > 0
"""
