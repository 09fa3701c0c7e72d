"""Web visits: each visitor's requests, cut where the visitor paused for half an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.runs import PART, join_runs, mark_runs
from shoplens.plans.ingest import ACCESS_EVENTS_SQL
from shoplens.sources.lines import access_events
from shoplens.sources.tables import read_lines

VISIT_PAUSE = 1800      # seconds without a request that end a visit
VISITOR = ["ip", "user_id"]


def visits(requests: DataFrame, pause: int = VISIT_PAUSE, bucket: int | None = None) -> DataFrame:
    """One row per visit of ``requests (seq, ip, user_id, event_time, url)``.

    A visit goes on while each request comes less than ``pause`` seconds after the one
    before it, past midnight and for any length.  A visitor is an address with a user name.
    """
    marked = mark_runs(requests.select("seq", *VISITOR, "event_time", "url"), VISITOR, pause, bucket=bucket)
    request = F.struct("event_time", "seq", "url")
    parts = marked.groupBy(*VISITOR, *PART).agg(
        F.count(F.lit(1)).alias("hits"), F.min(request).alias("entry"), F.max(request).alias("exit"))
    whole = join_runs(parts, VISITOR).groupBy(*VISITOR, "_run").agg(
        F.sum("hits").alias("hits"), F.min("entry").alias("entry"), F.max("exit").alias("exit"))
    return whole.select(
        *VISITOR, F.col("entry.seq").alias("first_seq"), F.col("entry.event_time").alias("start_time"),
        F.col("exit.event_time").alias("end_time"), "hits", F.col("entry.url").alias("entry_url"),
        F.col("exit.url").alias("exit_url"))


def web_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits with length, number of requests, entry page and exit page."""
    return visits(access_events(read_lines(spark, root, "access_log")))


def transitions(requests: DataFrame, pause: int = VISIT_PAUSE, bucket: int | None = None) -> DataFrame:
    """How often one url was requested right after another in the same visit, and in how many visits.

    Each visitor's requests are counted per time bucket first.  Only parts of visits that began in an earlier
    bucket look up where, so the history of a busy visitor is never in one task.
    """
    marked = mark_runs(requests.select("seq", *VISITOR, "event_time", "url"), VISITOR, pause, bucket=bucket, before="url")
    steps = marked.groupBy(*VISITOR, *PART, F.col("_before").alias("from_url"), F.col("url").alias("to_url")).agg(
        F.count(F.lit(1)).alias("n"))
    # The visit that a bucket's first requests go on with.
    begun = join_runs(marked.where("_edge").select(*VISITOR, *PART).distinct().withColumn("_open", F.col("_run").isNull()), VISITOR)
    begun = begun.where("_open").select(*VISITOR, "_bucket", F.col("_run").alias("_begun"))
    same = [steps[c].eqNullSafe(begun[c]) if c == "_bucket" else steps[c] == begun[c] for c in (*VISITOR, "_bucket")]
    known = steps.where("from_url is not null").join(begun, same, "left").select(
        *[steps[c] for c in VISITOR], F.coalesce("_run", "_begun").alias("visit"), "from_url", "to_url", "n")
    per_visit = known.groupBy(*VISITOR, "visit", "from_url", "to_url").agg(F.sum("n").alias("n"))
    pairs = per_visit.groupBy("from_url", "to_url").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("visits"))
    left = known.groupBy("from_url").agg(F.sum("n").alias("all"))
    return pairs.join(left, "from_url").select(
        "from_url", "to_url", "transitions", "visits", (F.col("transitions") / F.col("all")).alias("share"))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How visitors move through the site: for every two pages, how often the second came right after the first."""
    return transitions(access_events(read_lines(spark, root, "access_log")))


# Result SQL (DuckDB): visits numbered by a running sum over each visitor's whole history.
WEB_VISITS_SQL = f"""
SELECT ip, user_id, first(seq ORDER BY event_time, seq) AS first_seq, min(event_time) AS start_time,
       max(event_time) AS end_time, count(*) AS hits, first(url ORDER BY event_time, seq) AS entry_url,
       last(url ORDER BY event_time, seq) AS exit_url
FROM (SELECT *, sum(fresh) OVER (PARTITION BY ip, user_id ORDER BY event_time, seq) AS visit
      FROM (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY ip, user_id ORDER BY event_time, seq)
                                < {VISIT_PAUSE} THEN 0 ELSE 1 END AS fresh
            FROM ({ACCESS_EVENTS_SQL})))
GROUP BY ip, user_id, visit
"""

PAGE_TRANSITIONS_SQL = f"""
WITH r AS (SELECT *, lag(event_time) OVER w AS t0, lag(url) OVER w AS from_url FROM ({ACCESS_EVENTS_SQL})
           WINDOW w AS (PARTITION BY ip, user_id ORDER BY event_time, seq)),
v AS (SELECT *, event_time - t0 < {VISIT_PAUSE} AS goes_on,
             sum(CASE WHEN event_time - t0 < {VISIT_PAUSE} THEN 0 ELSE 1 END)
               OVER (PARTITION BY ip, user_id ORDER BY event_time, seq) AS visit FROM r)
SELECT from_url, url AS to_url, count(*) AS transitions, count(DISTINCT (ip, user_id, visit)) AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM v WHERE goes_on GROUP BY from_url, url
"""
