"""Login failures: users who fail two logins in a row within 10 seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.patterns import consecutive_pairs
from shoplens.operators.runs import PART, join_runs, mark_runs
from shoplens.plans.ingest import LOGIN_EVENTS_SQL
from shoplens.sources.lines import login_events
from shoplens.sources.tables import read_lines

LOGIN_WITHIN = 10       # seconds: the second failure must come sooner than this
# The warning text, "two consecutive failed logins within 2 s"; the limit in
# force is LOGIN_WITHIN, the text is kept as the shop's consoles show it.
WARNING_MSG = "2s内连续登录2次失败"
BREAKIN_FAILURES = 2    # rapid failures before a success that make it suspicious


def failure_warnings(logins: DataFrame, within: int = LOGIN_WITHIN,
                     message: str = WARNING_MSG, bucket: int | None = None) -> DataFrame:
    """One warning per two neighbouring ``fail`` events of a user less than ``within`` s apart.

    ``logins`` holds ``seq, user_id, event_type, event_time``.  ``fail`` is
    matched exactly; any other event between two failures breaks the pair.
    """
    is_fail = F.col("event_type") == F.lit("fail")
    pairs = consecutive_pairs(logins, "user_id", is_fail, is_fail, within, bucket=bucket)
    return pairs.select("user_id", "first_seq", F.col("second_seq").alias("last_seq"),
                        F.col("first_time").alias("first_fail_time"),
                        F.col("second_time").alias("last_fail_time"),
                        F.lit(message).alias("warning_msg"))


def warning_user_counts(warnings: DataFrame) -> DataFrame:
    """Per user: number of warnings and the span of the failures behind them."""
    return warnings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("warnings"),
        F.min("first_fail_time").alias("first_fail_time"),
        F.max("last_fail_time").alias("last_fail_time"))


def attack_sources(logins: DataFrame, warnings: DataFrame) -> DataFrame:
    """Per warned user: warnings, failures involved and the distinct addresses they came from.

    Many addresses behind one account's failures mark a distributed
    brute-force attack rather than one user mistyping a password.
    """
    seqs = warnings.select("user_id", F.explode(F.array("first_seq", "last_seq")).alias("seq"))
    failures = seqs.distinct().join(logins.select("seq", "ip"), "seq")
    per_user = failures.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("ip").alias("distinct_ips"))
    return warning_user_counts(warnings).join(per_user, "user_id").select(
        "user_id", "warnings", "failures", "distinct_ips", "first_fail_time", "last_fail_time")


def breakin_alerts(logins: DataFrame, within: int = LOGIN_WITHIN, least: int = BREAKIN_FAILURES,
                   bucket: int | None = None) -> DataFrame:
    """Successes of ``logins`` that end a streak of at least ``least`` rapid failures.

    Each failure comes less than ``within`` seconds before the next event of the user; anything but
    ``fail``, matched exactly, ends a streak.  Addresses are counted from one row per address and
    part of a streak, so a long attack from many machines is never held in one place.
    """
    failed = F.col("event_type") == F.lit("fail")
    marked = mark_runs(logins.select("seq", "user_id", "ip", "event_type", "event_time"), ["user_id"], within,
                       failed, bucket)
    success = F.when(F.col("event_type") == F.lit("success"), F.struct("seq", "event_time", "ip"))
    parts = marked.groupBy("user_id", *PART, F.when(failed, F.col("ip")).alias("fail_ip")).agg(
        F.count_if(failed).alias("failures"), F.min(F.when(failed, F.col("event_time"))).alias("first_fail_time"),
        F.max(success).alias("success"))
    streaks = join_runs(parts, ["user_id"]).groupBy("user_id", "_run").agg(
        F.sum("failures").alias("failures"), F.min("first_fail_time").alias("first_fail_time"),
        F.max("success").alias("success"), F.count_distinct("fail_ip").alias("fail_ips"))
    return streaks.where(F.col("success").isNotNull() & (F.col("failures") >= F.lit(least))).select(
        "user_id", F.col("success.seq").alias("success_seq"), F.col("success.event_time").alias("success_time"),
        F.col("success.ip").alias("success_ip"), "first_fail_time", "failures", "fail_ips")


def _logins(spark: SparkSession, root: str) -> DataFrame:
    lines = read_lines(spark, root, "login_log")
    return login_events(lines).select("seq", "user_id", "ip", "event_type", "event_time")


def login_failure_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive-failure warnings over the whole login feed."""
    return failure_warnings(_logins(spark, root))


def login_warning_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Warnings per user, to find attacked accounts."""
    return warning_user_counts(failure_warnings(_logins(spark, root)))


def login_attack_sources(spark: SparkSession, root: str) -> DataFrame:
    """Warned accounts with the number of distinct addresses behind their failures."""
    logins = _logins(spark, root)
    return attack_sources(logins, failure_warnings(logins))


def login_breakin_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Logins that succeeded right after a streak of rapid failures: a guessed password may have worked."""
    return breakin_alerts(_logins(spark, root))


# Result SQL (DuckDB): neighbours found with a single ordered window per user.
LOGIN_FAILURE_WARNINGS_SQL = f"""
SELECT user_id, seq AS first_seq, next_seq AS last_seq, event_time AS first_fail_time,
       next_time AS last_fail_time, '{WARNING_MSG}' AS warning_msg
FROM (SELECT *, lead(seq) OVER w AS next_seq, lead(event_time) OVER w AS next_time,
             lead(event_type) OVER w AS next_type
      FROM ({LOGIN_EVENTS_SQL})
      WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq))
WHERE event_type = 'fail' AND next_type = 'fail' AND next_time - event_time < {LOGIN_WITHIN}
"""

LOGIN_WARNING_USER_COUNTS_SQL = f"""
SELECT user_id, count(*) AS warnings, min(first_fail_time) AS first_fail_time,
       max(last_fail_time) AS last_fail_time
FROM ({LOGIN_FAILURE_WARNINGS_SQL}) GROUP BY user_id
"""

LOGIN_ATTACK_SOURCES_SQL = f"""
WITH w AS ({LOGIN_FAILURE_WARNINGS_SQL}),
l AS ({LOGIN_EVENTS_SQL}),
f AS (SELECT DISTINCT user_id, seq FROM (SELECT user_id, first_seq AS seq FROM w
                                         UNION ALL SELECT user_id, last_seq FROM w))
SELECT c.user_id, c.warnings, s.failures, s.distinct_ips, c.first_fail_time, c.last_fail_time
FROM ({LOGIN_WARNING_USER_COUNTS_SQL}) c
JOIN (SELECT f.user_id, count(*) AS failures, count(DISTINCT l.ip) AS distinct_ips
      FROM f JOIN l USING (seq) GROUP BY f.user_id) s USING (user_id)
"""

LOGIN_BREAKIN_ALERTS_SQL = f"""
WITH e AS (
  SELECT *, CASE WHEN lag(event_type) OVER w = 'fail' AND event_time - lag(event_time) OVER w < {LOGIN_WITHIN}
                 THEN 0 ELSE 1 END AS fresh
  FROM ({LOGIN_EVENTS_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)),
r AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS run FROM e)
SELECT s.user_id, s.seq AS success_seq, s.event_time AS success_time, s.ip AS success_ip,
       min(f.event_time) AS first_fail_time, count(*) AS failures, count(DISTINCT f.ip) AS fail_ips
FROM r s JOIN r f ON f.user_id = s.user_id AND f.run = s.run AND f.event_type = 'fail'
WHERE s.event_type = 'success'
GROUP BY ALL HAVING count(*) >= {BREAKIN_FAILURES}
"""
