"""Customers over the week: carts left behind, users who come back, and the shop's day on one line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import epoch_day
from shoplens.operators.reconcile import MATCHED, UNMATCHED_PAYMENT
from shoplens.plans.ingest import ACCESS_EVENTS_SQL, BEHAVIOR_EVENTS_SQL
from shoplens.plans.logins import LOGIN_FAILURE_WARNINGS_SQL, login_failure_warnings
from shoplens.plans.orders import ORDER_TIMEOUT_OUTCOMES_SQL, PAID_MSG, order_timeout_outcomes
from shoplens.plans.payments import PAYMENT_RECONCILIATION_SQL, payment_reconciliation
from shoplens.sources.lines import access_events, behavior_events
from shoplens.sources.tables import read_lines

# Times that a calendar day of a report can hold: from the second after 1970 began to the end of year 9999.
FIRST_TIME, LAST_TIME = 1, 253_402_300_799


def _events(spark: SparkSession, root: str) -> DataFrame:
    return behavior_events(read_lines(spark, root, "behavior_log"))


def carts_left(events: DataFrame) -> DataFrame:
    """Users' items whose last cart event no purchase follows, and how often they were viewed since.

    ``events`` holds ``seq, user_id, item_id, behavior, event_time``.  The last events of a user and item come
    from map-side maxima; only views of items still in a cart are counted.
    """
    pair, at = ["user_id", "item_id"], F.struct("event_time", "seq")
    last = events.where(F.col("behavior").isin("cart", "buy")).groupBy(*pair).agg(
        F.max(F.when(F.col("behavior") == "cart", at)).alias("cart"), F.max(F.when(F.col("behavior") == "buy", at)).alias("buy"))
    left = last.where(F.col("cart").isNotNull() & (F.col("buy").isNull() | (F.col("buy") < F.col("cart")))).drop("buy")
    views = (events.where(F.col("behavior") == "pv").join(left, pair).where(at > F.col("cart"))
             .groupBy(*pair).agg(F.count(F.lit(1)).alias("later_views")))
    return left.join(views, pair, "left").select(
        *pair, F.col("cart.seq").alias("cart_seq"), F.col("cart.event_time").alias("cart_time"),
        F.coalesce("later_views", F.lit(0)).alias("later_views"))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Items that users put in the cart and have not bought since, to remind them."""
    return carts_left(_events(spark, root))


def returning_users(events: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many were active on each later day.

    One row per user and active day is shuffled by user, whatever the number of events.
    """
    dated = events.where(F.col("event_time").between(FIRST_TIME, LAST_TIME))
    days = dated.select("user_id", epoch_day(F.col("event_time")).alias("day")).distinct()
    since = days.select(F.min("day").over(Window.partitionBy("user_id")).alias("cohort_day"), "day")
    counts = since.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users"))
    return counts.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort_day")))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users by the day they were first seen, and how many of them came back."""
    return returning_users(_events(spark, root))


def _daily(rows: DataFrame, time: str, *counts: Column) -> DataFrame:
    """``counts`` per calendar day of ``time``."""
    return rows.where(F.col(time).between(FIRST_TIME, LAST_TIME)).groupBy(
        epoch_day(F.col(time)).alias("event_day")).agg(*counts)


def _top(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The commonest ``key`` of each day, of equally common ones the first; one row per key is shuffled."""
    counts = rows.where(F.col("event_time").between(FIRST_TIME, LAST_TIME)).groupBy(
        epoch_day(F.col("event_time")).alias("event_day"), key).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("event_day").agg(F.min(F.struct((-F.col("n")).alias("minus"), F.col(key))).alias("top")).select(
        "event_day", F.col(f"top.{key}").alias(name))


def shop_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Traffic, top item and page, login warnings, orders and payments of every day."""
    views = _events(spark, root).where(F.col("behavior") == "pv")
    requests = access_events(read_lines(spark, root, "access_log"))
    one = F.count(F.lit(1))
    days = [
        _daily(views, "event_time", one.alias("page_views"), F.count_distinct("user_id").alias("viewers")),
        _top(views, "item_id", "top_item_id"),
        _daily(requests, "event_time", one.alias("requests")),
        _top(requests, "url", "top_url"),
        _daily(login_failure_warnings(spark, root), "last_fail_time", one.alias("login_warnings")),
        _daily(order_timeout_outcomes(spark, root), "create_time", one.alias("orders_created"),
               F.count_if(F.col("result_msg") == PAID_MSG).alias("orders_paid")),
        _daily(payment_reconciliation(spark, root).where(F.col("status").isin(MATCHED, UNMATCHED_PAYMENT)), "pay_time",
               F.count_if(F.col("status") == MATCHED).alias("matched_payments"),
               F.count_if(F.col("status") == UNMATCHED_PAYMENT).alias("unmatched_payments"))]
    whole = reduce(lambda a, b: a.join(b, "event_day", "full_outer"), days)
    return whole.select("event_day", *[F.col(c) if c.startswith("top_") else F.coalesce(c, F.lit(0)).alias(c) for c in (
        "page_views", "viewers", "top_item_id", "requests", "top_url", "login_warnings", "orders_created", "orders_paid",
        "matched_payments", "unmatched_payments")])


# Result SQL (DuckDB): later events looked up one by one.
ABANDONED_CARTS_SQL = f"""
WITH e AS (SELECT *, (event_time, seq) AS at FROM ({BEHAVIOR_EVENTS_SQL}))
SELECT c.user_id, c.item_id, c.seq AS cart_seq, c.event_time AS cart_time,
       (SELECT count(*) FROM e v WHERE v.behavior = 'pv' AND v.user_id = c.user_id AND v.item_id = c.item_id AND v.at > c.at)
         AS later_views
FROM e c
WHERE c.behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM e n WHERE n.behavior IN ('cart', 'buy') AND n.user_id = c.user_id AND n.item_id = c.item_id AND n.at > c.at)
"""

USER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(to_timestamp(event_time) AT TIME ZONE 'UTC' AS DATE) AS day
           FROM ({BEHAVIOR_EVENTS_SQL}) WHERE event_time BETWEEN {FIRST_TIME} AND {LAST_TIME}),
f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
c AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY cohort_day)
SELECT f.cohort_day, CAST(a.day - f.cohort_day AS INTEGER) AS days_later, count(*) AS users, any_value(c.cohort_users) AS cohort_users
FROM a JOIN f USING (user_id) JOIN c USING (cohort_day) GROUP BY f.cohort_day, a.day
"""


def _day_sql(rows: str, time: str) -> str:
    return (f"SELECT *, CAST(to_timestamp({time}) AT TIME ZONE 'UTC' AS DATE) AS d FROM ({rows}) "
            f"WHERE {time} BETWEEN {FIRST_TIME} AND {LAST_TIME}")


SHOP_DAILY_REPORT_SQL = f"""
WITH v AS ({_day_sql(f"SELECT * FROM ({BEHAVIOR_EVENTS_SQL}) WHERE behavior = 'pv'", "event_time")}),
r AS ({_day_sql(ACCESS_EVENTS_SQL, "event_time")}),
w AS ({_day_sql(LOGIN_FAILURE_WARNINGS_SQL, "last_fail_time")}),
o AS ({_day_sql(ORDER_TIMEOUT_OUTCOMES_SQL, "create_time")}),
p AS ({_day_sql(f"SELECT * FROM ({PAYMENT_RECONCILIATION_SQL}) WHERE status IN ('matched', 'unmatched_payment')", "pay_time")}),
days AS (SELECT d FROM v UNION SELECT d FROM r UNION SELECT d FROM w UNION SELECT d FROM o UNION SELECT d FROM p)
SELECT d AS event_day,
  (SELECT count(*) FROM v WHERE v.d = days.d) AS page_views,
  (SELECT count(DISTINCT user_id) FROM v WHERE v.d = days.d) AS viewers,
  (SELECT item_id FROM v WHERE v.d = days.d GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1) AS top_item_id,
  (SELECT count(*) FROM r WHERE r.d = days.d) AS requests,
  (SELECT url FROM r WHERE r.d = days.d GROUP BY url ORDER BY count(*) DESC, url LIMIT 1) AS top_url,
  (SELECT count(*) FROM w WHERE w.d = days.d) AS login_warnings,
  (SELECT count(*) FROM o WHERE o.d = days.d) AS orders_created,
  (SELECT count(*) FROM o WHERE o.d = days.d AND result_msg = '{PAID_MSG}') AS orders_paid,
  (SELECT count(*) FROM p WHERE p.d = days.d AND status = 'matched') AS matched_payments,
  (SELECT count(*) FROM p WHERE p.d = days.d AND status = 'unmatched_payment') AS unmatched_payments
FROM days
"""
