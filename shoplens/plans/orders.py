"""Order timeouts: was each order creation paid within 15 minutes?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.fields import epoch_day
from shoplens.operators.patterns import followed_by
from shoplens.sources.tables import read_table

PAY_WITHIN = 900        # seconds: a payment must come sooner than this after the creation
PAID_MSG = "pay successfully"
TIMEOUT_MSG = "timeout"
OUTCOME_COLUMNS = ["order_id", "create_seq", "create_time", "pay_time", "result_msg"]


def outcomes(orders: DataFrame, within: int = PAY_WITHIN, bucket: int | None = None) -> DataFrame:
    """One outcome per ``create`` row: paid in time, or timed out.

    ``orders`` holds ``seq, order_id, event_type, event_time``.  The first
    ``pay`` after the creation (by time, then seq) decides; it must come less
    than ``within`` seconds later.  Event types match exactly.
    """
    found = followed_by(orders, "order_id", F.col("event_type") == F.lit("create"),
                        F.col("event_type") == F.lit("pay"), within, bucket=bucket)
    return found.select(
        "order_id", F.col("start_seq").alias("create_seq"),
        F.col("start_time").alias("create_time"), F.col("end_time").alias("pay_time"),
        F.when(F.col("matched"), F.lit(PAID_MSG)).otherwise(F.lit(TIMEOUT_MSG))
         .alias("result_msg"))


def paid(outcome_rows: DataFrame) -> DataFrame:
    """The paid side output, with the delay from creation to payment."""
    return outcome_rows.where(F.col("result_msg") == F.lit(PAID_MSG)).select(
        "order_id", "create_seq", "create_time", "pay_time",
        (F.col("pay_time") - F.col("create_time")).alias("pay_delay"), "result_msg")


def timed_out(outcome_rows: DataFrame) -> DataFrame:
    """The timeout side output."""
    return outcome_rows.where(F.col("result_msg") == F.lit(TIMEOUT_MSG)).select(
        "order_id", "create_seq", "create_time", "result_msg")


def daily_counts(outcome_rows: DataFrame) -> DataFrame:
    """Creations per UTC day of creation, split into paid and timed out."""
    is_paid = (F.col("result_msg") == F.lit(PAID_MSG)).cast("bigint")
    return (outcome_rows.groupBy(epoch_day(F.col("create_time")).alias("event_day"))
            .agg(F.count(F.lit(1)).alias("creates"), F.sum(is_paid).alias("paid"))
            .select("event_day", "creates", "paid",
                    (F.col("creates") - F.col("paid")).alias("timed_out")))


def pay_delay_quantiles(paid_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated daily median, 90th and 99th percentile of the payment delay.

    Uses Spark's mergeable quantile summary (``percentile_approx``): each
    task summarises its rows and only the summaries are shuffled, so state
    per day stays bounded.  The rank error is at most ``1/accuracy`` of the
    day's count; every estimate is a delay that occurred.
    """
    q = F.percentile_approx("pay_delay", [0.5, 0.9, 0.99], accuracy)
    agg = (paid_rows.groupBy(epoch_day(F.col("create_time")).alias("event_day"))
           .agg(F.count(F.lit(1)).alias("paid"), q.alias("_q")))
    return agg.select("event_day", "paid", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_log").select("seq", "order_id", "event_type",
                                                         "event_time")


def order_timeout_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Paid or timed-out outcome of every order creation."""
    return outcomes(_orders(spark, root)).select(*OUTCOME_COLUMNS)


def orders_paid(spark: SparkSession, root: str) -> DataFrame:
    """Creations paid within 15 minutes."""
    return paid(outcomes(_orders(spark, root)))


def orders_timed_out(spark: SparkSession, root: str) -> DataFrame:
    """Creations with no payment within 15 minutes."""
    return timed_out(outcomes(_orders(spark, root)))


def order_outcome_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid and timed-out creation totals."""
    return daily_counts(outcomes(_orders(spark, root)))


def approx_order_pay_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily estimated payment-delay percentiles of paid orders."""
    return pay_delay_quantiles(paid(outcomes(_orders(spark, root))))


# Result SQL (DuckDB): the first later pay found by a lateral lookup per creation.
ORDER_TIMEOUT_OUTCOMES_SQL = f"""
SELECT c.order_id, c.seq AS create_seq, c.event_time AS create_time,
       CASE WHEN p.event_time - c.event_time < {PAY_WITHIN} THEN p.event_time END AS pay_time,
       CASE WHEN p.event_time - c.event_time < {PAY_WITHIN} THEN '{PAID_MSG}' ELSE '{TIMEOUT_MSG}' END AS result_msg
FROM order_log c
LEFT JOIN LATERAL (
  SELECT q.event_time FROM order_log q
  WHERE q.order_id = c.order_id AND q.event_type = 'pay'
    AND (q.event_time > c.event_time OR (q.event_time = c.event_time AND q.seq > c.seq))
  ORDER BY q.event_time, q.seq LIMIT 1) p ON TRUE
WHERE c.event_type = 'create'
"""

ORDERS_PAID_SQL = f"""
SELECT order_id, create_seq, create_time, pay_time, pay_time - create_time AS pay_delay, result_msg
FROM ({ORDER_TIMEOUT_OUTCOMES_SQL}) WHERE result_msg = '{PAID_MSG}'
"""

ORDERS_TIMED_OUT_SQL = f"""
SELECT order_id, create_seq, create_time, result_msg
FROM ({ORDER_TIMEOUT_OUTCOMES_SQL}) WHERE result_msg = '{TIMEOUT_MSG}'
"""

ORDER_OUTCOME_DAILY_COUNTS_SQL = f"""
SELECT CAST(to_timestamp(create_time) AT TIME ZONE 'UTC' AS DATE) AS event_day, count(*) AS creates,
       count(*) FILTER (WHERE result_msg = '{PAID_MSG}') AS paid,
       count(*) FILTER (WHERE result_msg <> '{PAID_MSG}') AS timed_out
FROM ({ORDER_TIMEOUT_OUTCOMES_SQL}) GROUP BY 1
"""
