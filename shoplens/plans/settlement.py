"""Order settlement: each order creation followed to its payment and the provider's receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.reconcile import MATCHED, UNMATCHED_PAYMENT
from shoplens.plans.orders import ORDER_TIMEOUT_OUTCOMES_SQL, PAID_MSG, PAY_WITHIN, TIMEOUT_MSG
from shoplens.plans.payments import TX_MATCHED_SQL, tx_matched
from shoplens.sources.tables import read_table


def first_payments(orders: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """Every ``create`` of ``orders`` with the first later ``pay`` of its order, however late.

    Rows are dealt by order, which has a handful of events; all other event types are dropped first.
    """
    is_pay = F.col("event_type") == F.lit("pay")
    pay = F.struct("seq", "event_time", "tx_id")
    later = (Window.partitionBy("order_id").orderBy(F.col("event_time").desc(), F.col("seq").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    found = (orders.where(F.col("event_type").isin("create", "pay"))
             .withColumn("pay", F.last(F.when(is_pay, pay), ignorenulls=True).over(later)).where(~is_pay))
    # try_subtract: a delay beyond the range of numbers is late too.
    in_time = F.try_subtract("pay.event_time", "event_time") < F.lit(within)
    return found.select(
        "order_id", F.col("seq").alias("create_seq"), F.col("event_time").alias("create_time"),
        F.when(in_time, F.lit(PAID_MSG)).otherwise(F.lit(TIMEOUT_MSG)).alias("result_msg"),
        F.col("pay.seq").alias("first_pay_seq"), F.col("pay.event_time").alias("first_pay_time"), "pay.tx_id")


def settlement(payments: DataFrame, matched: DataFrame) -> DataFrame:
    """``payments`` with ``receipt_status``: whether ``matched (order_id, tx_id)`` confirms the transaction.

    It is null without a payment or where the payment names no transaction.
    """
    confirmed = matched.select("order_id", "tx_id").distinct().withColumn("confirmed", F.lit(True))
    status = F.when(F.col("confirmed"), F.lit(MATCHED)).when(F.col("tx_id") != "", F.lit(UNMATCHED_PAYMENT))
    return payments.join(confirmed, ["order_id", "tx_id"], "left").select(
        "order_id", "create_seq", "create_time", "result_msg", "first_pay_seq", "first_pay_time", "tx_id",
        status.alias("receipt_status"))


def order_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Outcome, first payment and receipt of every order creation."""
    orders = read_table(spark, root, "order_log").select("seq", "order_id", "event_type", "tx_id", "event_time")
    return settlement(first_payments(orders), tx_matched(spark, root))


# Result SQL (DuckDB): the payment looked up anew for every row of the order outcomes.
ORDER_SETTLEMENT_SQL = f"""
SELECT o.order_id, o.create_seq, o.create_time, o.result_msg, p.seq AS first_pay_seq,
       p.event_time AS first_pay_time, p.tx_id,
       CASE WHEN p.tx_id IS NULL OR p.tx_id = '' THEN NULL
            WHEN (o.order_id, p.tx_id) IN (SELECT (order_id, tx_id) FROM ({TX_MATCHED_SQL})) THEN 'matched'
            ELSE 'unmatched_payment' END AS receipt_status
FROM ({ORDER_TIMEOUT_OUTCOMES_SQL}) o
LEFT JOIN LATERAL (
  SELECT q.seq, q.event_time, q.tx_id FROM order_log q
  WHERE q.order_id = o.order_id AND q.event_type = 'pay'
    AND (q.event_time > o.create_time OR (q.event_time = o.create_time AND q.seq > o.create_seq))
  ORDER BY q.event_time, q.seq LIMIT 1) p ON TRUE
"""
