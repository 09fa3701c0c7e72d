"""Payment reconciliation: match payments to provider receipts within 3 seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.fields import epoch_day
from shoplens.operators.reconcile import (MATCHED, RESULT_COLUMNS, SUPERSEDED,
                                          UNMATCHED_PAYMENT, UNMATCHED_RECEIPT, pairs_within,
                                          reconcile)
from shoplens.plans.ingest import PAYMENT_EVENTS_SQL
from shoplens.session import scratch_path
from shoplens.sources.lines import payment_events
from shoplens.sources.partitioned import write_together
from shoplens.sources.tables import read_table

TOLERANCE = 3           # seconds between a payment and its receipt, inclusive


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    payments = payment_events(read_table(spark, root, "order_log"))
    receipts = read_table(spark, root, "receipt_log").select("seq", "tx_id", "pay_channel",
                                                             "event_time")
    return payments, receipts


def _reconciled(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(*_inputs(spark, root), tolerance=TOLERANCE)


def matched_of(result: DataFrame) -> DataFrame:
    return result.where(F.col("status") == F.lit(MATCHED)).select(
        "tx_id", "order_id", "event_type", "pay_seq", "pay_time", "receipt_seq", "pay_channel",
        "receipt_time")


def unmatched_payments_of(result: DataFrame) -> DataFrame:
    return result.where(F.col("status") == F.lit(UNMATCHED_PAYMENT)).select(
        "tx_id", "order_id", "event_type", "pay_seq", "pay_time")


def unmatched_receipts_of(result: DataFrame) -> DataFrame:
    return result.where(F.col("status") == F.lit(UNMATCHED_RECEIPT)).select(
        "tx_id", "receipt_seq", "pay_channel", "receipt_time")


def superseded_of(result: DataFrame) -> DataFrame:
    rows = result.where(F.col("status") == F.lit(SUPERSEDED))
    is_pay = F.col("pay_seq").isNotNull()
    return rows.select(
        F.when(is_pay, F.lit("payment")).otherwise(F.lit("receipt")).alias("side"),
        F.coalesce("pay_seq", "receipt_seq").alias("seq"), "tx_id",
        F.coalesce("pay_time", "receipt_time").alias("event_time"))


def status_counts_of(result: DataFrame) -> DataFrame:
    """Daily rows, payments and receipts per status; a pair counts on its earlier day."""
    day = epoch_day(F.least("pay_time", "receipt_time"))
    return result.groupBy(day.alias("event_day"), "status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("pay_seq").alias("payments"),
        F.count("receipt_seq").alias("receipts"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every payment and receipt, paired or with the reason it stayed alone."""
    return _reconciled(spark, root).select(*RESULT_COLUMNS)


def deliver_payment_outputs(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Reconcile once and write one table per status, all of which appear at the same moment.

    The tables lie in ``path`` (default: a new folder in the shared scratch folder) as ``status=<status>``.
    Returns their rows.
    """
    path = path or scratch_path(spark, "payment-outputs")
    write_together(_reconciled(spark, root).select(*RESULT_COLUMNS), "status", path)
    return spark.read.parquet(path).select(*RESULT_COLUMNS)


def tx_matched(spark: SparkSession, root: str) -> DataFrame:
    """Payments paired with their receipts."""
    return matched_of(_reconciled(spark, root))


def tx_unmatched_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with no receipt within the tolerance."""
    return unmatched_payments_of(_reconciled(spark, root))


def tx_unmatched_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts with no payment within the tolerance."""
    return unmatched_receipts_of(_reconciled(spark, root))


def tx_superseded_events(spark: SparkSession, root: str) -> DataFrame:
    """Events replaced by a newer event of the same side and id before matching."""
    return superseded_of(_reconciled(spark, root))


def reconciliation_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per reconciliation status, for finance follow-up."""
    return status_counts_of(_reconciled(spark, root))


def tx_pairs_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Time-bounded join of payments and receipts for callers with unique ids."""
    return pairs_within(*_inputs(spark, root), tolerance=TOLERANCE).select(*RESULT_COLUMNS)


# Result SQL (DuckDB).  The sequence rule stated with window functions
# over one ordered partition per transaction id.
_SEQUENCE_SQL = f"""
WITH rows AS (
  SELECT tx_id, event_time AS t, 0 AS side, seq, order_id, event_type, NULL::VARCHAR AS pay_channel
  FROM ({PAYMENT_EVENTS_SQL})
  UNION ALL
  SELECT tx_id, event_time, 1, seq, NULL::BIGINT, NULL::VARCHAR, pay_channel
  FROM receipt_log WHERE tx_id IS NOT NULL AND tx_id <> ''),
linked AS (
  SELECT *, coalesce(lag(side) OVER w <> side AND t - lag(t) OVER w <= {TOLERANCE}, false) AS lk,
         row_number() OVER w AS rn
  FROM rows WINDOW w AS (PARTITION BY tx_id ORDER BY t, side, seq)),
runs AS (
  SELECT *, rn - max(CASE WHEN NOT lk THEN rn END) OVER (PARTITION BY tx_id ORDER BY t, side, seq
                                                         ROWS UNBOUNDED PRECEDING) AS pos,
         lead(side) OVER w AS n_side, lead(t) OVER w AS n_t, lead(seq) OVER w AS n_seq,
         lead(order_id) OVER w AS n_order_id, lead(event_type) OVER w AS n_event_type,
         lead(pay_channel) OVER w AS n_pay_channel
  FROM linked WINDOW w AS (PARTITION BY tx_id ORDER BY t, side, seq)),
heads AS (
  SELECT *, (n_side IS NOT NULL AND n_side <> side AND n_t - t <= {TOLERANCE}) AS paired
  FROM runs WHERE pos % 2 = 0)
SELECT tx_id,
       CASE WHEN paired THEN 'matched'
            WHEN n_side = side AND n_t - t <= {TOLERANCE} THEN 'superseded'
            WHEN side = 0 THEN 'unmatched_payment' ELSE 'unmatched_receipt' END AS status,
       CASE WHEN side = 0 THEN seq WHEN paired THEN n_seq END AS pay_seq,
       CASE WHEN side = 0 THEN order_id WHEN paired THEN n_order_id END AS order_id,
       CASE WHEN side = 0 THEN event_type WHEN paired THEN n_event_type END AS event_type,
       CASE WHEN side = 0 THEN t WHEN paired THEN n_t END AS pay_time,
       CASE WHEN side = 1 THEN seq WHEN paired THEN n_seq END AS receipt_seq,
       CASE WHEN side = 1 THEN pay_channel WHEN paired THEN n_pay_channel END AS pay_channel,
       CASE WHEN side = 1 THEN t WHEN paired THEN n_t END AS receipt_time
FROM heads
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, NULL, NULL, seq, pay_channel, event_time
FROM receipt_log WHERE tx_id IS NULL OR tx_id = ''
"""

PAYMENT_RECONCILIATION_SQL = _SEQUENCE_SQL

TX_MATCHED_SQL = f"""
SELECT tx_id, order_id, event_type, pay_seq, pay_time, receipt_seq, pay_channel, receipt_time
FROM ({_SEQUENCE_SQL}) WHERE status = 'matched'
"""

TX_UNMATCHED_PAYMENTS_SQL = f"""
SELECT tx_id, order_id, event_type, pay_seq, pay_time
FROM ({_SEQUENCE_SQL}) WHERE status = 'unmatched_payment'
"""

TX_UNMATCHED_RECEIPTS_SQL = f"""
SELECT tx_id, receipt_seq, pay_channel, receipt_time
FROM ({_SEQUENCE_SQL}) WHERE status = 'unmatched_receipt'
"""

TX_SUPERSEDED_EVENTS_SQL = f"""
SELECT CASE WHEN pay_seq IS NOT NULL THEN 'payment' ELSE 'receipt' END AS side,
       coalesce(pay_seq, receipt_seq) AS seq, tx_id, coalesce(pay_time, receipt_time) AS event_time
FROM ({_SEQUENCE_SQL}) WHERE status = 'superseded'
"""

RECONCILIATION_STATUS_COUNTS_SQL = f"""
SELECT CAST(to_timestamp(least(coalesce(pay_time, receipt_time), coalesce(receipt_time, pay_time)))
            AT TIME ZONE 'UTC' AS DATE) AS event_day,
       status, count(*) AS row_count, count(pay_seq) AS payments, count(receipt_seq) AS receipts
FROM ({_SEQUENCE_SQL}) GROUP BY 1, 2
"""

TX_PAIRS_UNIQUE_IDS_SQL = f"""
WITH p AS ({PAYMENT_EVENTS_SQL}),
r AS (SELECT * FROM receipt_log WHERE tx_id IS NOT NULL AND tx_id <> ''),
m AS (SELECT p.tx_id, 'matched' AS status, p.seq AS pay_seq, p.order_id, p.event_type,
             p.event_time AS pay_time, r.seq AS receipt_seq, r.pay_channel, r.event_time AS receipt_time
      FROM p JOIN r ON p.tx_id = r.tx_id AND abs(r.event_time - p.event_time) <= {TOLERANCE})
SELECT * FROM m
UNION ALL
SELECT tx_id, 'unmatched_payment', seq, order_id, event_type, event_time, NULL, NULL, NULL
FROM p WHERE seq NOT IN (SELECT pay_seq FROM m)
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, NULL, NULL, seq, pay_channel, event_time
FROM receipt_log WHERE seq NOT IN (SELECT receipt_seq FROM m)
"""
