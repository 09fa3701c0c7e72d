"""Live reconciliation of a payment stream with a receipt stream.

Payments and receipts that have become final (:mod:`shoplens.streaming.settling`; the clock is the lower one of the two
feeds) are reconciled by the plan of the batch job.  An event left without a partner is held back
while a later one could still pair with it or supersede it, and takes part again in the next
micro-batch; every other result is written at once.  Matched events leave the sequence of their
transaction id in pairs, so those that follow pair as they would in one run over all rows.

Receipts without a transaction id cannot pair and are never held back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import shifted
from shoplens.operators.reconcile import (RESULT_COLUMNS, UNMATCHED_PAYMENT, UNMATCHED_RECEIPT,
                                          reconcile)
from shoplens.streaming.pairs import PAY, RECEIPT
from shoplens.streaming.settling import start_settling
from shoplens.streaming.sinks import write_batch


def both_sides(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """The rows of both streams with the name of their feed and the columns of both."""
    return orders.select(F.lit(PAY).alias("feed"), "seq", "tx_id", "order_id", "event_type",
                         F.lit(None).cast("string").alias("pay_channel"), "event_time").unionByName(
        receipts.select(F.lit(RECEIPT).alias("feed"), "seq", "tx_id", F.lit(None).cast("bigint").alias("order_id"),
                        F.lit(None).cast("string").alias("event_type"), "pay_channel", "event_time"))


def settled_pairs(rows: DataFrame, now: int, tolerance: int = 3) -> DataFrame:
    """Reconciliation results, ``open`` where an event at or after ``now`` may still reach one without a partner."""
    found = reconcile(rows.where(F.col("feed") == PAY), rows.where(F.col("feed") == RECEIPT), tolerance)
    # Only one time is set: the event is alone.
    reached = shifted(F.coalesce("pay_time", "receipt_time"), tolerance + 1) > F.lit(now)
    alone = F.col("status").isin(UNMATCHED_PAYMENT, UNMATCHED_RECEIPT) & (F.col("tx_id") != F.lit(""))
    return found.withColumn("open", F.coalesce(alone & reached, F.lit(False)))


def waiting_events(found: DataFrame) -> DataFrame:
    """The payments and receipts behind open results."""
    return found.select(
        F.when(F.col("status") == UNMATCHED_PAYMENT, F.lit(PAY)).otherwise(F.lit(RECEIPT)).alias("feed"),
        F.coalesce("pay_seq", "receipt_seq").alias("seq"), "tx_id", "order_id", "event_type", "pay_channel",
        F.coalesce("pay_time", "receipt_time").alias("event_time"))


def start_reconcile(orders: DataFrame, receipts: DataFrame, paths: dict, dropped_path: str,
                    checkpoint: str, delay: int = 1, trigger: dict | None = None):
    """The live reconciliation job: one table per status, late rows to a side table.

    ``paths`` maps each status (``matched``, ``unmatched_payment``,
    ``unmatched_receipt``, ``superseded``) to its output folder.  Every order row advances the order
    stream's clock; only rows with a transaction id take part in matching.
    """
    def write(found: DataFrame, batch_id: int) -> None:
        for status, path in paths.items():
            write_batch(found.where(F.col("status") == F.lit(status)).select(*RESULT_COLUMNS), path, batch_id)

    takes_part = (F.col("feed") == RECEIPT) | F.coalesce(F.col("tx_id") != F.lit(""), F.lit(False))
    return start_settling(both_sides(orders, receipts), (PAY, RECEIPT), takes_part, settled_pairs, waiting_events, write,
                          lambda late, batch_id: write_batch(late.select("feed", "seq"), dropped_path, batch_id),
                          checkpoint, delay, trigger)
