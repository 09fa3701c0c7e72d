"""Live pattern jobs: consecutive login failures and order payment timeouts.

Each result is emitted once, when no later row can change it.  Logins are seen per user in event order
(:mod:`shoplens.streaming.keyed`), which carries the last failure.  Orders run the plan of the batch job over the
rows that have become final (:mod:`shoplens.streaming.settling`) and hold back open
creations.  Rows that come too late are dropped and written to a side table.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import shifted
from shoplens.plans.logins import LOGIN_WITHIN, WARNING_MSG
from shoplens.plans.orders import OUTCOME_COLUMNS, PAID_MSG, PAY_WITHIN, TIMEOUT_MSG, outcomes
from shoplens.sources.lines import login_events
from shoplens.streaming.event_time import undated, with_event_time
from shoplens.streaming.keyed import Rules, in_event_order
from shoplens.streaming.settling import start_settling
from shoplens.streaming.sinks import write_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WARNING_OUT = ("kind string, user_id bigint, first_seq bigint, last_seq bigint, "
               "first_fail_time bigint, last_fail_time bigint, warning_msg string, "
               "dropped_seq bigint, dropped_side string")
ORDERS = "order_log"


class NeighbouringFails(Rules):
    """Warn on two neighbouring failed logins of a user less than ``within`` s apart; carries the last fail."""

    def __init__(self, within: int = LOGIN_WITHIN, message: str = WARNING_MSG):
        self.within, self.message = within, message

    def step(self, key, carried, row, out):
        if not row["fail"]:
            return []
        for last in carried:
            if row["t"] - last["t"] < self.within:
                out.append({"kind": "warning", "user_id": key[0], "first_seq": last["seq"],
                            "last_seq": row["seq"], "first_fail_time": last["t"],
                            "last_fail_time": row["t"], "warning_msg": self.message})
        return [row]

    def settle(self, key, carried, now, out):
        return [last for last in carried if now < last["t"] + self.within]

    def settled_at(self, row):
        return row["t"] + self.within if row["fail"] else None


def login_warnings_stream(lines: DataFrame, delay: int = 1, within: int = LOGIN_WITHIN) -> DataFrame:
    """Warnings (and dropped late lines) from a stream of raw login lines."""
    events = with_event_time(login_events(lines), delay)
    rows = events.select("user_id", "seq", F.col("event_time").alias("t"),
                         (F.col("event_type") == F.lit("fail")).alias("fail"), undated(delay))
    return in_event_order(rows, ["user_id"], NeighbouringFails(within), WARNING_OUT)


def start_login_warnings(lines: DataFrame, warnings_path: str, dropped_path: str,
                         checkpoint: str, delay: int = 1, trigger: dict | None = None):
    """The live login-failure job: warnings once final, late lines to a side table."""
    columns = ["user_id", "first_seq", "last_seq", "first_fail_time", "last_fail_time",
               "warning_msg"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("kind") != F.lit("dropped")).select(*columns), warnings_path, batch_id)
        write_batch(batch.where(F.col("kind") == F.lit("dropped"))
                    .select(F.col("dropped_side").alias("feed"), F.col("dropped_seq").alias("seq")), dropped_path, batch_id)
        batch.unpersist()

    writer = (login_warnings_stream(lines, delay).writeStream.outputMode("append").foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def settled_outcomes(orders: DataFrame, now: int, within: int = PAY_WITHIN) -> DataFrame:
    """The outcome of each creation, ``open`` while an order event at or after ``now`` may still be its payment in time."""
    in_time = F.coalesce(shifted(F.col("create_time"), within) > F.lit(now), F.lit(False))
    return outcomes(orders, within).withColumn("open", F.col("pay_time").isNull() & in_time)


def open_creations(found: DataFrame) -> DataFrame:
    """The order events behind open outcomes."""
    return found.select(F.lit(ORDERS).alias("feed"), F.col("create_seq").alias("seq"), "order_id",
                        F.lit("create").alias("event_type"), F.col("create_time").alias("event_time"))


def start_order_outcomes(orders: DataFrame, paid_path: str, timed_out_path: str,
                         dropped_path: str, checkpoint: str, delay: int = 0,
                         trigger: dict | None = None):
    """The live order-timeout job: paid and timed-out outcomes to two tables.

    Creations and payments that came too late go to a third, whole, so that they can be replayed.
    """
    columns = ["seq", "order_id", "event_type", "event_time"]

    def write(found: DataFrame, batch_id: int) -> None:
        for message, path in ((PAID_MSG, paid_path), (TIMEOUT_MSG, timed_out_path)):
            write_batch(found.where(F.col("result_msg") == F.lit(message)).select(*OUTCOME_COLUMNS), path, batch_id)

    return start_settling(
        orders.select(*columns, F.lit(ORDERS).alias("feed")), (ORDERS,), F.col("event_type").isin("create", "pay"),
        settled_outcomes, open_creations, write, lambda late, batch_id: write_batch(late.select(*columns), dropped_path, batch_id),
        checkpoint, delay, trigger)
