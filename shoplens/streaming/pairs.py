"""Live join of payments and receipts for callers whose transaction ids are unique.

A symmetric outer join over two streams, one micro-batch at a time.  Rows of either feed wait in a small
table until the other feed's event time has passed everything they could pair with.  New rows are joined
with each other and with those waiting; a pair is written in the micro-batch that completes it, an unpaired row
when its wait is over.

Each feed has its own clock: its newest event time less the allowance.  If one feed falls silent, the other's
clock stands in for it after ``idle`` seconds, so payments without receipts still appear.  Rows that
arrive after their own feed's clock has passed them are set aside, whole clocks and waiting rows lie in
tables under the id of the micro-batch, and a batch repeated after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import shifted
from shoplens.operators.reconcile import MATCHED, RESULT_COLUMNS, UNMATCHED_PAYMENT, UNMATCHED_RECEIPT
from shoplens.streaming.keyed import LAST_SECOND
from shoplens.streaming.sinks import batch_folder, write_batch

PAY, RECEIPT = "order_log", "receipt_log"
ROWS = ["feed", "seq", "tx_id", "order_id", "event_type", "pay_channel", "t"]
PAY_SIDE = {"pay_seq": "seq", "order_id": "order_id", "event_type": "event_type", "pay_time": "t"}
RECEIPT_SIDE = {"receipt_seq": "seq", "pay_channel": "pay_channel", "receipt_time": "t"}
ENDED = 2 ** 63 - 1


def both_feeds(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """The rows of both streams with the name of their feed; each has the columns ``ROWS``."""
    time = F.col("event_time").alias("t")
    return orders.select(F.lit(PAY).alias("feed"), "seq", "tx_id", "order_id", "event_type",
                         F.lit(None).cast("string").alias("pay_channel"), time).unionByName(
        receipts.select(F.lit(RECEIPT).alias("feed"), "seq", "tx_id", F.lit(None).cast("bigint").alias("order_id"),
                        F.lit(None).cast("string").alias("event_type"), "pay_channel", time))


def clocks_after(before: dict, newest: dict, idle: int | None) -> dict:
    """Each feed's newest event time so far; a silent feed follows the other at a distance of ``idle`` s."""
    now = {feed: max((t for t in (before.get(feed), newest.get(feed)) if t is not None), default=None)
           for feed in (PAY, RECEIPT)}
    if idle is not None:
        for feed, other in ((PAY, RECEIPT), (RECEIPT, PAY)):
            if feed not in newest and now[other] is not None:
                now[feed] = max(now[other] - idle, -2 ** 63 if now[feed] is None else now[feed])
    return now


def start_pairs(orders: DataFrame, receipts: DataFrame, results_path: str, dropped_path: str, checkpoint: str,
                delay: int = 1, tolerance: int = 3, idle: int | None = None, trigger: dict | None = None):
    """Join live payments and receipts of one id at most ``tolerance`` s apart; late rows to a side table.

    All order rows advance their feed's clock; those with a transaction id are payments.  Results have the
    columns ``RESULT_COLUMNS``.  Without late rows they equal those of ``pairs_within``.
    """
    waiting_path, clock_path = f"{checkpoint}-waiting", f"{checkpoint}-clock"

    def passed(clock: int | None) -> int | None:
        """Times before this one are late for a feed; all are once its input has ended."""
        return None if clock is None else ENDED if clock >= LAST_SECOND else clock - delay

    def by_feed(values: dict, otherwise: int) -> Column:
        return F.when(F.col("feed") == PAY, F.lit(otherwise if values[PAY] is None else values[PAY])).otherwise(
            F.lit(otherwise if values[RECEIPT] is None else values[RECEIPT]))

    def alone(rows: DataFrame) -> DataFrame:
        is_pay = F.col("feed") == PAY
        sides = {**{name: F.when(is_pay, F.col(c)) for name, c in PAY_SIDE.items()},
                 **{name: F.when(~is_pay, F.col(c)) for name, c in RECEIPT_SIDE.items()}}
        status = F.when(is_pay, F.lit(UNMATCHED_PAYMENT)).otherwise(F.lit(UNMATCHED_RECEIPT))
        return rows.select("tx_id", status.alias("status"), *[sides[c].alias(c) for c in RESULT_COLUMNS[2:]])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        newest = {r.feed: r.newest for r in batch.where(F.col("t") <= LAST_SECOND).groupBy("feed").agg(
            F.max("t").alias("newest")).collect()}              # at most one row for each feed
        before = spark.read.parquet(batch_folder(clock_path, batch_id - 1)).first().asDict() if batch_id else {}
        clocks = clocks_after(before, newest, idle)
        late = F.col("t") < by_feed({f: passed(before.get(f"own_{f}")) for f in (PAY, RECEIPT)}, -2 ** 63)
        write_batch(batch.where(late).select("feed", "seq"), dropped_path, batch_id)
        has_id = F.coalesce(F.col("tx_id") != "", F.lit(False))
        new = batch.where(~late & (has_id | (F.col("feed") == RECEIPT))).withColumn("new", F.lit(True)).withColumn(
            "paired", F.lit(False))
        held = new.where(has_id)
        if batch_id:
            held = held.unionByName(spark.read.parquet(batch_folder(waiting_path, batch_id - 1)))
        pays, recs = (held.where(F.col("feed") == feed).select("tx_id", "new", F.struct(*ROWS).alias(name))
                      for feed, name in ((PAY, "p"), (RECEIPT, "r")))
        pairs = pays.withColumnRenamed("new", "p_new").join(recs, "tx_id").where(
            (F.col("p_new") | F.col("new"))
            & F.col("r.t").between(shifted(F.col("p.t"), -tolerance), shifted(F.col("p.t"), tolerance))).select(
            "tx_id", F.lit(MATCHED).alias("status"), *[F.col(f"p.{c}").alias(n) for n, c in PAY_SIDE.items()],
            *[F.col(f"r.{c}").alias(n) for n, c in RECEIPT_SIDE.items()]).persist()
        found = pairs.select(F.inline(F.array(*[F.struct(F.lit(feed).alias("feed"), F.col(seq).alias("seq")) for feed, seq in
                                                ((PAY, "pay_seq"), (RECEIPT, "receipt_seq"))]))).distinct()
        held = held.join(found.withColumn("found", F.lit(True)), ["feed", "seq"], "left").select(
            *ROWS, F.lit(False).alias("new"), (F.col("paired") | F.col("found").isNotNull()).alias("paired")).persist()
        # A partner is never older than the other feed's clock allows.
        over = shifted(F.col("t"), tolerance) < by_feed({PAY: passed(clocks[RECEIPT]), RECEIPT: passed(clocks[PAY])}, -2 ** 63)
        over = over | F.lit(all(passed(c) == ENDED for c in clocks.values()))
        results = pairs.unionByName(alone(held.where(over & ~F.col("paired")))).unionByName(alone(new.where(~has_id)))
        write_batch(results.select(*RESULT_COLUMNS), results_path, batch_id)
        write_batch(held.where(~over), waiting_path, batch_id)
        own = clocks_after({f: before.get(f"own_{f}") for f in (PAY, RECEIPT)}, newest, None)
        row = (clocks[PAY], clocks[RECEIPT], own[PAY], own[RECEIPT])
        write_batch(spark.createDataFrame([row], f"{PAY} bigint, {RECEIPT} bigint, own_{PAY} bigint, own_{RECEIPT} bigint")
                    .coalesce(1), clock_path, batch_id)
        for kept in (held, pairs, batch):
            kept.unpersist()

    writer = both_feeds(orders, receipts).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
