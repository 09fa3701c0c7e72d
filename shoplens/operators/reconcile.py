"""Two-stream reconciliation: pair payments with provider receipts.

Payments and receipts of one transaction id are put in one sequence,
ordered by ``(event_time, payments first, seq)``.  A row *links* to the row
before it when the two are on different sides and at most ``tolerance``
seconds apart.  In every maximal run of linked rows the 1st row pairs with
the 2nd, the 3rd with the 4th and so on (a match consumes both events).  A
row left over is ``superseded`` when the next row of its id is on the same
side within the tolerance (a newer event replaced it before it could
match), else ``unmatched_payment`` or ``unmatched_receipt``.

The batch plan is one shuffle by transaction id and time bucket followed by
ordered window functions; no pairs are enumerated.  :func:`pairs_within` is the plain
time-bounded join for callers who declare ids unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import floor_div, shifted

MATCHED = "matched"
UNMATCHED_PAYMENT = "unmatched_payment"
UNMATCHED_RECEIPT = "unmatched_receipt"
SUPERSEDED = "superseded"

RESULT_COLUMNS = ["tx_id", "status", "pay_seq", "order_id", "event_type", "pay_time",
                  "receipt_seq", "pay_channel", "receipt_time"]

_PAY, _RECEIPT = 0, 1


def _has_id(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def _sequence_rows(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    pays = payments.select(
        "tx_id", F.col("event_time").alias("_t"), F.lit(_PAY).alias("_side"),
        F.col("seq").alias("_seq"), "order_id", "event_type",
        F.lit(None).cast("string").alias("pay_channel"))
    recs = receipts.where(_has_id(F.col("tx_id"))).select(
        "tx_id", F.col("event_time").alias("_t"), F.lit(_RECEIPT).alias("_side"),
        F.col("seq").alias("_seq"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("string").alias("event_type"), "pay_channel")
    return pays.unionByName(recs)


def _side_columns(prefix: str, side: Column, seq: Column, t: Column, order_id: Column,
                  event_type: Column, channel: Column) -> dict:
    is_pay = side == F.lit(_PAY)
    return {
        f"{prefix}pay_seq": F.when(is_pay, seq), f"{prefix}order_id": F.when(is_pay, order_id),
        f"{prefix}event_type": F.when(is_pay, event_type), f"{prefix}pay_time": F.when(is_pay, t),
        f"{prefix}receipt_seq": F.when(~is_pay, seq),
        f"{prefix}pay_channel": F.when(~is_pay, channel),
        f"{prefix}receipt_time": F.when(~is_pay, t),
    }


def _pairs_and_leftovers(step: DataFrame, tol: Column) -> DataFrame:
    """Result rows from sequenced rows carrying ``_pos`` and the next row's fields."""
    next_close = (F.col("_n_t") - F.col("_t")) <= tol
    pairs_next = F.col("_n_side").isNotNull() & (F.col("_n_side") != F.col("_side")) & next_close
    heads = step.where(F.pmod(F.col("_pos"), F.lit(2)) == 0)
    mine = _side_columns("_a_", F.col("_side"), F.col("_seq"), F.col("_t"), F.col("order_id"),
                         F.col("event_type"), F.col("pay_channel"))
    theirs = _side_columns("_b_", F.col("_n_side"), F.col("_n_seq"), F.col("_n_t"),
                           F.col("_n_order_id"), F.col("_n_event_type"),
                           F.col("_n_pay_channel"))
    status = (F.when(pairs_next, F.lit(MATCHED))
              .when((F.col("_n_side") == F.col("_side")) & next_close, F.lit(SUPERSEDED))
              .when(F.col("_side") == F.lit(_PAY), F.lit(UNMATCHED_PAYMENT))
              .otherwise(F.lit(UNMATCHED_RECEIPT)))
    out = [F.col("tx_id"), status.alias("status")]
    for name in RESULT_COLUMNS[2:]:
        a, b = mine[f"_a_{name}"], theirs[f"_b_{name}"]
        out.append(F.when(pairs_next, F.coalesce(a, b)).otherwise(a).alias(name))
    return heads.select(*out)


_NEXT = ["_side", "_t", "_seq", "order_id", "event_type", "pay_channel"]


def reconcile(payments: DataFrame, receipts: DataFrame, tolerance: int = 3,
              bucket: int = 600) -> DataFrame:
    """Reconcile payments with receipts; one row per pair or leftover event.

    ``payments``: ``seq, order_id, event_type, tx_id, event_time`` rows that
    carry a transaction id.  ``receipts``: ``seq, tx_id, pay_channel,
    event_time``; receipts without an id are ``unmatched_receipt``.
    Returns :data:`RESULT_COLUMNS`; every input row appears exactly once.

    Rows are partitioned by transaction id *and* ``bucket``-second time
    bucket, so an id holding a large share of the events is spread over
    many tasks.  Rows within ``tolerance`` of a bucket edge are copied into
    the neighbouring bucket as ghosts, which gives every row its true
    previous and next row.  What a bucket cannot see by itself -- how long
    a run of linked rows that started in an earlier bucket already is -- is
    carried over from a per-bucket summary, and only for the few runs that
    cross a bucket edge.
    """
    if bucket <= tolerance:
        raise ValueError("bucket must be longer than the tolerance")
    tol = F.lit(tolerance)
    width = F.lit(bucket).cast("bigint")
    rows = _sequence_rows(payments, receipts)
    # Rows without a time share a bucket; never null, the bucket needs no filter before joins.
    number = F.coalesce(floor_div(F.col("_t"), bucket), F.lit(0).cast("bigint"))
    offset = F.pmod(F.col("_t"), width)
    # Each row lands in its own bucket (_g = 0).  Rows near a bucket end are
    # also the previous rows of the next bucket's first rows (_g = -1); rows
    # near a bucket start are also the next rows of the previous bucket's
    # last rows (_g = 1).  One pass over the input makes all copies.
    copies = F.filter(F.array(
        F.struct(number.alias("_b"), F.lit(0).alias("_g"), F.lit(True).alias("_ok")),
        F.struct((number + F.lit(1)).alias("_b"), F.lit(-1).alias("_g"), (offset >= width - tol).alias("_ok")),
        F.struct((number - F.lit(1)).alias("_b"), F.lit(1).alias("_g"), (offset <= tol).alias("_ok"))),
        lambda c: c["_ok"])
    spread = rows.select("*", F.inline(copies)).drop("_ok")

    order = Window.partitionBy("tx_id", "_b").orderBy("_t", "_side", "_seq")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = (F.lag("_side").over(order) != F.col("_side")) & \
             ((F.col("_t") - F.lag("_t").over(order)) <= tol)
    step1 = spread.withColumn("_linked", F.coalesce(linked, F.lit(False)))
    is_real = F.col("_g") == 0
    local_rn = F.sum(is_real.cast("int")).over(running)
    nexts = [F.lead(c).over(order).alias(f"_n_{c.lstrip('_')}") for c in _NEXT]
    step2 = step1.select("*", local_rn.alias("_rn"), *nexts)
    start_rn = F.max(F.when(is_real & ~F.col("_linked"), F.col("_rn"))).over(running)
    step3 = step2.withColumn("_start", start_rn).where(is_real)

    # Runs crossing a bucket edge: the length of the run open at the end of
    # each bucket, chained through the buckets a run spans.  The summary takes
    # a bucket's first row whole: with the same columns as the rows themselves,
    # it reads the shuffle they have already been through.
    whole = F.struct("_linked", *_NEXT)
    summary = step3.groupBy("tx_id", "_b").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max(F.when(~F.col("_linked"), F.col("_rn"))).alias("_last_start"),
        F.min_by(whole, "_rn")["_linked"].alias("_first_linked"),
        F.max("_t").alias("_max_t"))
    edge = summary.where(F.col("_first_linked")
                         | (F.pmod(F.col("_max_t"), width) >= width - tol))
    by_tx = Window.partitionBy("tx_id").orderBy("_b")
    has_start = F.col("_last_start").isNotNull()
    edge = edge.withColumn("_grp", F.sum(has_start.cast("int")).over(
        by_tx.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_grp = Window.partitionBy("tx_id", "_grp").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tail = F.col("_cnt") - F.col("_last_start") + F.lit(1)
    base = F.first(F.when(has_start, tail), ignorenulls=True).over(in_grp)
    grown = F.sum(F.when(~has_start, F.col("_cnt")).otherwise(F.lit(0))).over(in_grp)
    edge = edge.withColumn("_out_len", F.when(has_start, tail).otherwise(base + grown))
    carry = edge.select("tx_id", "_b", "_first_linked",
                        F.lag("_out_len").over(by_tx).alias("_carry")).where("_first_linked")

    # One left join with the (small) carry table: rows that start or follow
    # a run start inside their own bucket keep their local position.
    positioned = (step3.join(carry.select("tx_id", "_b", "_carry"), ["tx_id", "_b"], "left")
                  .withColumn("_pos", F.coalesce(F.col("_rn") - F.col("_start"),
                                                 F.col("_carry") + F.col("_rn") - F.lit(1))))
    sequenced = _pairs_and_leftovers(positioned, tol)
    return sequenced.unionByName(_receipts_without_id(receipts))


def _receipts_without_id(receipts: DataFrame) -> DataFrame:
    return receipts.where(~_has_id(F.col("tx_id"))).select(
        "tx_id", F.lit(UNMATCHED_RECEIPT).alias("status"),
        F.lit(None).cast("bigint").alias("pay_seq"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("bigint").alias("pay_time"), F.col("seq").alias("receipt_seq"),
        "pay_channel", F.col("event_time").alias("receipt_time"))


def pairs_within(payments: DataFrame, receipts: DataFrame, tolerance: int = 3) -> DataFrame:
    """Every payment/receipt pair of one id at most ``tolerance`` s apart, plus the unpaired.

    A time-bounded equi-join.  Receipts are keyed by ``(tx_id, time
    bucket)`` with buckets ``tolerance + 1`` seconds long, and each payment
    probes the buckets its tolerance band touches, so one busy id is spread
    over many join keys instead of meeting all its partners in one task.
    A single full outer join yields the pairs and the unpaired receipts; a
    window over each payment's probes finds the payments no probe matched.
    """
    width = tolerance + 1
    pays = payments.select(F.col("seq").alias("pay_seq"), "order_id", "event_type",
                           F.col("tx_id").alias("_p_tx"), F.col("event_time").alias("pay_time"))
    first, last = (floor_div(shifted(F.col("pay_time"), by), width) for by in (-tolerance, tolerance))
    probes = pays.withColumn("_pb", F.explode(F.sequence(first, last)))
    recs = receipts.where(_has_id(F.col("tx_id"))).select(
        F.col("seq").alias("receipt_seq"), F.col("tx_id").alias("_r_tx"), "pay_channel",
        F.col("event_time").alias("receipt_time"))
    recs = recs.withColumn("_rb", floor_div(F.col("receipt_time"), width))
    cond = ((probes["_p_tx"] == recs["_r_tx"]) & (probes["_pb"] == recs["_rb"])
            & (F.abs(recs["receipt_time"] - probes["pay_time"]) <= F.lit(tolerance)))
    joined = probes.join(recs, cond, "full_outer")
    is_pay = F.col("pay_seq").isNotNull()
    is_rec = F.col("receipt_seq").isNotNull()
    # Group each payment's probe rows; a receipt-only row is a group of its own.
    owner = Window.partitionBy(F.when(is_pay, F.lit("p")).otherwise(F.lit("r")),
                               F.coalesce("pay_seq", "receipt_seq"))
    flagged = joined.select(
        "*", F.max(is_rec.cast("int")).over(owner).alias("_any"),
        F.row_number().over(owner.orderBy(F.col("receipt_seq").asc_nulls_last(), "_pb"))
         .alias("_first"))
    keep = (is_pay & is_rec) | ~is_pay | ((F.col("_any") == 0) & (F.col("_first") == 1))
    status = (F.when(is_pay & is_rec, F.lit(MATCHED))
              .when(is_pay, F.lit(UNMATCHED_PAYMENT)).otherwise(F.lit(UNMATCHED_RECEIPT)))
    out = flagged.where(keep).select(
        F.coalesce("_p_tx", "_r_tx").alias("tx_id"), status.alias("status"), "pay_seq",
        "order_id", "event_type", "pay_time", "receipt_seq", "pay_channel", "receipt_time")
    return out.unionByName(_receipts_without_id(receipts))
