"""Live jobs that run a batch plan over the rows that have become final.

A clock follows the newest event time of each feed, less an allowance.  Rows that arrive behind it are late and
set aside; all rows before it are final, since nothing can come between them any more.  In each micro-batch the new rows
join those that wait, the job's batch plan gives the results of the final ones, and what a later row may still
change waits on, with the rows that the clock has not reached.

Waiting rows and clocks lie in tables under the id of the micro-batch, beside the checkpoint, and a batch repeated
after a stop replaces its own rows.  Rows far ahead of the clock are written again with each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.streaming.keyed import END, LAST_SECOND
from shoplens.streaming.sinks import batch_folder, write_batch

NOTHING, ENDED = -2 ** 63, 2 ** 63 - 1
PARTITIONS, TASK_ROWS = "spark.sql.shuffle.partitions", 100_000


def clock_of(newest: dict, feeds: tuple[str, ...], delay: int) -> int:
    """Times before this one are final: none until every feed has begun, all once every feed has ended."""
    now = min(newest[feed] for feed in feeds) - delay
    return ENDED if now >= END else now if now > 0 else NOTHING


def start_settling(rows: DataFrame, feeds: tuple[str, ...], counts: Column, settle: Callable, reopen: Callable,
                   write: Callable, write_dropped: Callable, checkpoint: str, delay: int, trigger: dict | None = None):
    """Start a job over ``rows``, which name their ``feed`` and have at least ``seq`` and ``event_time``.

    All rows move the clock of their feed; those for which ``counts`` holds take part.  ``settle(final, now)`` returns
    results with a column ``open``, true where a row at or after ``now`` may change them; ``reopen`` turns those back
    into rows.  ``write`` and ``write_dropped`` store a batch's other results and its late rows under its id.
    """
    waiting_path, clock_path = f"{checkpoint}-waiting", f"{checkpoint}-clock"
    time = F.col("event_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, schema = batch.sparkSession, batch.schema
        batch = batch.persist()
        before, held = {}, batch.where(counts)
        if batch_id:
            clocks = spark.read.schema("feed string, newest bigint").parquet(batch_folder(clock_path, batch_id - 1))
            before = {r.feed: r.newest for r in clocks.collect()}            # one row for each feed
        dated = time.between(0, LAST_SECOND)
        *newest, size = batch.agg(*[F.max(F.when(dated & (F.col("feed") == F.lit(feed)), time)) for feed in feeds], F.count(F.lit(1))).first()
        newest = {feed: max(before.get(feed, 0), new or 0) for feed, new in zip(feeds, newest)}
        passed = min(before.get(feed, 0) for feed in feeds) - delay
        late = F.coalesce(time < F.lit(passed), F.lit(False)) if passed > 0 else F.lit(False)
        write_dropped(held.where(late), batch_id)
        held = held.where(~late)
        if batch_id:
            waiting = spark.read.schema(schema).parquet(batch_folder(waiting_path, batch_id - 1))
            held, size = held.unionByName(waiting), size + waiting.count()
        now = clock_of(newest, feeds, delay)
        final = F.lit(True) if now == ENDED else F.coalesce(time < F.lit(now), F.lit(True))
        # Adaptive execution leaves streams out, so a small batch would be written as a file for every shuffle partition.
        usual = spark.conf.get(PARTITIONS)
        spark.conf.set(PARTITIONS, str(min(int(usual), 1 + size // TASK_ROWS)))
        try:
            found = settle(held.where(final), now).persist()
            write(found.where(~F.col("open")), batch_id)
            write_batch(held.where(~final).unionByName(reopen(found.where("open"))), waiting_path, batch_id)
        finally:
            spark.conf.set(PARTITIONS, usual)
        write_batch(spark.createDataFrame(list(newest.items()), "feed string, newest bigint").coalesce(1), clock_path, batch_id)
        found.unpersist()
        batch.unpersist()

    return (rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
