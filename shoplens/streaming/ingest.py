"""Continuous ingestion: number arriving lines, and parse them into typed and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import floor_div
from shoplens.sources import lines as L
from shoplens.streaming.sinks import batch_folder, write_batch

# Lower bits of an arrival number that count the lines of one micro-batch; the upper ones hold its id.
BATCH_BITS = 36
# A micro-batch of events on more days than these is compared with the whole table.
MOST_DAYS = 1000

PARSERS = {
    "behavior": (L.parse_behavior, L.BEHAVIOR_COLUMNS),
    "access": (L.parse_access_log, L.ACCESS_COLUMNS),
    "login": (L.parse_login, L.LOGIN_COLUMNS),
}


def start_ingest(lines: DataFrame, feed: str, events_path: str, quarantine_path: str,
                 checkpoint: str, trigger: dict | None = None):
    """Parse each micro-batch once; typed rows and rejected lines go to their own tables.

    Both tables are written under the batch id, so a batch replayed after a
    restart replaces its own rows: every line ends up exactly once in exactly
    one of the two tables.
    """
    parse, columns = PARSERS[feed]

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist()
        write_batch(L.accepted_rows(parsed, columns), events_path, batch_id)
        write_batch(L.rejected_rows(parsed), quarantine_path, batch_id)
        parsed.unpersist()

    writer = (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def number_lines(lines: DataFrame, batch_id: int) -> DataFrame:
    """``seq, value``: the lines of a micro-batch of ``text_feed`` numbered in order of arrival.

    Spark's increasing id orders the lines of a piece; each piece is moved behind those before it, by
    a table of one small row per piece.  The same files always get the same numbers.
    """
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("piece").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("lines")).select(
        F.col("piece").alias("of"), (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(F.broadcast(pieces), F.col("piece") == F.col("of")).select(
        (F.lit(batch_id << BATCH_BITS) + F.col("position") + F.col("shift")).alias("seq"), "value")


def start_landing(lines: DataFrame, feed_path: str, checkpoint: str, trigger: dict | None = None):
    """Append the lines of ``text_feed`` to a raw feed table ``seq, value``.

    Rows are written under the batch id, so a batch repeated after a stop replaces its own rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("position", F.monotonically_increasing_id()).persist()
        write_batch(number_lines(placed, batch_id), feed_path, batch_id)
        placed.unpersist()

    writer = (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def start_events_once(lines: DataFrame, events_path: str, checkpoint: str, trigger: dict | None = None):
    """Append each behaviour event to a table once, under the ``seq`` of its first delivery.

    Deliveries that parse to the same user, item, category, behaviour and time are one event, however far apart
    they arrive.  The table is partitioned by day, and a micro-batch is compared with the days in it only.
    """
    event = ["user_id", "item_id", "category_id", "behavior", "event_time"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = L.behavior_events(batch).groupBy(*event).agg(F.min("seq").alias("seq")).withColumn(
            "day", floor_div(F.col("event_time"), 86400))
        if batch_id:
            new = new.persist()
            known = batch.sparkSession.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in new.schema)}, batch bigint"
                                                   ).parquet(events_path).where(F.col("batch") < batch_id)
            # The days are few and choose folders; a join by day would send all events of a day to one task.
            days = [row.day for row in new.select("day").distinct().limit(MOST_DAYS + 1).collect()]
            known = known.where(F.col("day").isin(days)) if len(days) <= MOST_DAYS else known
            once = new.join(known, ["day", *event], "left_anti")
        else:
            once = new
        once.write.mode("overwrite").partitionBy("day").parquet(batch_folder(events_path, batch_id))
        new.unpersist()

    return (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
