"""Event time of live jobs that keep their state in Spark: one timestamp column and its watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.streaming.keyed import LAST_SECOND

EVENT_TS = "event_ts"


def with_event_time(events: DataFrame, delay: int, time_col: str = "event_time") -> DataFrame:
    """Add the event-time column ``event_ts`` and a watermark trailing it by ``delay`` s.

    Times that no timestamp can hold count as 0 there: they do not move the watermark.
    """
    held = F.col(time_col).between(-LAST_SECOND, LAST_SECOND)
    return (events.withColumn(EVENT_TS, F.timestamp_seconds(F.when(held, F.col(time_col)).otherwise(F.lit(0))))
            .withWatermark(EVENT_TS, f"{delay} seconds"))


def undated(delay: int) -> Column:
    """An empty ``event_ts`` that still carries the watermark, for jobs that judge lateness themselves.

    Spark removes rows at or behind the watermark before a keyed state function sees them, even
    rows that are on time.  Without a time in the column there is nothing to remove by.
    The condition is never true, but Spark cannot tell and keeps the column.
    """
    never = F.when(F.col("seq") < F.lit(-1), F.col(EVENT_TS))
    return never.alias(EVENT_TS, metadata={"spark.watermarkDelayMs": delay * 1000})
