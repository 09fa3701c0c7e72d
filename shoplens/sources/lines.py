"""Line ingestion: raw text feeds to typed events, with a quarantine for the rest.

Each feed arrives as ``(seq bigint, value string)`` rows, ``seq`` being the
arrival position.  A ``parse_*`` function keeps ``seq`` and ``value`` and
adds the typed columns plus ``reason``: NULL when the line parses, otherwise
a short word naming what is wrong.  ``*_events`` keeps the parsed lines and
``*_rejects`` the others, so every line lands in exactly one of the two.

Parsing is a single projection of built-in expressions, so it streams
through whole-stage generated code and works unchanged on streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import (field, field_count, log_time_seconds,
                                       split_fields, strict_integer)

BEHAVIOR_COLUMNS = ["seq", "user_id", "item_id", "category_id", "behavior", "event_time"]
ACCESS_COLUMNS = ["seq", "ip", "user_id", "event_time", "method", "url"]
LOGIN_COLUMNS = ["seq", "user_id", "ip", "event_type", "event_time"]
REJECT_COLUMNS = ["seq", "value", "reason"]


def parse_behavior(lines: DataFrame) -> DataFrame:
    """Parse ``user_id,item_id,category_id,behavior,timestamp`` CSV lines.

    At least five comma-separated fields are needed (later ones are
    ignored).  The ids and timestamp must be plain integers (category within
    32 bits); ``behavior`` keeps its case and may be empty.  ``reason`` is
    ``'fields'`` for short lines and ``'number'`` for a bad integer.
    """
    split = lines.select("seq", "value", split_fields(F.col("value"), ",").alias("_parts"))
    parts = F.col("_parts")
    typed = split.select(
        "seq", "value",
        field_count(parts).alias("_n"),
        strict_integer(field(parts, 0)).alias("user_id"),
        strict_integer(field(parts, 1)).alias("item_id"),
        strict_integer(field(parts, 2), "int").alias("category_id"),
        field(parts, 3).alias("behavior"),
        strict_integer(field(parts, 4)).alias("event_time"),
    )
    bad_number = (F.col("user_id").isNull() | F.col("item_id").isNull()
                  | F.col("category_id").isNull() | F.col("event_time").isNull())
    return typed.select(
        "seq", "value", "user_id", "item_id", "category_id", "behavior", "event_time",
        F.when(F.col("_n") < 5, F.lit("fields"))
         .when(bad_number, F.lit("number")).alias("reason"))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse ``ip user - d/M/yyyy:H:m:s offset METHOD url [...]`` lines.

    Fields are separated by single spaces (an empty piece between two
    spaces is a field).  At least seven are needed.  The time is read as UTC;
    the offset field is ignored.  ``reason`` is ``'fields'`` or ``'time'``.
    """
    split = lines.select("seq", "value", split_fields(F.col("value"), " ").alias("_parts"))
    parts = F.col("_parts")
    typed = split.select(
        "seq", "value",
        field_count(parts).alias("_n"),
        field(parts, 0).alias("ip"),
        field(parts, 1).alias("user_id"),
        log_time_seconds(field(parts, 3)).alias("event_time"),
        field(parts, 5).alias("method"),
        field(parts, 6).alias("url"),
    )
    return typed.select(
        "seq", "value", "ip", "user_id", "event_time", "method", "url",
        F.when(F.col("_n") < 7, F.lit("fields"))
         .when(F.col("event_time").isNull(), F.lit("time")).alias("reason"))


def parse_login(lines: DataFrame) -> DataFrame:
    """Parse ``user_id,ip,event_type,event_time`` CSV lines.

    At least four fields; ``user_id`` and ``event_time`` must be 64-bit
    integers.  ``reason`` is ``'fields'`` or ``'number'``.
    """
    split = lines.select("seq", "value", split_fields(F.col("value"), ",").alias("_parts"))
    parts = F.col("_parts")
    typed = split.select(
        "seq", "value",
        field_count(parts).alias("_n"),
        strict_integer(field(parts, 0)).alias("user_id"),
        field(parts, 1).alias("ip"),
        field(parts, 2).alias("event_type"),
        strict_integer(field(parts, 3)).alias("event_time"),
    )
    return typed.select(
        "seq", "value", "user_id", "ip", "event_type", "event_time",
        F.when(F.col("_n") < 4, F.lit("fields"))
         .when(F.col("user_id").isNull() | F.col("event_time").isNull(), F.lit("number"))
         .alias("reason"))


def _keep(parsed: DataFrame, columns: list[str], parsed_ok: bool) -> DataFrame:
    """Rows whose ``reason`` is (or is not) NULL, projected to ``columns``.

    The choice is made inside a generator rather than by a ``where``: a
    filter on ``reason`` would be pushed below the parsing projection with
    the whole parse inlined into its condition, so every line would be
    parsed twice.
    """
    row = F.struct(*dict.fromkeys([*columns, "reason"]))
    keep = (lambda r: r["reason"].isNull()) if parsed_ok else (lambda r: r["reason"].isNotNull())
    return parsed.select(F.inline(F.filter(F.array(row), keep))).select(*columns)


def accepted_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return _keep(parsed, columns, True)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return _keep(parsed, REJECT_COLUMNS, False)


def _checked(parsed: DataFrame, columns: list[str], on_error: str) -> DataFrame:
    if on_error == "drop":
        return accepted_rows(parsed, columns)
    if on_error != "fail":
        raise ValueError("on_error must be 'drop' or 'fail'")
    failure = F.raise_error(F.concat(F.lit("malformed line (seq "), F.col("seq").cast("string"),
                                     F.lit(", "), F.col("reason"), F.lit("): "), F.col("value")))
    guarded = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), failure))
    return accepted_rows(guarded, columns)


def behavior_events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed behaviour events from the lines that parse.

    ``on_error="drop"`` leaves malformed lines out (see
    :func:`behavior_rejects`); ``"fail"`` stops the job at the first one.
    """
    return _checked(parse_behavior(lines), BEHAVIOR_COLUMNS, on_error)


def behavior_rejects(lines: DataFrame) -> DataFrame:
    """Behaviour lines that do not parse, unchanged, with the reason."""
    return rejected_rows(parse_behavior(lines))


def access_events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed request events from the access-log lines that parse (``on_error`` as above)."""
    return _checked(parse_access_log(lines), ACCESS_COLUMNS, on_error)


def access_rejects(lines: DataFrame) -> DataFrame:
    """Access-log lines that do not parse, unchanged, with the reason."""
    return rejected_rows(parse_access_log(lines))


def login_events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed login attempts from the lines that parse (``on_error`` as above)."""
    return _checked(parse_login(lines), LOGIN_COLUMNS, on_error)


def login_rejects(lines: DataFrame) -> DataFrame:
    """Login lines that do not parse, unchanged, with the reason."""
    return rejected_rows(parse_login(lines))


def page_views(events: DataFrame) -> DataFrame:
    """Behaviour events whose behaviour is exactly ``pv`` (case-sensitive)."""
    return (events.where(F.col("behavior") == F.lit("pv"))
            .select("seq", "user_id", "item_id", "category_id", "event_time"))


def payment_events(orders: DataFrame) -> DataFrame:
    """Order events carrying a transaction id (neither NULL nor ''), of any type."""
    return orders.where(F.col("tx_id") != F.lit("")).select(
        "seq", "order_id", "event_type", "tx_id", "event_time")
