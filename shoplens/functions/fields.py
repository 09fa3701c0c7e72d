"""Column expressions for pulling typed fields out of raw text lines.

All helpers return Spark ``Column`` objects, so parsing runs inside the JVM
under whole-stage code generation; no Python touches individual rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: U+0000 to U+0020, that is the
# ASCII control characters and the space.  A byte-order mark is not among them.
BLANK_CHARS = "".join(chr(code) for code in range(0x21))

_INTEGER = r"^[+-]?[0-9]+\z"


def trim_blank(col: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.btrim(col, F.lit(BLANK_CHARS))


def split_fields(value: Column, sep: str) -> Column:
    """Split ``value`` at every ``sep``; empty pieces at the end are dropped.

    Empty pieces in the middle or at the start are kept, so positions of
    later fields are not shifted.
    """
    escaped = re.escape(sep)
    stripped = F.when(value.endswith(sep), F.regexp_replace(value, f"(?:{escaped})+\\z", ""))
    return F.split(stripped.otherwise(value), escaped)


def field_count(parts: Column) -> Column:
    """Number of fields of a split line; an empty line counts as one empty field."""
    return F.size(parts)


def field(parts: Column, index: int) -> Column:
    """The 0-based ``index``-th field, trimmed; NULL when the line is shorter."""
    return trim_blank(F.get(parts, index))


def strict_integer(text: Column, type_name: str = "bigint") -> Column:
    """An optional sign and ASCII digits within the range of ``type_name``, else NULL.

    Unlike a plain cast, this rejects decimals, exponents, inner spaces and
    any non-ASCII digit.
    """
    return F.when(text.rlike(_INTEGER), text.try_cast(type_name))


def floor_div(col: Column, by: int) -> Column:
    """Whole quotient rounded down; it exists for every 64-bit value, also where ``col - pmod(col, by)`` does not."""
    by = F.lit(by).cast("bigint")
    return F.call_function("div", col, by) - (F.pmod(col, by) != col % by).cast("bigint")


def shifted(seconds: Column, by: int) -> Column:
    """``seconds + by``, or the limit of 64 bits where that lies beyond it."""
    limit = F.lit(2 ** 63 - 1 if by > 0 else -2 ** 63)
    return F.when(seconds.isNotNull(), F.coalesce(F.try_add(seconds, F.lit(by)), limit))


_LOG_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def log_time_seconds(text: Column) -> Column:
    """Parse ``d/M/yyyy:H:m:s`` (numeric month, 1-2 digits per part) as UTC epoch seconds.

    The date must exist and the time must lie within 00:00:00-23:59:59; any
    other text gives NULL.  The session time zone plays no part.
    """
    parts = F.split(text, "[/:]")

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    stamp = F.try_make_timestamp(part(2), part(1), part(0), part(3), part(4), part(5),
                                 F.lit("UTC"))
    ok = text.rlike(_LOG_TIME) & (part(3) < 24) & (part(4) < 60) & (part(5) < 60)
    return F.when(ok, F.unix_seconds(stamp))


def epoch_day(seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds column, independent of the session zone.

    Null for times that are no date: those millions of years away.
    """
    return F.date_from_unix_date(floor_div(seconds, 86400).try_cast("int"))


def epoch_text(seconds: Column) -> Column:
    """Epoch seconds as UTC text ``yyyy-MM-dd HH:mm:ss.S``, e.g. ``2026-03-02 01:05:00.0``."""
    secs_of_day = F.pmod(seconds, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        epoch_day(seconds).cast("string"), F.lit(" "),
        two(F.floor(secs_of_day / 3600)), F.lit(":"),
        two(F.floor(F.pmod(secs_of_day, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(secs_of_day, F.lit(60))), F.lit(".0"))
