"""Ordered per-key processing on a live stream, with typed state and timers.

Spark hands a key's new rows to a stateful processor unsorted and in batches.  :class:`InEventOrder` files
them under their hour of event time and sets a timer for the first.  It goes off once the
watermark has passed that second: a row older than the watermark is dropped on arrival, so nothing can
come before the watermark any more.  Timers go off in order of time, so the job's rules see a key's rows in
event order, together with the few earlier rows that the key still carries.

Every call to the state store costs far more than a row, so many keys share a state: they are dealt into
``BUCKETS`` by hash, and a batch makes some calls for each bucket and hour, not for each key or row.  It touches
the hours of its new rows and those that become final, never later ones that have rows waiting.

Rows that arrive older than the watermark are reported as ``dropped`` so that the job can write them to a side table.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

# Ship this module's task-side functions by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The last second that a timestamp holds, in round figures.  Later events wait for it; once the
# watermark comes within a day of it, the input counts as ended and everything is settled.
LAST_SECOND = 9_000_000_000_000
END = LAST_SECOND - 86400
# Keys are dealt into so many states.  A stream keeps the number that its checkpoint began with.
BUCKETS = 1024
# Waiting rows are read and written by the hour.
HOUR = 3600
# Timers with typed state need this store; a stream keeps the one that its checkpoint began with.
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Rules:
    """What a job does with the rows of a key.  Rows are dicts with at least ``seq`` and ``t``, the event time (s)."""

    def order(self, row):
        """Sorts rows; the event time comes first."""
        return row["t"], row["seq"]

    def step(self, key, carried, row, out):
        """Take in the next row in event order and return the rows to carry on; results are appended to ``out``."""
        raise NotImplementedError

    def settle(self, key, carried, now, out):
        """Settle carried rows that no row at or after ``now`` can change, and return the others."""
        raise NotImplementedError

    def settled_at(self, row):
        """The second at which ``row`` must be settled if it is carried, or None if it never is."""
        raise NotImplementedError


def _second(row: dict) -> int:
    """When a row becomes final.  All times before 1970 share the first second, and those that no timestamp holds the last."""
    return min(max(row["t"], 0), END)


class InEventOrder(StatefulProcessor):
    """Apply :class:`Rules` to every key's rows in event order.

    ``keys`` names the columns that tell apart the keys of one state; without them the state has one key, its own.
    """

    def __init__(self, rules: Rules, row: StructType, columns: list[str], keys: tuple[str, ...] = ()):
        self.rules, self.row, self.columns, self.keys = rules, row, columns, keys

    def init(self, handle) -> None:
        rows = StructType([StructField("rows", ArrayType(self.row))])
        self.handle, self.settled = handle, {}
        self.waiting = handle.getMapState("waiting", StructType([StructField("hour", LongType())]), rows)
        self.carried = handle.getValueState("carried", rows)

    def _rows(self, value) -> list[dict]:
        return [dict(zip(self.row.names, row)) for row in value[0]] if value is not None else []

    def _value(self, rows: list[dict]) -> tuple:
        return ([tuple([row[name] for name in self.row.names]) for row in rows],)

    def _key(self, state_key: tuple, row: dict) -> tuple:
        return tuple([row[name] for name in self.keys]) if self.keys else state_key

    def _results(self, out: list[dict]):
        result = Row(*self.columns)
        for found in out:
            yield result(*[found.get(name) for name in self.columns])

    def _waiting(self, hour: int) -> list[dict]:
        return self._rows(self.waiting.getValue((hour,))) if self.waiting.containsKey((hour,)) else []

    def handleInputRows(self, key, rows, timerValues):
        watermark, hours, out = timerValues.getCurrentWatermarkInMs(), {}, []
        for given in rows:
            row = given.asDict()
            if row["t"] * 1000 < watermark and watermark > 0:     # 0: no event has set it yet
                out.append({"kind": "dropped", "dropped_seq": row["seq"], "dropped_side": row.get("side"),
                            "dropped_kind": row.get("kind"), "dropped_key": self._key(key, row)[0], "dropped_time": row["t"]})
            else:
                hours.setdefault(_second(row) // HOUR, []).append(row)
        for hour, new in hours.items():
            self.waiting.updateValue((hour,), self._value(self._waiting(hour) + new))
            self.handle.registerTimer(min(map(_second, new)) * 1000 + 1)
        yield from self._results(out)

    def _release(self, hour: int, watermark: int) -> list[dict]:
        """Take the rows of ``hour`` that are final out of the state, in event order."""
        rows = self._waiting(hour)
        final = [row for row in rows if _second(row) * 1000 < watermark]
        left = [row for row in rows if _second(row) * 1000 >= watermark] if len(final) < len(rows) else []
        if left:
            self.handle.registerTimer(min(map(_second, left)) * 1000 + 1)
        if final and left:
            self.waiting.updateValue((hour,), self._value(left))
        elif final:
            self.waiting.removeKey((hour,))
        return sorted(final, key=self.rules.order)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        # Timers 1 ms into a second release the rows of its hour; the others settle what is carried before it.
        watermark = timerValues.getCurrentWatermarkInMs()
        second, releases = divmod(expiredTimerInfo.getExpiryTimeInMs(), 1000)
        if releases != 1 and self.settled.get(key, -1) >= second:
            return
        hour, passed, out = second // HOUR, watermark // 1000, []
        final = self._release(hour, watermark) if releases == 1 else []
        if releases == 1 and not final:         # an earlier timer took them
            return
        carried = {}
        for row in self._rows(self.carried.get()) if self.carried.exists() else []:
            carried.setdefault(self._key(key, row), []).append(row)
        while True:
            for row in final:
                of = self._key(key, row)
                carried[of] = self.rules.step(of, carried.get(of, []), row, out)
            # Rows of the next hour may be final too: what they can change stays until they have been seen.
            now = min(passed, (hour + 1) * HOUR) if releases == 1 else second
            if passed >= END and hour >= END // HOUR:
                now = float("inf")
            carried = {of: left for of, rows in carried.items() if rows and (left := self.rules.settle(of, rows, now, out))}
            due = [at for rows in carried.values() for row in rows if (at := self.rules.settled_at(row)) is not None]
            if not due or min(due) > passed or now == passed:
                break
            hour, releases = hour + 1 if releases == 1 else hour, 1
            final = self._release(hour, watermark)
        self.settled[key] = now
        if due:
            at = min(due)
            self.handle.registerTimer(at * 1000 if at < END else END * 1000 + 1)
        if carried:
            self.carried.update(self._value([row for rows in carried.values() for row in rows]))
        else:
            self.carried.clear()
        yield from self._results(out)


def in_event_order(rows: DataFrame, keys: list[str], rules: Rules, schema: str) -> DataFrame:
    """Results of ``rules``, with the columns ``schema``, over ``rows`` with the undated column ``event_ts``.

    Sets the session's state store to the one that typed state needs, for streams started from now on.
    """
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STORE)
    kept = StructType([StructField(f.name, f.dataType) for f in rows.schema if f.name != "event_ts"])
    columns = [part.split()[0] for part in schema.split(",")]
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)))
    return dealt.groupBy("bucket").transformWithState(
        InEventOrder(rules, kept, columns, tuple(keys)), schema, "append", "EventTime")
