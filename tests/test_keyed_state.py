"""What a key's state costs when a batch arrives: its new rows and those that became final, not all it holds."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import Row
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shoplens.streaming.keyed import InEventOrder
from shoplens.streaming.patterns import NeighbouringFails

ROW = StructType([StructField("seq", LongType()), StructField("t", LongType()), StructField("fail", BooleanType())])


class Counted:
    """Map or value state in memory that counts the rows read and written."""

    def __init__(self):
        self.held, self.rows = {}, 0

    def getValue(self, key=()):
        self.rows += len(self.held[key][0])
        return self.held[key]

    def updateValue(self, key, value):
        self.rows += len(value[0])
        self.held[key] = value

    def containsKey(self, key=()):
        return key in self.held

    def removeKey(self, key=()):
        self.held.pop(key, None)

    get, exists, clear = getValue, containsKey, removeKey

    def update(self, value):
        self.updateValue((), value)


def test_a_busy_key_costs_its_new_rows_only():
    state, timers = [], set()

    def fresh(*_):
        state.append(Counted())
        return state[-1]

    job = InEventOrder(NeighbouringFails(10), ROW, ["kind", "first_seq", "last_seq"])
    job.init(SimpleNamespace(getMapState=fresh, getValueState=fresh, registerTimer=timers.add))
    warned, costs = [], []
    # Made-up account: 2,000 failures that wait far ahead of the clock, then batches of one failure each.
    batches = [[Row(seq=k, t=900_000 + k, fail=True) for k in range(2000)]]
    batches += [[Row(seq=9000 + k, t=100 + 5 * k, fail=True)] for k in range(50)]
    for n, rows in enumerate(batches):
        for s in state:
            s.rows = 0
        clock = SimpleNamespace(getCurrentWatermarkInMs=lambda now=(90 + 5 * n) * 1000: now)
        assert not list(job.handleInputRows((1,), iter(rows), clock))
        for timer in sorted(t for t in timers if t <= clock.getCurrentWatermarkInMs()):
            timers.discard(timer)
            warned += job.handleExpiredTimer((1,), clock, SimpleNamespace(getExpiryTimeInMs=lambda timer=timer: timer))
        costs.append(sum(s.rows for s in state))
    assert costs[0] == 2000 and max(costs[1:]) <= 12
    assert [(w.first_seq, w.last_seq) for w in warned] == [(9000 + k, 9001 + k) for k in range(len(warned))]
    assert len(warned) >= 45


def test_keys_that_share_a_state_cost_a_few_calls_and_stay_apart():
    calls, timers = [], set()

    class Calls(Counted):
        def __getattribute__(self, name):
            if name in ("getValue", "updateValue", "containsKey", "removeKey", "get", "exists", "clear", "update"):
                calls.append(name)
            return super().__getattribute__(name)

    row = StructType([StructField("user_id", LongType()), *ROW.fields])
    job = InEventOrder(NeighbouringFails(10), row, ["kind", "user_id", "first_seq", "last_seq"], ("user_id",))
    job.init(SimpleNamespace(getMapState=lambda *_: Calls(), getValueState=lambda *_: Calls(), registerTimer=timers.add))
    # Made-up accounts: 500 of them fail at 3,598 s and 3,603 s, on both sides of an hour.
    rows = [Row(user_id=k % 500, seq=k, t=3598 if k < 500 else 3603, fail=True) for k in range(1000)]
    assert not list(job.handleInputRows((7,), iter(rows), SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)))
    clock, found = SimpleNamespace(getCurrentWatermarkInMs=lambda: 3_650_000), []
    for timer in sorted(timers):
        found += job.handleExpiredTimer((7,), clock, SimpleNamespace(getExpiryTimeInMs=lambda timer=timer: timer))
    assert sorted((w.user_id, w.first_seq, w.last_seq) for w in found) == [(k, k, k + 500) for k in range(500)]
    assert len(calls) < 30
