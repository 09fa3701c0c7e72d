"""Repeat deliveries are removed however many days a micro-batch holds."""

from __future__ import annotations

import pytest

from shoplens.streaming import ingest
from shoplens.streaming.sources import file_feed


@pytest.mark.parametrize("most", [1, 1000])
def test_repeats_are_found_with_few_and_many_days(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(ingest, "MOST_DAYS", most)
    feed, events = str(tmp_path / "feed"), str(tmp_path / "events")
    for first in (0, 10):               # made-up events on three days; half of the second ten repeat earlier ones
        lines = spark.range(first, first + 10).selectExpr("id as seq", "concat(id % 15, ',1,1,pv,', id % 15 % 3 * 86400) as value")
        lines.coalesce(1).write.mode("append").parquet(feed)
        ingest.start_events_once(file_feed(spark, feed), events, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(events).select("seq").collect()) == list(range(15))
