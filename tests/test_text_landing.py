"""Lines of arriving text files are numbered in order of arrival, across files, batches and restarts."""

from __future__ import annotations

import os

from shoplens.streaming.ingest import start_landing
from shoplens.streaming.sinks import read_batches
from shoplens.streaming.sources import text_feed


def test_numbers_follow_arrival_across_a_restart(spark, tmp_path):
    # Made-up lines: repeated, empty, with a carriage return, in files of very different sizes.
    files = [["a", "", "b\r", "b\r"], [f"{k},x" for k in range(3000)], ["é"], [f"{k},y" for k in range(40)], ["", "a"]]
    landing, feed, checkpoint = tmp_path / "landing", str(tmp_path / "feed"), str(tmp_path / "checkpoint")
    landing.mkdir()

    def land(numbers):
        for k in numbers:
            path = landing / f"{9 - k}.txt"       # names run against arrival
            path.write_bytes("".join(line + "\n" for line in files[k]).encode())
            os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        start_landing(text_feed(spark, str(landing), files_per_batch=2), feed, checkpoint).awaitTermination()

    land([0, 1, 2])
    before = {r.seq: r.value for r in read_batches(spark, feed).collect()}
    land([3, 4])
    rows = sorted((r.seq, r.value) for r in read_batches(spark, feed).collect())
    assert [value for _, value in rows] == [line for lines in files for line in lines]
    assert len({seq for seq, _ in rows}) == len(rows)
    assert before.items() <= dict(rows).items()
