"""Merge the small files that live jobs leave in a table into few large ones, while readers go on.

A live job writes one folder ``batch=<id>`` for each micro-batch.  Compaction copies a run of batches into one
folder ``merged=<first>-<last>``, which gets its name only when it is whole.  From then on readers take it
instead of the batches it covers; they list the table once, so they see each row in one of the two places.
A compaction that breaks off leaves a hidden folder that nobody reads.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def live_folders(spark: SparkSession, path: str) -> dict[tuple[int, int], str]:
    """Folders that hold the table's rows now, by the first and last batch in them, in order."""
    files, made = _files(spark, path)
    found = {}
    for status in files.listStatus(made(path)):
        name = status.getPath().getName()
        ends = re.fullmatch(r"batch=(\d+)|merged=(\d+)-(\d+)", name)
        if ends:
            first, last = (ends[1], ends[1]) if ends[1] else (ends[2], ends[3])
            found[int(first), int(last)] = os.path.join(path, name)
    out, covered = {}, -1
    for first, last in sorted(found, key=lambda ends: (ends[0], -ends[1])):     # the widest first
        if last > covered:
            out[first, last] = found[first, last]
            covered = last
    return out


def read_live(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table of micro-batches, each once, whether compacted or not."""
    return spark.read.parquet(*live_folders(spark, path).values())


def compact(spark: SparkSession, path: str, order: str, file_rows: int = 5_000_000) -> None:
    """Merge all batches of the table that are there now into files of about ``file_rows`` rows, ranged by ``order``.

    Batches that land meanwhile stay as they are.  The folders of merged batches are no longer read; they stay
    until the table's owner removes them, when no reader started before can still need them.
    """
    parts = live_folders(spark, path)
    if len(parts) < 2:
        return
    rows = spark.read.parquet(*parts.values())
    hidden = os.path.join(path, f"_merging-{uuid.uuid4().hex}")
    rows.repartitionByRange(-(-rows.count() // file_rows) or 1, order).sortWithinPartitions(order).write.parquet(hidden)
    first, last = min(parts)[0], max(parts)[1]
    files, made = _files(spark, path)
    if not files.rename(made(hidden), made(os.path.join(path, f"merged={first:012d}-{last:012d}"))):
        raise OSError(f"could not publish the merged batches of {path}")
