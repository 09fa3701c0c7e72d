"""Reading the shop's feeds.

Each feed is a Parquet table named after it inside one folder.  Reads return
lazy DataFrames; callers select the columns they need so the scan reads only
those (column pruning) and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEEDS = ("behavior_log", "access_log", "login_log", "order_log", "receipt_log")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The ``seq, value`` rows of a raw line feed."""
    return read_table(spark, root, name).select("seq", "value")


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """A raw text feed (one event per line) as ``seq, value`` rows.

    ``seq`` follows arrival: files by modification time, then name, and the
    lines of a file in order.  It is increasing, not dense.  Its upper bits
    rank the pieces that files are read in (one small row each), its lower bits
    are the line's position in its task, which Spark's increasing id holds there.
    """
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    piece = F.struct("_metadata.file_modification_time", "_metadata.file_path",
                     "_metadata.file_block_start")
    lines = spark.read.text(path).select("value", piece.alias("piece"), position.alias("position"))
    ranks = lines.select("piece").distinct().withColumn(
        "rank", F.row_number().over(Window.orderBy("piece")).cast("bigint"))
    return lines.join(ranks, "piece").select(
        (F.shiftleft("rank", 33) + F.col("position")).alias("seq"), "value")
