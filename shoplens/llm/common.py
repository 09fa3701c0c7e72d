"""Helpers shared by the corpus operators: scratch tables, size-checked broadcasts, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.components import components
from shoplens.session import clear_scratch, stored

WORD_GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
LINE_WITH_WORD = r"[^\x20\x09-\x0D]"

def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast if ``df`` has at most ``rows`` rows; else let Spark shuffle the join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


# Stands for a null id wherever documents are ordered by id: it comes after all others.
LAST_ID = (1 << 63) - 1


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``key, rank, text``: a row's identity, its place in id order, and its text (null: empty).

    Rows repeated whole share a key, so they get the same result; rows that share
    only their id do not.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("key"),
                       F.coalesce("doc_id", F.lit(LAST_ID)).alias("rank"),
                       F.coalesce("text", F.lit("")).alias("text"))


def held_out() -> F.Column:
    """Rows that no model learns from: a fifth of the ids by checksum, and rows without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def hashed_sample(rows: DataFrame, group: str, most: int) -> DataFrame:
    """``rows`` with ``nth``: of each value of ``group``, the ``most`` rows whose ids have the smallest hashes.

    The number of a group's ids tells which hashes can be among them, so a task that ranks a group
    reads the rows of about twice ``most`` ids however large the group is.
    """
    sizes = broadcast_up_to(rows.groupBy(F.col(group).alias("of")).agg(F.approx_count_distinct("doc_id").alias("members")), 10_000)
    place = (F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5) * F.col("members")
    likely = rows.join(sizes, F.col(group) == F.col("of")).filter(place < 2 * most + 100).drop("of", "members")
    order = Window.partitionBy(group).orderBy(F.xxhash64("doc_id"), "doc_id")
    return likely.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= most)
