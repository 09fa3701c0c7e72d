"""Exact deduplication that takes very frequent texts out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import read_documents, stored

# Digests followed by each summary, digests taken from the merged summary, and
# the copies from which a text counts as frequent.
TRACKED, FREQUENT, LEAST_COPIES = 1024, 500, 50
# First-level summaries are merged in this many groups before the last merge.
MERGE_GROUPS = 64


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, row, text_sha256`` of every row; a null text counts as empty."""
    return docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def frequent_digests(rows: DataFrame) -> DataFrame:
    """At most ``FREQUENT`` digests that a Misra-Gries type summary reports as frequent."""
    parts = rows.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(text_sha256, {TRACKED})").alias("summary"))
    merged = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"))
    return (merged.select(F.explode(F.expr(f"approx_top_k_estimate(summary, {FREQUENT})")).alias("top"))
            .filter(F.col("top.count") >= LEAST_COPIES)
            .select(F.col("top.item").alias("text_sha256")))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Say for every row of ``docs (doc_id, text)`` whether it stays.

    Texts are equal when identical; of equal texts the row with the largest
    ``doc_id`` stays (a null id is the smallest; of rows repeated whole, one
    stays).  A summary finds frequent digests; their winners are counted exactly
    with map-side sums and broadcast, at most ``FREQUENT`` rows, so their copies never
    meet in one task.  All other digests are shuffled and grouped.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; an empty table gives
    an empty result, and other columns of ``docs`` are ignored.
    """
    rows = stored(digests(docs), "digests")
    winner = F.max(F.struct("doc_id", "row")).alias("winner")
    hot = stored(rows.join(F.broadcast(frequent_digests(rows)), "text_sha256")
                 .groupBy("text_sha256").agg(winner, F.count("*").alias("group_size")), "frequent")
    usual = rows.join(F.broadcast(hot.select("text_sha256")), "text_sha256", "left_anti")
    same = Window.partitionBy("text_sha256")
    usual = usual.select("*", F.max(F.struct("doc_id", "row")).over(same).alias("winner"),
                         F.count("*").over(same).alias("group_size"))
    copied = rows.join(F.broadcast(hot), "text_sha256")
    return usual.unionByName(copied).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without its exact copies: the rows that ``mark_copies`` keeps, all columns."""
    kept = mark_copies(docs).filter("kept").select("doc_id", "text_sha256")
    packed = docs.select(F.struct(*docs.columns).alias("doc"),
                         F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    rows = packed.join(kept, (F.col("sha") == F.col("text_sha256"))
                       & F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    # Rows repeated whole share digest and id, by which the join has already dealt them out.
    repeats = Window.partitionBy("sha", "doc_id").orderBy(F.lit(0))
    return rows.withColumn("nth", F.row_number().over(repeats)).filter("nth = 1").select("doc.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with the copy group it belongs to and the row that stays."""
    return mark_copies(read_documents(spark, folder))
