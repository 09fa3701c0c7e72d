"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import WORD, broadcast_up_to, read_documents, stored

WEIGHTS, MOST_REPEATS, SEED = (5, 2, 1), 3, 20240
# Sources up to this number (one short row each) are broadcast to the documents.
BROADCAST_SOURCES = 100_000


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` from ``sized (source, size)``.

    Sources in code-point order (null last) weigh ``weights``, repeating, and share
    the sum of all sizes by weight.  No target exceeds ``most`` times its source's
    size; what is cut off is shared among the others by weight.  That settles at
    one level ``L`` with target = min(most * size, L * weight), found by one ordered pass over the
    sources, which have one row each.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limits = totals.select("*", weight.alias("weight")).select(
        "*", (F.col("source_size") * F.lit(float(most))).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    shared = limits.select("*", (
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest)).alias("level"))
    # The candidate rises while sources still lie above it and falls after, so it settles at its peak.
    shared = shared.select("*", F.max("level").over(everything).alias("settled"))
    target = F.least("limit", F.col("settled") * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target")).select("*", F.when(
        F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))
    ).otherwise(0.0).alias("rate"))


def word_count() -> F.Column:
    """Words of ``text``: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS,
                seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with ``size, source_size, target`` and ``copies``.

    A source's repetition rate is target / size; each document is taken floor(rate) times
    plus once more if a uniform number hashed from its id and ``seed`` lies below the
    fraction.  Reruns draw the same; rows repeated whole draw alike; documents with
    null or empty texts count no words.
    """
    sized = docs.select("source", word_count().alias("size"))
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("size")), "source-sizes")
    targets = stored(source_targets(sizes, weights, most), "source-targets")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id"), 11) / F.lit(float(1 << 53))
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")
    return (docs.select(F.struct(*docs.columns).alias("doc"), word_count().alias("size"))
            .join(broadcast_up_to(targets, BROADCAST_SOURCES),
                  F.col("doc.source").eqNullSafe(F.col("source")))
            .select("doc", "size", "source_size", "target", copies.alias("copies")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged."""
    times = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return with_copies(docs, weights).select("doc", F.explode(times)).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its size, its source's target and the words the mix takes of it."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    return with_copies(docs).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies", "doc.source")
