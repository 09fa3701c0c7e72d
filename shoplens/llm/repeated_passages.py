"""Remove passages that earlier documents already contain: seed on winnowed anchors, then extend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import Rolling, find_words, ranges, text_blocks, winnow
from shoplens.llm.common import keyed_texts, read_documents, stored

# Words of a passage that counts as repeated, and consecutive words of an anchor.
PASSAGE, SEED = 50, 16


def list_column(column: pa.Array, block) -> tuple[pa.Array, np.ndarray]:
    """Items of a list column's rows in ``block``, and for each the row it comes from."""
    part = column.slice(block.first, block.last - block.first)
    sizes = np.asarray(part.value_lengths().fill_null(0))
    return part.flatten(), np.repeat(np.arange(len(part)), sizes)


def anchor_runs(passage: int, seed: int):
    """Task: winnowed anchors of every text with the windows that they stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = find_words(block)
                found = winnow(words.hashes, words.first, passage, seed)
                row = np.searchsorted(words.first, found.low, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "key": batch["key"].take(pa.array(row + block.first)),
                    "rank": batch["rank"].take(pa.array(row + block.first)),
                    "seed": found.seed.view(np.int64), "context": found.context.view(np.int64),
                    "low": (found.low - words.first[row]).astype(np.int32),
                    "high": (found.high - words.first[row]).astype(np.int32)})
    return run


def extended_windows(passage: int):
    """Task: hash every window to which an anchor extends, for runs still undecided."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                runs, row = list_column(batch["runs"], block)
                if not len(runs):
                    continue
                words = find_words(block)
                base = words.first[row]
                starts, which = ranges(np.asarray(runs.field("low")) + base, np.asarray(runs.field("high")) + base)
                found = Rolling(words.hashes).runs(starts, starts + passage)
                rows = pa.array(row[which] + block.first)
                yield pa.RecordBatch.from_pydict({
                    "key": batch["key"].take(rows), "rank": batch["rank"].take(rows),
                    "seed": np.asarray(runs.field("seed"))[which], "window": found.view(np.int64),
                    "start": (starts - base[which]).astype(np.int32)})
    return run


def cut_passages(passage: int):
    """Task: take the repeated windows out of every text and join the words left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                runs, row = list_column(batch["runs"], block)
                words = find_words(block)
                covered = np.zeros(len(words.starts) + 1, np.int64)
                if len(runs):
                    np.add.at(covered, np.asarray(runs.field("low")) + words.first[row], 1)
                    np.add.at(covered, np.asarray(runs.field("high")) + words.first[row] + passage, -1)
                gone = np.cumsum(covered)[:-1] > 0
                kept, offsets = joined_words(block.data, words, ~gone)
                removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
                size = block.last - block.first
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(block.first, size),
                    "n_words": np.diff(words.first).astype(np.int64),
                    "n_removed": np.diff(removed).astype(np.int64),
                    "spans": removed_spans(gone, words.first),
                    "kept": pa.LargeStringArray.from_buffers(
                        size, pa.py_buffer(offsets), pa.py_buffer(kept)).cast(pa.string())})
    return run


def joined_words(data: np.ndarray, words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words of all texts, one space between words, and each text's offset."""
    starts, ends = words.starts[keep], words.ends[keep]
    of_text = np.concatenate([[0], np.cumsum(keep)])[words.first]
    places, _ = ranges(starts, ends)                 # one place more than the word, for the space
    out = np.append(data, 0x20).astype(np.uint8)[places]
    after = np.cumsum(ends - starts + 1)
    out[after - 1] = 0x20
    bounds = np.concatenate([[0], after])[of_text]
    filled = np.diff(of_text) > 0
    offsets = bounds - np.concatenate([[0], np.cumsum(filled)])
    return np.delete(out, bounds[1:][filled] - 1), offsets.astype(np.int64)


def removed_spans(gone: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal removed stretches of each text as ``(start, length)`` in words."""
    edge = np.concatenate([[False], gone[:-1]]) if len(gone) else gone
    cut = np.zeros(len(gone), bool)
    cut[first[:-1][first[:-1] < len(gone)]] = True
    starts = np.flatnonzero(gone & (~edge | cut))
    totals = np.concatenate([[0], np.cumsum(gone)])
    lengths = np.diff(np.append(totals[starts], totals[-1]))
    row = np.searchsorted(first, starts, "right") - 1
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, first), pa.int32()),
        pa.StructArray.from_arrays([pa.array(starts - first[row], pa.int64()), pa.array(lengths, pa.int64())],
                                   ["start", "length"]))


def repeated_runs(texts: DataFrame, passage: int, seed: int) -> DataFrame:
    """``key, runs``: runs of windows whose words also start in a document of smaller rank.

    1. Every window picks an anchor.  Anchors whose seed stands in one place only
       are settled: nothing repeats there.
    2. Anchors of equal seed and context extend alike both ways, so all but those of the
       first document are repeats as a whole, however many copies there are.
    3. First occurrences whose seed also has another context may match it in part.
       Only these extend window by window, and equal windows find their first document.

    Groups are reduced to their smallest rank before they are shuffled and joined
    back, so a passage found everywhere does not gather in one task.
    """
    anchors = stored(texts.mapInArrow(
        anchor_runs(passage, seed),
        "key long, rank long, seed long, context long, low int, high int"), "anchors")
    recurring = anchors.groupBy("seed").agg(
        F.count("*").alias("n"), (F.min("context") < F.max("context")).alias("varied")).filter("n > 1")
    anchors = stored(anchors.join(recurring.drop("n"), "seed"), "recurring-anchors")
    firsts = anchors.groupBy("seed", "context").agg(F.min("rank").alias("first"))
    anchors = stored(anchors.join(firsts, ["seed", "context"])
                     .select("key", "seed", "low", "high", "varied", (F.col("rank") > F.col("first")).alias("whole"))
                     .filter("whole or varied"), "judged-anchors")

    undecided = anchors.filter("not whole").groupBy("key").agg(
        F.collect_list(F.struct("low", "high", "seed")).alias("runs"))
    windows = stored(texts.join(undecided.hint("shuffle_hash"), "key").mapInArrow(
        extended_windows(passage), "key long, rank long, seed long, window long, start int"), "windows")
    earliest = (windows.groupBy("seed", "window").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    parts = (windows.join(earliest, ["seed", "window"]).filter("rank > first")
             .select("key", F.col("start").alias("low"), F.col("start").alias("high")))
    return anchors.filter("whole").select("key", "low", "high").union(parts).distinct().groupBy("key").agg(
        F.collect_list(F.struct("low", "high")).alias("runs"))


def drop_repeated_passages(docs: DataFrame, passage: int = PASSAGE, seed: int = SEED) -> DataFrame:
    """Remove every word that lies in ``passage`` consecutive words found in an earlier document.

    Earlier means a smaller ``doc_id``; a null id comes last.  Windows are judged on the
    input, not on what is left.  Null texts are empty; texts shorter than a passage
    stay whole; rows repeated whole get the same result and do not remove each
    other.  Returns ``doc_id, n_words, n_removed, spans, kept``: ``spans`` are the maximal removed
    stretches in words, ``kept`` is the text left, its words joined by one space.
    """
    texts = keyed_texts(docs)
    runs = repeated_runs(texts, passage, seed)
    with_id = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                          F.coalesce("text", F.lit("")).alias("text"))
    return with_id.join(runs.hint("shuffle_hash"), "key", "left").mapInArrow(
        cut_passages(passage), "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: long, length: long>>, kept string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: words, words removed as repeated, and the digest of the text left."""
    return drop_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
