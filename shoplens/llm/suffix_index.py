"""Remove repeated byte strings with a logarithmic family of sparse suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import shards
from shoplens.llm.arrays import Rolling, byte_values, mixed, ranges, text_blocks, winnow
from shoplens.llm.common import keyed_texts, read_documents, stored
from shoplens.llm.repeated_passages import list_column

# Bytes of a string that counts as repeated, and bytes by which suffixes are sampled.
LEAST, SEED = 100, 32
SUFFIXES = {"seed": np.uint64, "context": np.uint64, "key": np.int64, "rank": np.int64, "low": np.int32, "runs": np.uint16}

Suffixes = dict[str, np.ndarray]


def pick(entries: Suffixes, rows: np.ndarray) -> Suffixes:
    return {name: values[rows] for name, values in entries.items()}


def join(parts: list[Suffixes]) -> Suffixes:
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


class SuffixFamily:
    """Sorted suffix arrays whose sizes grow geometrically, holding each text's first place.

    Suffixes are ordered by ``mark``, a hash of all the bytes that decide a match: long
    matches stand side by side as they do in alphabetical order.  A new batch gets an array of its own,
    which is merge-scanned against every level; levels of like size are merged, so a
    suffix is moved a logarithmic number of times.
    """

    def __init__(self):
        self.levels: list[Suffixes] = []

    def add(self, batch: Suffixes) -> list[Suffixes]:
        """Take in a batch; return the suffixes now known to stand earlier elsewhere."""
        batch = pick(batch, np.lexsort((batch["low"], batch["key"], batch["rank"], batch["mark"])))
        new = np.ones(len(batch["mark"]), bool)
        new[1:] = batch["mark"][1:] != batch["mark"][:-1]
        head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        repeats = [pick(batch, ~new & ~self.same_place(batch, pick(batch, head)))]
        batch = pick(batch, new)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["mark"], batch["mark"]), len(level["mark"]) - 1)
            hit = level["mark"][at] == batch["mark"]
            ours, at = pick(batch, hit), at[hit]
            theirs = pick(level, at)
            earlier, same = self.before(ours, theirs), self.same_place(ours, theirs)
            repeats += [pick(theirs, earlier), pick(ours, ~earlier & ~same)]
            for name, values in level.items():
                values[at[earlier]] = ours[name][earlier]
            batch = pick(batch, ~hit)
        if len(batch["mark"]):
            self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2]["mark"]) < 2 * len(self.levels[-1]["mark"]):
            merged = join([self.levels.pop(-2), self.levels.pop()])
            self.levels.append(pick(merged, np.argsort(merged["mark"], kind="stable")))
        return repeats

    @staticmethod
    def before(a: Suffixes, b: Suffixes) -> np.ndarray:
        same_key = (a["rank"] == b["rank"]) & ((a["key"] < b["key"]) | (a["key"] == b["key"]) & (a["low"] < b["low"]))
        return (a["rank"] < b["rank"]) | same_key

    @staticmethod
    def same_place(a: Suffixes, b: Suffixes) -> np.ndarray:
        return (a["key"] == b["key"]) & (a["low"] == b["low"])


def sample_suffixes(least: int, seed: int):
    """Task: sampled suffixes of all texts, each with the strings of ``least`` bytes it stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, rank, parts = np.asarray(batch["key"]), np.asarray(batch["rank"]), []
            for block in text_blocks(batch["text"]):
                found = winnow(byte_values(block.data), block.offsets, least, seed)
                row = np.searchsorted(block.offsets, found.low, "right") - 1
                parts.append({"seed": found.seed, "context": found.context, "key": key[row + block.first],
                              "rank": rank[row + block.first], "low": (found.low - block.offsets[row]).astype(np.int32),
                              "runs": (found.high - found.low).astype(np.uint16)})
            if parts:
                parts = join(parts)
                yield shards.pack(parts["seed"], parts)
    return run


def scan_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: runs of strings that stand earlier as a whole, and runs that may do so in part."""
    family = SuffixFamily()
    for batch in batches:
        entries = shards.unpack([batch], SUFFIXES)
        entries["mark"] = mixed(entries["seed"]) + entries["context"]
        for found in family.add(entries):
            yield run_rows(found, True)
    if family.levels:
        firsts = join(family.levels)
        _, which, times = np.unique(firsts["seed"], return_inverse=True, return_counts=True)
        yield run_rows(pick(firsts, times[which] > 1), False)


def run_rows(found: Suffixes, whole: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "key": found["key"], "low": found["low"], "high": found["low"] + found["runs"].astype(np.int32),
        "seed": found["seed"].view(np.int64), "whole": np.full(len(found["key"]), whole)})


def cut_runs(least: int):
    """Task: the bytes of every undecided run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                runs, row = list_column(batch["runs"], block)
                low, high = np.asarray(runs.field("low")), np.asarray(runs.field("high"))
                start, rows = low + block.offsets[row], pa.array(row + block.first)
                ends = start + (high - low) + least
                yield pa.RecordBatch.from_pydict({
                    "shard": runs.field("seed"), "key": batch["key"].take(rows), "rank": batch["rank"].take(rows),
                    "low": low, "bytes": pa.array([block.data[a:b].tobytes() for a, b in zip(start, ends)], pa.binary())})
    return run


def scan_runs(least: int):
    """Task: suffix arrays over the bytes of undecided runs; strings that stand earlier, as runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, found = SuffixFamily(), []
        for batch in batches:
            key, rank, low = (np.asarray(batch[name]) for name in ("key", "rank", "low"))
            seed = mixed(np.asarray(batch["shard"]).view(np.uint64))
            for block in text_blocks(batch["bytes"]):
                start, row = ranges(block.offsets[:-1], block.offsets[1:] - least)
                marks = Rolling(byte_values(block.data)).runs(start, start + least)
                of = row + block.first
                found += family.add({"mark": marks + seed[of], "key": key[of], "rank": rank[of],
                                     "low": (low[of] + start - block.offsets[row]).astype(np.int32)})
        if found:
            found = join(found)
            found = pick(found, np.lexsort((found["low"], found["key"])))
            key, low = found["key"], found["low"]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (low[1:] > low[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(key))[:len(first)] - 1
            yield pa.RecordBatch.from_pydict({"key": key[first], "low": low[first], "high": low[last]})
    return run


def cut_strings(least: int):
    """Task: take the repeated strings out of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                runs, row = list_column(batch["runs"], block)
                covered = np.zeros(len(block.data) + 1, np.int64)
                if len(runs):
                    np.add.at(covered, np.asarray(runs.field("low")) + block.offsets[row], 1)
                    np.add.at(covered, np.asarray(runs.field("high")) + block.offsets[row] + least, -1)
                gone = np.cumsum(covered)[:-1] > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = block.offsets[:-1][block.offsets[:-1] < len(gone)]
                begins[edges] = gone[edges]
                count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])
                kept, left = block.data[~gone], np.concatenate([[0], np.cumsum(~gone)])[block.offsets]
                size = block.last - block.first
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(block.first, size), "n_bytes": np.diff(block.offsets),
                    "n_removed": count(gone), "n_spans": count(begins),
                    "kept": pa.Array.from_buffers(pa.large_binary(), size, [
                        None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(kept)]).cast(pa.binary())})
    return run


def drop_repeated_strings(docs: DataFrame, least: int = LEAST, seed: int = SEED) -> DataFrame:
    """Remove every byte of a string of ``least`` bytes that also starts earlier in the corpus.

    Earlier means in a document of smaller ``doc_id`` (a null id comes last), or before in the same
    document.  Strings are judged on the input.  Null texts are empty; rows repeated
    whole count as one document and get one result; other rows that share an id are
    ordered by a hash.  What is left may end within a character, hence bytes.

    1. Suffixes are sampled so that every string of ``least`` bytes holds the same sampled
       suffix wherever it stands.  Spark deals them out by their first bytes, and every
       task keeps a family of suffix arrays over its share.
    2. A suffix whose surroundings also stand earlier is repeated as a whole.  Where only its
       first bytes recur, the surroundings are fetched, and their own suffix arrays decide.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``.
    """
    if not 0 < least < 1 << 16:
        raise ValueError("least must be below 65536 bytes")
    texts = keyed_texts(docs)
    packed = texts.mapInArrow(sample_suffixes(least, seed), shards.schema(SUFFIXES))
    runs = stored(shards.dealt(packed).mapInArrow(
        scan_suffixes, "key long, low int, high int, seed long, whole boolean"), "suffix-runs")
    open_runs = runs.filter("not whole").groupBy("key").agg(F.collect_list(F.struct("low", "high", "seed")).alias("runs"))
    parts = texts.join(open_runs.hint("shuffle_hash"), "key").mapInArrow(
        cut_runs(least), "shard long, key long, rank long, low int, bytes binary")
    parts = parts.repartition("shard").mapInArrow(scan_runs(least), "key long, low int, high int")
    found = runs.filter("whole").select("key", "low", "high").union(parts).groupBy("key").agg(
        F.collect_list(F.struct("low", "high")).alias("runs"))
    with_id = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return with_id.join(found.hint("shuffle_hash"), "key", "left").mapInArrow(
        cut_strings(least), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: bytes, bytes and stretches removed as repeated, and the digest of the rest."""
    return drop_repeated_strings(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
