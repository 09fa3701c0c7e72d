"""Pack tokenised documents into fixed-length sequences by cutting-stock column generation."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.arrays import LOWER, Block, Rolling, byte_class, byte_values, ranges, text_blocks
from shoplens.llm.common import read_documents, stored

LENGTH, END_ID = 2048, 1
# Lengths are planned in steps of LENGTH / STEPS tokens.
STEPS = 128
# Ranks within a length class are counted in this many slices.
SLICES = 64
CACHED_WORDS, BLOCK = 2_000_000, 1 << 20

SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
OTHER = byte_class((0x21, 0x7E)) & ~LETTER & ~byte_class((0x27, 0x27))


class WordTokenizer:
    """Token ids of whole texts from a cache of the ids of their words.

    The vocabulary's split pattern drops white space and ends a token where ASCII
    letters meet other ASCII signs (but for the apostrophe), so a text's ids are
    those of its pieces in order.  Each distinct piece is encoded once.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block's bytes, and where pieces start and end."""
        data = block.data
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[block.offsets] = True
        raw = data.tobytes()
        if not any(s in raw for s in self.special):     # special tokens are found in the raw text
            letter, other = LETTER[data], OTHER[data]
            cut[1:-1] |= (letter[:-1] & other[1:]) | (other[:-1] & letter[1:])
            data = LOWER[data]
        before = np.concatenate([[False], inside[:-1]])
        starts = np.flatnonzero(inside & (cut | ~before))
        return data, starts, np.flatnonzero(before & (cut | ~inside))

    def learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Encode new pieces and merge them into the cache."""
        model = self.tokenizer.model
        found = [[t.id for t in model.tokenize(w.decode())] if w.isalpha() and w.islower() else None for w in words]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([words[k].decode() for k in rest], add_special_tokens=False)):
            found[k] = e.ids
        sizes = np.array([len(x) for x in found])
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.place = keys[order], np.concatenate([self.place, np.stack([starts, sizes], 1)])[order]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id, and each text's first (one more at the end)."""
        data, starts, ends = self.pieces(block)
        hashes = Rolling(byte_values(data)).runs(starts, ends)
        keys, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > CACHED_WORDS:
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            self.learn(keys[new], [data[a:b].tobytes() for a, b in zip(starts[sample[new]], ends[sample[new]])])
        place = self.place[np.searchsorted(self.keys, keys)][which]
        ids = self.ids[ranges(place[:, 0], place[:, 0] + place[:, 1] - 1)[0]] if len(place) else self.ids[:0]
        totals = np.concatenate([[0], np.cumsum(place[:, 1])])[np.searchsorted(starts, block.offsets)]
        return (np.insert(ids, totals[1:], END_ID).astype("<u4"), totals + np.arange(len(totals)))


_tokenizers: dict[int, WordTokenizer] = {}


def cut_documents(vocabulary, length: int, with_ids: bool):
    """Task: tokenise texts and cut them into pieces of at most ``length`` ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        text = vocabulary.value
        tokenizer = _tokenizers.setdefault(hash(text), None) or WordTokenizer(text)
        _tokenizers[hash(text)] = tokenizer
        for batch in batches:
            for block in text_blocks(batch["text"], BLOCK):
                ids, first = tokenizer.encode(block)
                sizes = np.diff(first)
                start, row = ranges(np.zeros(len(sizes), np.int64), (sizes - 1) // length)
                start *= length
                sized = np.minimum(length, sizes[row] - start)
                parts = [ids[a:a + n] for a, n in zip(first[row] + start, sized)]
                out = {"doc_id": batch["doc_id"].take(pa.array(row + block.first)),
                       "key": batch["key"].take(pa.array(row + block.first)),
                       "start": start, "length": sized.astype(np.int64),
                       "ids_crc32": np.array([zlib.crc32(x) for x in parts], np.int64), "doc_tokens": sizes[row].astype(np.int64)}
                if with_ids:
                    out["ids"] = pa.array([x.tobytes() for x in parts], pa.binary())
                yield pa.RecordBatch.from_pydict(out)
    return run


def best_pattern(worth: np.ndarray, room: int) -> np.ndarray:
    """Knapsack by dynamic programming: counts of the sizes 1, 2, ... that fill ``room`` with most worth."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, int)
    for r in range(1, room + 1):
        value = worth[:r] + best[r - 1::-1][:r]
        last[r] = np.argmax(value)
        best[r] = value[last[r]]
    counts = np.zeros(len(worth), int)
    while room > 0 and best[room] > 0:
        counts[last[room]] += 1
        room -= last[room] + 1
    return np.where(worth > 0, counts, 0)


def plan_patterns(demand: np.ndarray, rounds: int = 5000) -> list[tuple[np.ndarray, int]]:
    """Patterns of sizes 1, 2, ... ``len(demand)`` (the room of a sequence), and how often to use each.

    The linear program "fewest patterns that hold all pieces" starts from patterns of one
    size.  Its prices value the sizes, the knapsack finds the pattern worth most at these
    prices, and it enters the basis until none is worth more than a sequence.  Uses
    are rounded down; the few pieces left over are filled in largest first.
    """
    room = len(demand)
    basis = np.diag(room // np.arange(1, room + 1)).astype(float)
    wanted = demand + 1e-6 * np.arange(1, room + 1)       # no two bases tie
    for _ in range(rounds):
        prices = np.linalg.solve(basis.T, np.ones(room))
        pattern = best_pattern(np.maximum(prices, 0), room)
        if prices @ pattern <= 1 + 1e-7:
            break
        uses, change = np.linalg.solve(basis, np.stack([wanted, pattern], 1)).T
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, np.argmin(ratio)] = pattern
    uses = np.linalg.solve(basis, wanted)
    left, plan = demand.astype(np.int64).copy(), []
    for k in np.argsort(-uses, kind="stable"):
        pattern = np.rint(basis[:, k]).astype(np.int64)
        times = min(int(uses[k] + 1e-3), int((left[pattern > 0] // pattern[pattern > 0]).min(initial=0)))
        if times > 0:
            plan.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern, space = np.zeros(room, np.int64), room
        for size in range(room, 0, -1):
            pattern[size - 1] = min(left[size - 1], space // size)
            space -= pattern[size - 1] * size
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def pack(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Pack ``docs (doc_id, text)`` into sequences of at most ``length`` tokens with little padding.

    Each text (null: empty) is its token ids and an end id.  Texts are cut at multiples of
    ``length``, so only last pieces are shorter.  The histogram of piece lengths in
    ``STEPS`` classes, all that reaches the driver, gives the patterns; the pieces of a
    class are ranked and take the patterns' places in order.  Repeated rows are packed
    as often as they occur.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if asked for,
    ``ids``: the piece as little-endian 32-bit numbers.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())      # a vocabulary has a fixed size
    columns = "doc_id long, key long, start long, length long, ids_crc32 long, doc_tokens long"
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    step = length // STEPS
    size = F.ceil(F.col("length") / step).cast("int")
    pieces = stored(texts.mapInArrow(cut_documents(vocabulary, length, with_ids), columns + ", ids binary" * with_ids)
                    .withColumn("size", size).withColumn("slice", F.pmod(F.xxhash64("key", "start"), F.lit(SLICES))), "pieces")

    counts = stored(pieces.groupBy("size", "slice").agg(F.count("*").alias("n")), "piece-counts")
    demand = np.zeros(STEPS, np.int64)
    for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():      # at most STEPS rows
        demand[row["size"] - 1] = row["n"]
    places, used, sequences = np.zeros(STEPS, np.int64), [], 0
    for pattern, times in plan_patterns(demand):
        for k in np.flatnonzero(pattern):
            used.append((int(k) + 1, int(places[k]), int(places[k] + pattern[k] * times), sequences, times))
            places[k] += pattern[k] * times
        sequences += times
    patterns = F.broadcast(spark.createDataFrame(used, "size int, low long, high long, base long, times long"))

    before = Window.partitionBy("size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = F.broadcast(counts.select("size", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    rank = F.row_number().over(Window.partitionBy("size", "slice").orderBy("key", "start")) - 1
    ranked = pieces.withColumn("nth", rank).join(counts, ["size", "slice"]).withColumn("rank", F.col("nth") + F.col("before"))
    inside = (ranked["size"] == patterns["size"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = ranked.join(patterns, inside).withColumn(
        "sequence_id", F.col("base") + (F.col("rank") - F.col("low")) % F.col("times"))
    earlier = Window.partitionBy("sequence_id").orderBy("key", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids)


def default_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document of the corpus with its sequence and its place there."""
    return pack(read_documents(spark, folder), default_tokenizer())
